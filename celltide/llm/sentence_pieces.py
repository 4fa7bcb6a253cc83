"""SentencePiece BPE encoding and decoding, using vectorised merge rounds over batches of words.

A chunk's uncached words are stored in one flat symbol array. Each round finds every word's
best-ranked pair with a segmented minimum, merges its leftmost occurrence in all words at once, and
compacts the arrays. Words with no mergeable pair are dropped from later rounds. Words are also
split between characters that are not adjacent in any piece, so text without spaces needs few
rounds too.

A round merges one pair per word, so long words are split into overlapping windows; most words fit
in one. A piece sequence is the encoding of its text if and only if every adjacent pair is the
encoding of its own text. Two windows can therefore be joined at a shared piece without changing ids.

The ``sentencepiece`` library is only used to load the model file, which executors need not access.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from celltide.llm.corpus import map_texts, select_texts
from celltide.llm.ragged import (
    SPACE,
    to_binary_array,
    get_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from celltide.llm.segment_cache import TOKEN_ID, SegmentCache

WORD_BOUNDARY_MARKER = "▁"
# In characters. Windows that overlap by a few maximum-length pieces nearly always share a piece.
WINDOW = 128
OVERLAP = 48

_NO_RANK = np.iinfo(np.int32).max
_WINDOW_CACHE_SIZE = 1024
# Encoded at load time and compared with the library's output to detect unsupported normalisation.
_PROBE_TEXTS = [
    "  Two  spaces,\ta tab\n",
    "\ufb01 \uff21 e\u0301 \xa0\u200b\x01",
    "unbelievably 12345 🙂𐀀",
]


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the full text's token ``ids``, packed as little-endian uint32 values.

    The ids match the library's and are wrapped in BOS and EOS; an empty text has only those two.
    """
    model = _broadcast_model(docs, model_path)
    return map_texts(
        select_texts(docs), lambda texts: [model.value.encode(texts)], "ids BINARY"
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``, matching the library's output.

    Null ``ids`` decode to an empty string, and byte pieces that are invalid UTF-8 become U+FFFD.
    An id outside the vocabulary raises an error.
    """
    model = _broadcast_model(encoded, model_path)
    ids_df = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_texts(ids_df, lambda ids: [model.value.decode(ids)], "text STRING")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` text, to show where encoding is lossy."""
    model = _broadcast_model(docs, model_path)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = model.value.encode(texts)
        return [ids, model.value.decode(ids)]

    return map_texts(
        select_texts(docs), encode_and_decode, "ids BINARY, decoded STRING"
    )


def _broadcast_model(rows: DataFrame, path: str) -> Broadcast[SentencePieceModel]:
    """Load and broadcast the model, so workers reuse it and its word cache across tasks."""
    return rows.sparkSession.sparkContext.broadcast(SentencePieceModel.load(path))


@dataclass(frozen=True)
class SentencePieceModel:
    """BPE lookup tables. A symbol is a piece id, or ``size`` plus an unknown code point."""

    size: int
    begin_id: int
    end_id: int
    characters: np.ndarray
    character_ids: np.ndarray
    neighbours: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    surfaces: pa.Array
    is_control: np.ndarray
    starts_word: np.ndarray
    cache: SegmentCache = field(default_factory=SegmentCache)

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a BPE model with byte fallback and no normalisation, or raise ``ValueError``."""
        processor = SentencePieceProcessor(model_file=path)
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        scores = np.array(processor.get_score(all_ids))
        is_control = np.array(processor.is_control(all_ids))
        is_byte = np.array(processor.is_byte(all_ids))
        is_normal = ~(is_control | is_byte | np.array(processor.is_unknown(all_ids)))
        vocab = {
            pieces[i].replace(WORD_BOUNDARY_MARKER, " "): i
            for i in np.flatnonzero(is_normal).tolist()
        }
        if is_byte.sum() != 256 or any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError(
                f"{path} has no byte fallback, or has pieces that span words"
            )

        def to_symbol(piece: str) -> int | None:
            return vocab.get(
                piece, len(all_ids) + ord(piece) if len(piece) == 1 else None
            )

        candidate_merges = (
            (to_symbol(piece[:split_idx]), to_symbol(piece[split_idx:]), piece_id)
            for piece, piece_id in vocab.items()
            for split_idx in range(1, len(piece))
        )
        merges = np.array(
            sorted(merge for merge in candidate_merges if None not in merge),
            dtype=np.int64,
        )
        # Pieces with equal scores share a rank, so ties are broken by merging the leftmost first.
        rank_by_id = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        characters = sorted(
            (ord(piece), i) for piece, i in vocab.items() if len(piece) == 1
        )
        char_bigrams = {
            ord(a) << 32 | ord(b)
            for piece in vocab
            for a, b in itertools.pairwise(piece)
        }
        special_surfaces = [
            processor.decode([i]).encode() for i in np.flatnonzero(~is_normal).tolist()
        ]
        surface_by_id = dict(zip(np.flatnonzero(~is_normal).tolist(), special_surfaces))
        surface_by_id |= {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        surface_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        model = cls(
            size=len(all_ids),
            begin_id=processor.bos_id(),
            end_id=processor.eos_id(),
            characters=np.array([character for character, _ in characters]),
            character_ids=np.array([piece_id for _, piece_id in characters]),
            neighbours=np.array(sorted(char_bigrams)),
            byte_ids=np.array(byte_ids),
            pairs=np.append(merges[:, 0] << 32 | merges[:, 1], np.iinfo(np.int64).max),
            ranks=np.append(rank_by_id[merges[:, 2]], np.int32(_NO_RANK)),
            merged=np.append(merges[:, 2], 0),
            surfaces=pa.array(
                [surface_by_id[piece_id] for piece_id in all_ids], pa.large_binary()
            ),
            is_control=is_control,
            starts_word=is_normal
            & np.array([piece.startswith(WORD_BOUNDARY_MARKER) for piece in pieces]),
        )
        encoded = model.encode(pa.array(_PROBE_TEXTS)).tolist()
        actual_ids = [np.frombuffer(packed, TOKEN_ID).tolist() for packed in encoded]
        if actual_ids != processor.encode(
            _PROBE_TEXTS, add_bos=True, add_eos=True, num_threads=1
        ):
            raise ValueError(f"{path} is not a BPE model that leaves text as it is")
        return model

    def encode(self, texts: pa.Array) -> pa.Array:
        prefixed = [
            f" {text.replace(WORD_BOUNDARY_MARKER, ' ')}" if text else ""
            for text in texts.to_pylist()
        ]
        data, offsets = get_byte_buffers(pa.array(prefixed, pa.large_string()))
        starts_word = (data == SPACE) & np.diff(data == SPACE, prepend=False)
        ids, offsets = self.cache.encode(data, offsets, starts_word, self._encode_words)
        insert_positions = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        ids = np.insert(
            ids, insert_positions, np.tile([self.begin_id, self.end_id], len(prefixed))
        )
        return to_binary_array(ids, offsets + 2 * np.arange(len(offsets)))

    def decode(self, encoded: pa.Array) -> list[str]:
        data, offsets = get_byte_buffers(encoded)
        ids = data.view(TOKEN_ID)
        offsets = offsets // TOKEN_ID.itemsize
        text_bytes, byte_offsets = get_byte_buffers(self.surfaces.take(ids))
        # Strip the prefix space added by encoding if the first non-control piece starts a word.
        non_control_idx = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        first_idx = np.minimum(
            non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])], offsets[1:]
        )
        has_prefix = first_idx < offsets[1:]
        has_prefix[has_prefix] = self.starts_word[ids[first_idx[has_prefix]]]
        # A UTF-8 sequence cannot span a control piece, even though that decodes to an empty string.
        control_offsets = byte_offsets[np.flatnonzero(self.is_control[ids])]
        texts = []
        for start, end in zip(
            (byte_offsets[offsets[:-1]] + has_prefix).tolist(),
            byte_offsets[offsets[1:]].tolist(),
        ):
            splits = control_offsets[
                slice(*np.searchsorted(control_offsets, [start + 1, end]))
            ].tolist()
            byte_ranges = zip([start, *splits], [*splits, end])
            texts.append(
                "".join(
                    _decode_utf8_lossy(text_bytes[a:b].tobytes())
                    for a, b in byte_ranges
                )
            )
        return texts

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_byte_buffers(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets((data & 0xC0) != 0x80)[offsets]
        symbol_table = self.size + np.arange(
            max(self.characters[-1], code_points.max(initial=0)) + 1
        )
        symbol_table[self.characters] = self.character_ids
        symbols = self._merge_all(
            symbol_table[code_points], np.union1d(offsets, self._cuts(code_points))
        )
        return self._fall_back_to_bytes(
            symbols[symbols >= 0], lengths_to_offsets(symbols >= 0)[offsets]
        )

    def _cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Return the split positions between characters that are not adjacent in any piece."""
        keys = code_points[:-1].astype(np.int64) << 32 | code_points[1:]
        candidates = self.neighbours.take(
            np.searchsorted(self.neighbours, keys), mode="clip"
        )
        return np.flatnonzero(candidates != keys) + 1

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's row in the merge tables. The last row is the no-merge sentinel."""
        keys = left << 32 | right
        rows = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[rows] == keys, rows, len(self.pairs) - 1)

    def _merge_all(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply all merges. Return each piece at its first character's index, and -1 elsewhere."""
        stride = WINDOW - OVERLAP
        window_counts = np.maximum(
            (np.diff(offsets) - OVERLAP + stride - 1) // stride, 1
        )
        word_starts = np.repeat(offsets[:-1], window_counts)
        word_ends = np.repeat(offsets[1:], window_counts)
        shifts = stride * concat_ranges(np.zeros_like(window_counts), window_counts)
        lengths = np.minimum(word_ends - word_starts - shifts, WINDOW)
        positions = concat_ranges(word_starts + shifts, lengths)
        window_offsets = lengths_to_offsets(lengths)
        windows = self._merge_in_rounds(symbols[positions], lengths)

        @lru_cache(_WINDOW_CACHE_SIZE)
        def remerge_window(window_bytes: bytes) -> np.ndarray:
            window_symbols = np.frombuffer(window_bytes, symbols.dtype).copy()
            return self._merge_in_rounds(
                window_symbols, np.array([len(window_symbols)])
            )

        pieces = np.empty_like(symbols)
        in_first_window = np.repeat(shifts == 0, lengths)
        pieces[positions[in_first_window]] = windows[in_first_window]
        for window_idx in np.flatnonzero(shifts).tolist():
            word = slice(word_starts[window_idx], word_ends[window_idx])
            window = windows[
                window_offsets[window_idx] : window_offsets[window_idx + 1]
            ]
            _append_window(
                symbols[word],
                pieces[word],
                int(shifts[window_idx]),
                window,
                remerge_window,
            )
        return pieces

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge ``symbols`` in place within consecutive segments of the given ``lengths``."""
        positions = np.arange(len(symbols))
        no_merge = len(self.pairs) - 1
        # rows[i] is the merge table row for symbols i and i + 1 of the same word.
        rows = self._look_up(symbols[positions], symbols[np.roll(positions, -1)])
        rows[lengths_to_offsets(lengths)[1:] - 1] = no_merge
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            rank_keys = self.ranks[rows].astype(np.int64) << 32 | np.arange(len(rows))
            best_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
            has_merge = best_keys >> 32 != _NO_RANK
            idx = best_keys[has_merge] & 0xFFFFFFFF
            symbols[positions[idx]], symbols[positions[idx + 1]] = (
                self.merged[rows[idx]],
                -1,
            )
            rows[idx] = no_merge
            left = idx[idx > offsets[:-1][has_merge]]
            right = idx[idx + 2 < offsets[1:][has_merge]]
            rows[left - 1] = self._look_up(
                symbols[positions[left - 1]], symbols[positions[left]]
            )
            rows[right] = self._look_up(
                symbols[positions[right]], symbols[positions[right + 2]]
            )
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[idx + 1] = False
            positions = positions[keep_mask]
            rows = rows[keep_mask]
            lengths = lengths[has_merge] - 1
        return symbols

    def _fall_back_to_bytes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each out-of-vocabulary character with one byte piece per UTF-8 byte."""
        is_unknown = symbols >= self.size
        code_points = symbols[is_unknown] - self.size
        widths = np.ones(len(symbols), dtype=np.int64)
        widths[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols, widths)
        ids[np.repeat(is_unknown, widths)] = self.byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return ids.astype(TOKEN_ID), lengths_to_offsets(widths)[offsets]


def _append_window(
    symbols: np.ndarray,
    pieces: np.ndarray,
    start: int,
    window: np.ndarray,
    merge: Callable[[bytes], np.ndarray],
) -> None:
    """Extend a word's ``pieces`` in place with its next ``window``, joining at a shared piece.

    In repetitive text the two may be misaligned. The window is then re-merged from an earlier
    piece boundary, doubling the lookback on each attempt.
    """
    overlap_end = start + OVERLAP
    end = start + len(window)
    while start:
        overlap = pieces[start:overlap_end]
        shared_idx = np.flatnonzero(
            (overlap >= 0) & (overlap == window[: len(overlap)])
        )
        if len(shared_idx):
            start = start + shared_idx[0]
            window = window[shared_idx[0] :]
            break
        start = max(2 * start - overlap_end, 0)
        while pieces[start] < 0:
            start -= 1
        window = merge(symbols[start:end].tobytes())
    pieces[start:end] = window


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        replacements = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
        return data.decode(errors="surrogateescape").translate(replacements)
