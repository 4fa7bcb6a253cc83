"""Token ids from a byte-level BPE of the ``tokenizers`` library, encoding each word only once."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from celltide.llm.ragged import to_binary_array, get_byte_buffers, lengths_to_offsets
from celltide.llm.segment_cache import TOKEN_ID, SegmentCache

_SEGMENTS_PER_CALL = 256
_CALLS_PER_BATCH = 16

# Kinds of bytes. A lead byte starts a two-byte character, none of which is white space.
_OTHER, _BLANK, _LEAD, _LETTER, _STOP, _VISIBLE = range(6)
_BYTE_CLASS_MAP = {
    **dict.fromkeys(range(0x21, 0x7F), _VISIBLE),
    **dict.fromkeys(b" \n", _BLANK),
    **dict.fromkeys(range(0xC3, 0xE0), _LEAD),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(b".,;:!?#$%&*", _STOP),
}
_BYTE_CLASS_TABLE = bytes(_BYTE_CLASS_MAP.get(byte, _OTHER) for byte in range(256))


class ByteTokenizer:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for many texts.

    No token reaches from a visible character into following white space, or from a letter into
    punctuation. Texts can thus be cut there, and the library sees only the segments that are new.
    Executors need no access to the file.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = SegmentCache()
        settings = json.loads(self._definition)
        splitter = settings["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
        reaches_out = any(
            token["lstrip"]
            or token["rstrip"]
            or _find_safe_split_points(
                np.frombuffer(f"a{token['content']}".encode(), np.uint8)
            )[2:].any()
            for token in settings["added_tokens"]
        )
        changes_text = splitter.get("add_prefix_space") or settings["normalizer"]
        changes_ids = settings["truncation"] or settings["padding"]
        if not plain or reaches_out or changes_text or changes_ids:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, on which the library's threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """How many bytes each id stands for. The vocabulary spells a byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[number] = len(token.content.encode())
        return sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and each text's offset into them."""
        data, offsets = get_byte_buffers(texts)
        return self._cache.encode(
            data, offsets, _find_safe_split_points(data), self._encode_distinct
        )

    def _encode_distinct(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Call the library on runs of segments wherever the seam between two is a safe cut."""
        data, offsets = get_byte_buffers(segments)
        new_call = ~np.append(_find_safe_split_points(data), False)[offsets]
        new_call[::_SEGMENTS_PER_CALL] = True
        calls = to_binary_array(data, offsets[new_call]).cast(pa.large_string())
        parts = [np.empty(0, TOKEN_ID)]
        for start in range(0, len(calls), _CALLS_PER_BATCH):
            batch = calls.slice(start, _CALLS_PER_BATCH).to_pylist()
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            parts.append(
                np.fromiter(chain.from_iterable(one.ids for one in encoded), TOKEN_ID)
            )
        ids = np.concatenate(parts)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Marks white space after a visible character, and sentence punctuation after a letter."""
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    ends_word, after_letter, after_visible = kinds == _BLANK, *np.zeros(
        (2, len(data)), dtype=bool
    )
    after_letter[1:] = kinds[:-1] == _LETTER
    after_visible[1:] = kinds[:-1] >= _LETTER
    after_visible[2:] |= kinds[:-2] == _LEAD
    return (after_visible & ends_word) | (after_letter & (kinds == _STOP))
