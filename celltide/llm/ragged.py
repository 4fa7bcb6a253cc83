"""NumPy helpers for batches of texts stored as ragged arrays: flat values plus offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
WHITESPACE = b" \t\n\x0b\x0c\r"

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_LANE_BYTES + 1)], dtype=np.uint64
)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_multipliers(count: int) -> np.ndarray:
    """Return fixed odd multipliers for hashing a sequence as a weighted sum of element hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | np.uint64(
        1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value=0
):
    """Reduce each segment of ``values`` along axis 0, using ``fill_value`` for empty segments."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values[: offsets[-1]], offsets[:-1][non_empty], axis=0)
    result = np.full(
        (len(non_empty), *values.shape[1:]), fill_value, dtype=reduced.dtype
    )
    result[non_empty] = reduced
    return result


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap each segment of ``values`` as one binary value, without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_byte_table(separators: bytes, lowercase: bool = True) -> bytes:
    """Build a :meth:`Words.of` table that splits on ``separators`` and optionally lowercases A-Z."""
    table = bytes(range(256)).lower() if lowercase else bytes(range(256))
    return bytes(SPACE if byte in separators else table[byte] for byte in range(256))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges of ``data`` with per-text offsets."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> Words:
        """Translate the bytes of ``texts`` with ``table``, then split on spaces."""
        data, offsets = get_byte_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = data.tobytes().translate(table) + b" " * _LANE_BYTES
        is_word_byte = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(data, starts, ends - starts, np.searchsorted(starts, offsets))

    @classmethod
    def whole(cls, values: pa.Array) -> Words:
        """Treat each value as a single word, without splitting."""
        data, offsets = get_byte_buffers(values)
        padded = data.tobytes() + b" " * _LANE_BYTES
        return cls(padded, offsets[:-1], np.diff(offsets), np.arange(len(offsets)))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its prefix, reading eight bytes at a time."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        seeds = lengths.astype(np.uint64) * _GOLDEN_GAMMA
        hashes = mix64(
            (lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]) + seeds
        )
        long_idx = np.flatnonzero(lengths > _LANE_BYTES)
        tail_counts = (lengths[long_idx] - 1) // _LANE_BYTES
        tail_offsets = _LANE_BYTES * concat_ranges(
            np.ones_like(tail_counts), tail_counts
        )
        tail_lengths = np.minimum(
            np.repeat(lengths[long_idx], tail_counts) - tail_offsets, _LANE_BYTES
        )
        tails = (
            lanes[np.repeat(self.starts[long_idx], tail_counts) + tail_offsets]
            & _LANE_MASKS[tail_lengths]
        )
        tails = mix64(mix64(tails) + tail_offsets.astype(np.uint64) * _GOLDEN_GAMMA)
        hashes[long_idx] += reduce_segments(
            np.add, tails, lengths_to_offsets(tail_counts)
        )
        return hashes
