"""A cache of token ids per text segment, to avoid re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from celltide.llm.ragged import Words, to_binary_array, get_byte_buffers

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
"""Maps segments to a flat array of token ids and each segment's offset into that array."""

TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 80 * 2**20

_SLOT_BITS = 22


class SegmentCache:
    """A direct-mapped cache of segment token ids, cleared once it exceeds :data:`CACHE_BYTES`.

    A segment's hash selects a single candidate row, whose bytes are compared to detect collisions.
    """

    def __init__(self) -> None:
        self._clear()

    def __reduce__(self) -> tuple:
        """Pickle as an empty cache, so entries are not sent to workers."""
        return type(self), ()

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_mask: np.ndarray,
        encoder: Encoder,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split before each byte set in ``split_mask``; return token ids and per-text offsets."""
        if self._segments.size + self._ids.size > CACHE_BYTES:
            self._clear()
        split_mask = np.append(split_mask, True)
        split_mask[offsets] = True
        boundaries = np.flatnonzero(split_mask)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        rows = self._rows_of(segments.dictionary, encoder)
        ids, byte_offsets = get_byte_buffers(
            self._ids.take(rows[segments.indices.to_numpy()])
        )
        return (
            ids.view(TOKEN_ID),
            byte_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID.itemsize,
        )

    def _clear(self) -> None:
        self._row_in_slot = np.zeros(2**_SLOT_BITS, dtype=np.int32)
        self._segments, self._ids = _BinaryBuffer(), _BinaryBuffer()

    def _rows_of(self, unique_segments: pa.Array, encoder: Encoder) -> np.ndarray:
        slots = Words.whole(unique_segments).hashes() >> np.uint64(64 - _SLOT_BITS)
        rows = self._row_in_slot[slots]
        is_miss = pc.not_equal(self._segments.take(rows), unique_segments).to_numpy(
            zero_copy_only=False
        )
        misses = unique_segments.filter(is_miss)
        ids = to_binary_array(*encoder(misses))
        rows[is_miss] = self._row_in_slot[slots[is_miss]] = self._ids.count + np.arange(
            len(misses)
        )
        self._segments.extend(misses)
        self._ids.extend(ids)
        return rows


class _BinaryBuffer:
    """An append-only list of binary values, backed by resizable data and offset arrays.

    Row 0 is an empty sentinel. It never matches a segment, because segments are non-empty.
    """

    def __init__(self) -> None:
        self.count = 1
        self._data = np.zeros(0, np.uint8)
        self._offsets = np.zeros(2, np.int64)

    @property
    def size(self) -> int:
        return int(self._offsets[self.count]) + self._offsets.itemsize * self.count

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers).take(rows)

    def extend(self, values: pa.Array) -> None:
        data, offsets = get_byte_buffers(values)
        end = self._offsets[self.count]
        self._data = _write_with_resize(self._data, end, data)
        self._offsets = _write_with_resize(self._offsets, self.count, end + offsets)
        self.count += len(values)


def _write_with_resize(
    array: np.ndarray, offset: int, values: np.ndarray
) -> np.ndarray:
    """Write ``values`` at ``offset`` and return the array, reallocating it if it is too small."""
    if offset + len(values) > len(array):
        array, old = np.empty(2 * (offset + len(values)), array.dtype), array
        array[:offset] = old[:offset]
    array[offset : offset + len(values)] = values
    return array
