"""Binary codes from iterative quantisation (ITQ), and a multi-index for Hamming radius search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from celltide.functions.vectors import combine_chunks
from celltide.llm.ragged import (
    to_binary_array,
    get_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)

_MIN_SUBSTRING_BITS = 8
_ITQ_ITERATIONS = 20
_LOOKUP_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class ItqEncoder:
    """Encode vectors as the signs of their centred projections, learned by iterative quantisation.

    Vectors are reduced with PCA and rotated to lie close to the vertices of a hypercube (Gong and
    Lazebnik, 2011). Codes with more bits than the vectors have dimensions concatenate several
    rotations, each learned from a different random initialization.
    """

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int = 0) -> ItqEncoder:
        if bits <= 0 or bits % 64:
            raise ValueError("the code length must be a multiple of 64")
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = (sample - centre) / (np.abs(sample - centre).max() or 1)
        components = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
        reduced = centred @ components
        num_components = components.shape[1]
        projections = []
        for _ in range(math.ceil(bits / num_components)):
            rotation = np.linalg.qr(rng.normal(size=(num_components, num_components)))[
                0
            ]
            for _ in range(_ITQ_ITERATIONS):
                u, _, vt = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
                rotation = u @ vt
            projections.append(components @ rotation)
        return cls(centre, np.hstack(projections)[:, :bits])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1).view(
            np.uint64
        )


def codes_to_arrow(codes: np.ndarray) -> pa.Array:
    """Convert rows of 64-bit words to an Arrow binary array with one value per row."""
    return to_binary_array(
        codes.ravel(), codes.shape[1] * np.arange(len(codes) + 1)
    ).cast(pa.binary())


def codes_from_arrow(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        get_byte_buffers(combine_chunks(column))[0]
        .copy()
        .view(np.uint64)
        .reshape(len(column), -1)
    )


@dataclass(frozen=True)
class MultiIndexLayout:
    """Layout for multi-index hashing, with one table per code substring (Norouzi et al., 2012).

    Two codes that differ in fewer than ``tables * (t + 1)`` bits differ in at most ``t`` bits in
    at least one substring, so probing every table to a depth of ``t`` bits finds all such pairs.
    Each table is partitioned into cells by the leading ``cell_bits`` of its substring.
    """

    bits: int
    tables: int
    cell_bits: int

    @classmethod
    def for_rows(cls, num_rows: int, bits: int, cell_rows: int) -> MultiIndexLayout:
        """Choose substrings of about ``log2(num_rows)`` bits, for roughly one code per bucket."""
        num_tables = round(bits / max(math.log2(num_rows), _MIN_SUBSTRING_BITS))
        cell_bits = max(math.ceil(math.log2(num_rows / cell_rows)), 0)
        return cls(bits, num_tables, min(cell_bits, bits // num_tables))

    @property
    def cells(self) -> int:
        return self.tables << self.cell_bits

    def depth_for(self, radius: np.ndarray) -> np.ndarray:
        """Return the probe depth, in bits, needed to find all codes within ``radius``."""
        return radius // self.tables

    def cells_of(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's cell id in every table."""
        values = np.column_stack(
            [self.values(codes, table) for table in range(self.tables)]
        )
        return np.arange(self.tables) << self.cell_bits | values >> (
            self.widths - self.cell_bits
        )

    def cells_near(self, code: np.ndarray, depth: int) -> np.ndarray:
        """Return the cells that may contain a substring within ``depth`` bits of the code's."""
        return (
            self.cells_of(code[None]).T ^ self._cell_flips.between(-1, depth)
        ).ravel()

    def values(self, codes: np.ndarray, table: int) -> np.ndarray:
        """Extract each code's substring for ``table`` as an integer."""
        word_index, shift = divmod(table * self.bits // self.tables, 64)
        values = codes[:, word_index] >> np.uint64(shift)
        if shift + self.widths[table] > 64:
            values |= codes[:, word_index + 1] << np.uint64(64 - shift)
        return values.view(np.int64) & (2 ** self.widths[table] - 1)

    @cached_property
    def widths(self) -> np.ndarray:
        return np.diff(np.arange(self.tables + 1) * self.bits // self.tables)

    @cached_property
    def _cell_flips(self) -> _BitFlipMasks:
        return _BitFlipMasks(self.cell_bits)


class CellIndex:
    """In-memory index of one cell's ``codes``, bucketed by the substring bits after the prefix."""

    def __init__(self, layout: MultiIndexLayout, cell: int, codes: np.ndarray) -> None:
        self._substrings = layout
        self._table, self._prefix = divmod(cell, 2**layout.cell_bits)
        self._bits = int(layout.widths[self._table]) - layout.cell_bits
        buckets = layout.values(codes, self._table) % 2**self._bits
        self._rows = np.argsort(buckets)
        self._words = np.ascontiguousarray(codes[self._rows].T)
        self._sizes = np.bincount(buckets, minlength=2**self._bits)
        self._starts, self._flips = lengths_to_offsets(self._sizes), _BitFlipMasks(
            self._bits
        )

    def probe(
        self, codes: np.ndarray, prev_depths: np.ndarray, depths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find the rows whose substring distance to a query code is in ``(prev_depths, depths]``.

        Yields bounded batches of query index, row index and Hamming distance between the full
        codes. All rows for a given query are in the same batch.
        """
        prefixes, query_buckets = np.divmod(
            self._substrings.values(codes, self._table), 2**self._bits
        )
        prefix_distances = np.bitwise_count(prefixes ^ self._prefix).astype(np.int64)
        mask_starts = self._flips.up_to(prev_depths - prefix_distances)
        mask_counts = self._flips.up_to(depths - prefix_distances) - mask_starts
        for query_rows in _split_by_cost(mask_counts):
            masks = self._flips.masks[
                concat_ranges(mask_starts[query_rows], mask_counts[query_rows])
            ]
            buckets = (
                np.repeat(query_buckets[query_rows], mask_counts[query_rows]) ^ masks
            )
            bucket_sizes = self._sizes[buckets]
            offsets = lengths_to_offsets(mask_counts[query_rows])
            scan_counts = reduce_segments(np.add, bucket_sizes, offsets)
            for batch in _split_by_cost(scan_counts):
                bucket_slice = slice(offsets[batch[0]], offsets[batch[-1] + 1])
                positions = concat_ranges(
                    self._starts[buckets[bucket_slice]], bucket_sizes[bucket_slice]
                )
                distances = np.zeros(len(positions), np.int32)
                for words, query_words in zip(self._words, codes[query_rows[batch]].T):
                    distances += np.bitwise_count(
                        words[positions] ^ np.repeat(query_words, scan_counts[batch])
                    )
                yield np.repeat(query_rows[batch], scan_counts[batch]), self._rows[
                    positions
                ], distances


def _split_by_cost(costs: np.ndarray) -> list[np.ndarray]:
    """Split indices into consecutive batches of bounded cost, not counting each one's first item."""
    batch_ids = np.cumsum(costs) // _LOOKUP_BATCH_SIZE
    return np.split(np.arange(len(costs)), np.flatnonzero(np.diff(batch_ids)) + 1)


class _BitFlipMasks:
    """All bit masks of width ``bits``, sorted by popcount."""

    def __init__(self, bits: int) -> None:
        self.masks = np.argsort(np.bitwise_count(np.arange(2**bits)), kind="stable")
        self._counts = np.bitwise_count(self.masks).astype(np.int64)

    def up_to(self, max_flips: np.ndarray | int) -> np.ndarray:
        """Return the number of masks with at most ``max_flips`` bits set."""
        return np.searchsorted(self._counts, max_flips, side="right")

    def between(self, min_flips_exclusive: int, max_flips: int) -> np.ndarray:
        return self.masks[self.up_to(min_flips_exclusive) : self.up_to(max_flips)]
