"""Per-task kernel of a similarity join, operating on a bounded tile of similarly sized sets.

Each set is summarised by a bitmap in which every shingle toggles one bit. Shared shingles cancel
out when two bitmaps are XORed, so each differing bit implies a shingle present in only one set.
The popcount gives an upper bound on the overlap (Sandes, Teodoro and Melo, "Bitmap filter", 2020),
and exact intersections are computed only for pairs that pass this filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from celltide.llm.ragged import lengths_to_offsets, concat_ranges, reduce_segments
from celltide.llm.shingles import Similarity

BITS_PER_SHINGLE = 6


class BitmapTile:
    """A tile of sorted, non-empty sets, stored as a flat ``shingles`` array with per-set offsets.

    The first ``num_left`` sets are compared with the remaining sets. If there are no remaining
    sets, the tile is self-joined.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        num_left: int,
        similarity: Similarity,
    ) -> None:
        self.sizes = np.diff(offsets)
        self._shingles = shingles.view(np.uint64)
        self._offsets = offsets
        self._left = num_left
        self._similarity = similarity
        num_words = 1 + BITS_PER_SHINGLE * int(self.sizes.max()) // 64
        word_indices = (self._shingles >> np.uint64(6)) % np.uint64(num_words)
        bitmap_offsets = np.repeat(num_words * np.arange(len(self.sizes)), self.sizes)
        bit_masks = np.uint64(1) << (self._shingles & np.uint64(63))
        bitmaps = np.zeros(num_words * len(self.sizes), dtype=np.uint64)
        np.bitwise_xor.at(
            bitmaps, bitmap_offsets + word_indices.astype(np.int64), bit_masks
        )
        self._bitmaps = bitmaps.reshape(-1, num_words)

    def overlap_bounds(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap of set ``row`` with each of ``other_rows``."""
        popcounts = np.bitwise_count(self._bitmaps[other_rows] ^ self._bitmaps[row])
        hamming_distances = popcounts.sum(axis=1, dtype=np.int64)
        bitmap_bounds = (
            self.sizes[row] + self.sizes[other_rows] - hamming_distances
        ) // 2
        return np.minimum(
            bitmap_bounds, np.minimum(self.sizes[row], self.sizes[other_rows])
        )

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of set ``row`` with each of ``other_rows``."""
        row_shingles = self._shingles[self._offsets[row] : self._offsets[row + 1]]
        other_shingles = self._shingles[
            concat_ranges(self._offsets[other_rows], self.sizes[other_rows])
        ]
        is_shared = (
            row_shingles.take(
                np.searchsorted(row_shingles, other_shingles), mode="clip"
            )
            == other_shingles
        )
        return reduce_segments(
            np.add,
            is_shared.astype(np.int64),
            lengths_to_offsets(self.sizes[other_rows]),
        )

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each left set's index, the indices of its matches, and their overlap sizes."""
        for row, other_rows in self._comparisons():
            other_rows = self._candidates(row, other_rows)
            overlaps = self.overlaps(row, other_rows)
            is_match = self._similarity.allows(
                overlaps, self.sizes[row], self.sizes[other_rows]
            )
            yield row, other_rows[is_match], overlaps[is_match]

    def merge(self, labels: np.ndarray) -> np.ndarray:
        """Return the component ``labels`` after merging matching sets under their smallest label.

        Sets that already share a label are never compared, so a cluster of near-duplicates costs
        about one intersection per member.
        """
        labels = labels.copy()
        for row, other_rows in self._comparisons():
            other_rows = other_rows[labels[other_rows] != labels[row]]
            if not len(other_rows) or not len(
                other_rows := self._candidates(row, other_rows)
            ):
                continue
            best_per_label = np.unique(labels[other_rows], return_index=True)[1]
            for candidates in (
                other_rows[best_per_label],
                np.delete(other_rows, best_per_label),
            ):
                if len(candidates := candidates[labels[candidates] != labels[row]]):
                    overlaps = self.overlaps(row, candidates)
                    is_match = self._similarity.allows(
                        overlaps, self.sizes[row], self.sizes[candidates]
                    )
                    matched_labels = labels[np.append(candidates[is_match], row)]
                    labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels

    def _comparisons(self) -> Iterator[tuple[int, np.ndarray]]:
        num_sets = len(self.sizes)
        for row in range(self._left):
            yield row, np.arange(
                row + 1 if self._left == num_sets else self._left, num_sets
            )

    def _candidates(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the ``other_rows`` that pass the bitmap filter, highest similarity bound first."""
        bounds = self.overlap_bounds(row, other_rows)
        sizes = self.sizes[other_rows]
        candidate_indices = np.flatnonzero(
            self._similarity.allows(bounds, self.sizes[row], sizes)
        )
        scores = bounds[candidate_indices] / (
            self.sizes[row] + sizes[candidate_indices]
        )
        return other_rows[candidate_indices[np.argsort(-scores)]]
