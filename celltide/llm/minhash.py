"""MinHash LSH band keys for shingle sets, using one-permutation hashing with optimal densification."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from celltide.llm.ragged import mix64, hash_multipliers


@dataclass(frozen=True)
class MinHashLsh:
    """MinHash signatures of ``bands * rows`` values, with one bucket key per band of ``rows`` values.

    Each shingle is hashed only once: the hash range is split into bins, and a bin's value is its
    minimum hash. An empty bin copies the first non-empty bin in a random probe order that is
    specific to the bin but the same for all texts (Shrivastava, 2017). Two sets with Jaccard
    similarity ``s`` share no bucket with probability about ``(1 - s ** rows) ** bands``. With the
    defaults, that is 2 in a million at 0.75 and 5 in a billion at 0.8.
    """

    bands: int = 48
    rows: int = 5

    @cached_property
    def _bin_starts(self) -> np.ndarray:
        num_bins = self.bands * self.rows
        return np.array(
            [index * 2**64 // num_bins for index in range(num_bins)], dtype=np.uint64
        )

    @cached_property
    def _probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe order and its inverse.

        ``order[bin, attempt]`` is the bin probed, and ``attempts[probed, bin]`` is that attempt.
        """
        num_bins = len(self._bin_starts)
        sort_keys = hash_multipliers(num_bins * num_bins).reshape(num_bins, num_bins)
        np.fill_diagonal(sort_keys, 0)
        order = np.argsort(sort_keys, axis=1)
        return order, np.ascontiguousarray(np.argsort(order, axis=1).T, dtype=np.int16)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the densified MinHash signature of a sorted, non-empty shingle set."""
        bin_offsets = np.searchsorted(shingles, self._bin_starts)
        is_filled = bin_offsets < np.append(bin_offsets[1:], len(shingles))
        order, attempts = self._probes
        source_bins = order[np.arange(len(order)), attempts[is_filled].min(axis=0)]
        return shingles[bin_offsets[source_bins]]

    def bucket_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of ``bands`` keys per non-empty set. Different bands do not share buckets."""
        signatures = np.array(
            [self.signature(hashes) for hashes in sets if len(hashes)], dtype=np.uint64
        )
        num_bins = self.bands * self.rows
        weighted = signatures.reshape(-1, num_bins) * hash_multipliers(num_bins)
        return mix64(weighted.reshape(-1, self.bands, self.rows).sum(axis=2)).view(
            np.int64
        )
