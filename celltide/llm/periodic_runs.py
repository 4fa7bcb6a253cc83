"""Detect periodic runs (tandem repeats) of words with a seed-and-extend search along diagonals.

A *run* has a minimal period ``q``, is at least ``max(min_length, 2 * q)`` words long, and cannot
be extended. Shifted by ``q``, it overlaps itself in at least ``min_length / 2`` words, so word
k-grams of that length are indexed. Two occurrences in the same text form a *seed* on the diagonal
of their lag, which is extended in both directions while the words match. Tracking the furthest
position covered at each lag skips seeds that an earlier extension has already passed.

A long lag implies a long overlap, which needs only one seed. Each position therefore looks ahead
only about twice its largest power-of-two factor. This still seeds every run and limits even a text
of one repeated word to ``n log n`` pairs. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from celltide.llm.corpus import map_texts, select_texts
from celltide.llm.ragged import (
    as_lists,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
)

MIN_RUN_LENGTH = 12

_RUN_FIELDS = ["start", "length", "period"]
_RUNS_SCHEMA = "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>"
_PAIRS_PER_BATCH = 2**14


def find_periodic_runs(docs: DataFrame, min_length: int = MIN_RUN_LENGTH) -> DataFrame:
    """Return each row's ``doc_id``, all ``runs`` in its full text, and the ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. A run has a ``start`` (zero-based word
    index), ``length`` and ``period``. Runs are sorted by start, then period, and may overlap. The
    collapsed text drops every word after the first period of any run and joins the rest with single
    spaces. A null, empty or blank text has no runs and collapses to an empty string.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    def detect_runs(texts: pa.Array) -> list:
        words, offsets = _split_words(texts)
        runs = find_runs(
            pc.dictionary_encode(words).indices.to_numpy(), offsets, min_length
        )
        starts, lengths, periods = runs.T
        run_offsets = np.searchsorted(starts, offsets)
        relative_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
        run_structs = pc.make_struct(
            relative_starts, lengths, periods, field_names=_RUN_FIELDS
        )
        repeat_starts = np.bincount(starts + periods, minlength=len(words) + 1)
        repeat_ends = np.bincount(starts + lengths, minlength=len(words) + 1)
        keep_mask = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
        collapsed_words = as_lists(
            words.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
        )
        return [
            as_lists(run_structs, run_offsets),
            pc.binary_join(collapsed_words, " "),
        ]

    return map_texts(
        select_texts(docs), detect_runs, f"{_RUNS_SCHEMA}, collapsed STRING"
    )


def find_runs(word_ids: np.ndarray, offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Return sorted (start, length, period) rows for flattened texts of non-negative word ids."""
    word_counts = np.diff(offsets)
    # Unique sentinels between texts and at both ends stop extensions at text boundaries.
    symbols = np.insert(
        word_ids.astype(np.int64), offsets, -1 - np.arange(len(offsets))
    )
    text_idx = np.repeat(np.arange(len(offsets)), np.append(word_counts + 1, 1))
    reversed_symbols = symbols[::-1]
    num_symbols = len(symbols)
    covered_until = np.zeros(len(symbols), dtype=np.int64)
    runs = []
    for positions, lags in _iter_seed_matches(symbols, text_idx, (min_length + 1) // 2):
        is_uncovered = positions > covered_until[lags]
        for pos, lag in zip(
            positions[is_uncovered].tolist(), lags[is_uncovered].tolist()
        ):
            if pos <= covered_until[lag]:
                continue
            start = pos - _match_length(reversed_symbols, num_symbols - pos - lag, lag)
            end = pos + lag + _match_length(symbols, pos, lag)
            covered_until[lag] = end - lag
            if end - start >= max(min_length, 2 * lag):
                runs.append((start - text_idx[start] - 1, lag, end - start))
                # Multiples of the period would match the same span. They are seeded later, so
                # marking them as covered reports each run only with its minimal period.
                multiples = np.arange(2 * lag, end - start, lag)
                covered_until[multiples] = np.maximum(
                    covered_until[multiples], end - multiples
                )
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _iter_seed_matches(
    symbols: np.ndarray, text_idx: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of positions and lags of repeated k-grams, by position, then lag.

    The index is a sorted array of keys, with the (text, k-gram) hash in the high bits and the
    position in the low bits. Hash collisions only add false seeds, which extension rejects.
    """
    num_kgrams = max(len(symbols) - k + 1, 0)
    parts = [
        text_idx[:num_kgrams],
        *(symbols[shift : shift + num_kgrams] for shift in range(k)),
    ]
    hashes = mix64(
        sum(
            part.view(np.uint64) * coeff
            for part, coeff in zip(parts, hash_multipliers(k + 1))
        )
    )
    position_bits = (3 * len(symbols) + k).bit_length()
    index = np.sort(
        hashes.view(np.int64) >> position_bits << position_bits | np.arange(num_kgrams)
    )
    entries = np.flatnonzero(index[1:] >> position_bits == index[:-1] >> position_bits)
    positions = index[entries] & (2**position_bits - 1)
    max_lags = 2 * (positions & -positions) + k - 2
    match_counts = (
        np.searchsorted(index, index[entries] + max_lags, side="right") - entries - 1
    )
    order = np.flatnonzero(match_counts)
    order = order[np.argsort(positions[order])]
    batch_ids = np.cumsum(match_counts[order]) // _PAIRS_PER_BATCH
    for batch in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        left_idx = np.repeat(batch, match_counts[batch])
        right_idx = concat_ranges(entries[batch] + 1, match_counts[batch])
        yield positions[left_idx], index[right_idx] - index[entries[left_idx]]


def _match_length(symbols: np.ndarray, start: int, lag: int) -> int:
    """Return the common prefix length at ``start`` and ``start + lag``, using growing windows."""
    pos, window_size = start, 64
    while True:
        shifted = symbols[pos + lag : pos + lag + window_size]
        mismatches = symbols[pos : pos + len(shifted)] != shifted
        first_mismatch = int(mismatches.argmax())
        if mismatches[first_mismatch]:
            return pos + first_mismatch - start
        pos = pos + window_size
        window_size = 4 * window_size
