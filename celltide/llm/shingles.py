"""Word shingle sets for documents, with pre- and post-processing shared by operators on them.

Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle size
yields one shingle, and a text without words an empty set. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm.components import with_component
from celltide.llm.corpus import join_by_doc_id, map_texts, stored
from celltide.llm.ragged import (
    WHITESPACE,
    Words,
    as_lists,
    build_byte_table,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
)

SUMMARY_SCHEMA = "size BIGINT, set_high BIGINT, set_low BIGINT"

_WORD_TABLE = build_byte_table(WHITESPACE)


@dataclass(frozen=True)
class Similarity:
    """The minimum Jaccard similarity, in ``percent``, of two documents' ``shingle_words``-grams."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "the percentage must be from 1 to 100, and a shingle needs a word"
            )

    def allows(self, intersection_size, size, other_size):
        """Return whether two sets with these sizes and this intersection meet the threshold.

        The arguments may be scalars, arrays or columns.
        """
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
    words = Words.of(texts, _WORD_TABLE)
    # Zero-pad each text so that a short one still fills a shingle.
    shifts = shingle_words * np.arange(len(texts))
    padded = np.zeros(
        len(words.starts) + shingle_words * (len(texts) + 1), dtype=np.uint64
    )
    padded[concat_ranges(words.offsets[:-1] + shifts, words.counts)] = words.hashes()
    num_windows = len(padded) - shingle_words
    weights = hash_multipliers(shingle_words)
    hashes = mix64(
        sum(padded[i : i + num_windows] * weight for i, weight in enumerate(weights))
    )
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    sets = []
    for start, count in zip((words.offsets[:-1] + shifts).tolist(), counts.tolist()):
        sorted_hashes = np.sort(hashes[start : start + count])
        sets.append(
            np.append(
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )
    return sets


def summarise_sets(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Return the :data:`SUMMARY_SCHEMA` columns: each set's size and its digest's two halves."""
    digests = b"".join(
        hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return [np.array([len(shingles) for shingles in sets]), high, low]


def sets_to_arrow(sets: list[np.ndarray]) -> pa.ListArray:
    return as_lists(
        np.concatenate(sets).view(np.int64),
        lengths_to_offsets([len(shingles) for shingles in sets]),
    )


def materialize_shingle_sets(
    texts: DataFrame, doc_ids: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize ``set_id``, ``doc_id``, ``size`` and ``shingles`` for texts in ``doc_ids``."""

    def shingle_chunk(chunk: pa.Array) -> list:
        return [sets_to_arrow(compute_shingle_sets(chunk, similarity.shingle_words))]

    sets = map_texts(
        join_by_doc_id(texts, doc_ids, "left_semi"),
        shingle_chunk,
        "shingles ARRAY<BIGINT>",
    )
    sets_with_ids = sets.withColumns(
        {
            "set_id": F.monotonically_increasing_id(),
            "size": F.size("shingles").cast("long"),
        }
    )
    return stored(sets_with_ids, "sets")


def get_linkable_ids(summaries: DataFrame) -> DataFrame:
    """Return one :data:`SUMMARY_SCHEMA` row per non-null ``doc_id`` with a non-empty set.

    ``is_mixed`` is true if the id has more than one distinct set.
    """
    grouped = summaries.filter("size > 0 AND doc_id IS NOT NULL").groupBy("doc_id")
    return grouped.agg(
        *(F.max(name).alias(name) for name in ("size", "set_high", "set_low")),
        (F.min("set_low") < F.max("set_low")).alias("is_mixed"),
    )


def find_duplicate_sets(linkable_ids: DataFrame) -> DataFrame:
    """Return the ids from :func:`get_linkable_ids` whose set duplicates that of a smaller id.

    ``first`` is the smallest id with the same set. Ids flagged ``is_mixed`` are ignored.
    """
    digest_cols = ["set_high", "set_low"]
    single_set_ids = linkable_ids.filter("NOT is_mixed").select("doc_id", *digest_cols)
    canonical_ids = single_set_ids.groupBy(*digest_cols).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("ids")
    )
    duplicates = single_set_ids.join(
        stored(canonical_ids.filter("ids > 1"), "firsts"), digest_cols
    )
    return stored(
        duplicates.filter("doc_id > first").select("doc_id", "first"), "copies"
    )


def assign_component_ids(
    summaries: DataFrame, duplicates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each summary row.

    A duplicate inherits the component of the smallest id with the same set.
    """
    df = with_component(
        summaries.select("doc_id", "size"), duplicates, "doc_id", "first"
    )
    df = with_component(df, components, "first", "component_id")
    return df.select("doc_id", F.col("size").alias("n_shingles"), "component_id")
