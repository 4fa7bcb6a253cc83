"""Bottom-k sketches of word shingles, implemented entirely with column expressions.

A sketch is the sorted array of the ``k`` smallest distinct 64-bit shingle hashes. It is a uniform
sample of the shingle set, coordinated across texts, so comparing two sketches estimates the overlap
of their texts, and the sketch of a union is the bottom ``k`` of the combined sketches. A text with
fewer than ``k`` shingles is represented in full, and estimates between such texts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.llm.corpus import evaluate_once, sanitize_text

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MERGE_FAN_IN = 64
_MERGE_LEVELS = 3


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text, using case-sensitive words split on ASCII whitespace.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null text or one with
    no words yields an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        num_shingles = F.when(
            F.size(words) > 0, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            F.slice(words, 1, F.coalesce(num_shingles, F.lit(0))),
            lambda _, start: F.xxhash64(
                *(F.get(words, start + n) for n in range(shingle_words))
            ),
        )

    words = F.array_remove(F.split(sanitize_text(text), r"[\x20\x09-\x0D]+"), "")
    return _bottom_k(evaluate_once(words, hash_shingles), k)


def fingerprint_documents(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and the estimated distinct shingle count for each row."""
    sketches = docs.select("doc_id", sketch("text", k).alias("sketch"))
    return sketches.withColumn(
        "n_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return _bottom_k(F.concat(left, right), k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` (for example a book or a source) and merge each group's ``sketch`` values.

    Null keys form their own group, and null sketches are treated as empty. To tolerate skewed
    groups, this uses a tree aggregation with a fan-in of 64 above the lowest level.
    """
    key = F.struct(*keys).alias("key")
    branch = F.pmod(F.xxhash64("sketch"), _MERGE_FAN_IN**_MERGE_LEVELS).alias("branch")
    partials = df.select(key, branch, "sketch")
    merged_sketch = _bottom_k(F.flatten(F.collect_set("sketch")), k).alias("sketch")
    for _ in range(_MERGE_LEVELS + 1):
        partials = partials.groupBy("key", "branch").agg(merged_sketch)
        partials = partials.withColumn(
            "branch", F.floor(F.col("branch") / _MERGE_FAN_IN)
        )
    return partials.select("key.*", "sketch")


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
    left, right = _comparable_hashes(left, right, k), _comparable_hashes(right, left, k)
    intersection_size = F.size(F.array_intersect(left, right))
    return _safe_ratio(intersection_size, F.size(F.array_union(left, right)))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles in ``reference``; 1 if ``query`` is empty.

    Returns null if ``reference`` is so much larger that no hash of ``query`` falls within the
    range covered by its sketch.
    """
    comparable = _comparable_hashes(query, reference, k)
    containment = _safe_ratio(
        F.size(F.array_intersect(comparable, reference)), F.size(comparable)
    )
    return F.when((F.size(comparable) > 0) | (F.size(query) == 0), containment)


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate distinct shingles: exact below ``k``, else relative error about ``1 / sqrt(k)``."""
    hash_space_fraction = (F.get(hashes, k - 1).cast("double") + 2.0**63 + 1) / 2.0**64
    estimate = F.greatest(F.round((k - 1) / hash_space_fraction), F.lit(k))
    return F.when(F.size(hashes) >= k, estimate).otherwise(F.size(hashes)).cast("long")


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def sketch_from_hex(text: Column) -> Column:
    hex_hashes = F.regexp_extract_all(text, F.lit("[0-9A-F]{16}"), 0)
    return F.transform(hex_hashes, lambda x: F.conv(x, 16, -10).cast("long"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Filter ``hashes`` to the range in which the sketch ``other`` is known to be complete."""
    max_hash = F.coalesce(F.get(other, k - 1), F.lit(2**63 - 1))
    return F.filter(hashes, lambda value: value <= max_hash)


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator == 0, 1.0).otherwise(numerator / denominator)
