import pytest
from pyspark.sql import functions as F

from celltide.llm import fingerprints
from celltide.runtime import create_small_dataframe
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    shingles,
)


def estimate_overlap_metrics(spark, pairs, k=fingerprints.SKETCH_SIZE):
    texts = create_small_dataframe(spark, pairs, "one STRING, other STRING")
    sketches = texts.select(
        *(fingerprints.sketch(name, k).alias(name) for name in texts.columns)
    )
    left, right = F.col("one"), F.col("other")
    return sketches.select(
        fingerprints.estimate_jaccard(left, right, k),
        fingerprints.estimate_containment(left, right, k),
        fingerprints.estimate_distinct_count(fingerprints.merge(left, right, k), k),
    ).collect()


def exact_overlap_metrics(left, right):
    left = shingles(left, lower=False)
    right = shingles(right, lower=False)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left | right),
    )


def make_overlapping_pairs(size):
    words = random_words(size, 3 * size)
    return [
        (" ".join(words[:size]), " ".join(words[n * size // 4 :][: 2 * size]))
        for n in range(5)
    ]


def test_estimates_are_exact_for_short_texts(spark):
    pairs = make_overlapping_pairs(40)
    assert estimate_overlap_metrics(spark, pairs) == [
        pytest.approx(exact_overlap_metrics(*pair)) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    pairs = make_overlapping_pairs(5_000)
    for actual, pair in zip(estimate_overlap_metrics(spark, pairs, k=512), pairs):
        assert actual[:2] == pytest.approx(exact_overlap_metrics(*pair)[:2], abs=0.08)
        assert actual[2] == pytest.approx(exact_overlap_metrics(*pair)[2], rel=0.15)


def test_estimates_handle_null_and_empty_texts(spark):
    pairs = [(None, ""), ("", "a"), ("a", None)]
    assert estimate_overlap_metrics(spark, pairs) == [(1, 1, 0), (0, 1, 1), (0, 0, 1)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = random_words(1, 3_000)
    chunks = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 2_996, 100)
    ]
    df = create_small_dataframe(
        spark, [*chunks, (None, None), (1, " ".join(words))], "branch INT, text STRING"
    )
    merged = fingerprints.merge_sketches(
        df.withColumn("sketch", fingerprints.sketch("text")), ["branch"]
    )
    actual = collect_by_id(merged, "branch")
    assert (
        actual[None].sketch == actual[1].sketch
        and len(actual[1].sketch) == fingerprints.SKETCH_SIZE
    )


def test_fingerprints_edge_cases_without_python_udfs(spark):
    df = fingerprints.fingerprint_documents(make_documents_df(spark, EDGE_CASE_TEXTS))
    restored = fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(F.col("sketch")))
    actual = collect_by_id(df.withColumn("restored", restored))
    assert [actual[n].n_shingles for n in range(len(EDGE_CASE_TEXTS))] == [
        len(shingles(t)) for t in EDGE_CASE_TEXTS
    ]
    assert all(row.sketch == row.restored for row in actual.values())
    assert actual[4].sketch == actual[5].sketch
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
    assert fingerprints.fingerprint_documents(make_documents_df(spark, [])).count() == 0
