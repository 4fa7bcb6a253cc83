"""Test the block-wise ordering operators against plain Python, using a small block size."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from celltide.operators import ordering
from celltide.operators.shaping import salted_join
from tests.samples import make_df, sorted_tuples

BLOCK_SIZE = 5


@pytest.fixture(scope="module")
def series():
    rng = random.Random(3)
    densities = {"full": 1.0, "dense": 0.85, "half": 0.5, "sparse": 0.1}
    seconds_by_key = {
        key: [s for s in range(3, 120) if rng.random() < p]
        for key, p in densities.items()
    }
    return {**seconds_by_key, "single": [40]}


@pytest.fixture(scope="module")
def seconds(spark, series):
    rows = [(key, second) for key, values in series.items() for second in values]
    return make_df(spark, rows, "key STRING, second BIGINT").repartition(3)


def test_with_row_number_is_continuous_across_blocks(seconds, series):
    blocked_df = seconds.withColumn("block", F.expr(f"second div {BLOCK_SIZE}"))
    numbered_df = ordering.with_row_number(
        blocked_df, ["key"], ["block"], "second", "place"
    )
    expected = [
        (key, s, n) for key, values in series.items() for n, s in enumerate(values, 1)
    ]
    assert sorted_tuples(numbered_df, "key", "second", "place") == sorted(expected)


def test_with_next_value_skips_empty_blocks(seconds, series):
    result_df = ordering.with_next_value(
        seconds, ["key"], F.expr(f"second div {BLOCK_SIZE}"), "second", "next"
    )
    expected = [
        (k, *pair)
        for k, values in series.items()
        for pair in zip(values, [*values[1:], None])
    ]
    assert sorted_tuples(result_df) == sorted(expected, key=lambda row: row[:2])


def test_find_consecutive_runs_merges_across_blocks(seconds, series):
    expected = []
    for key, values in series.items():
        for _, run in groupby(enumerate(values), lambda pair: pair[1] - pair[0]):
            run_seconds = [second for _, second in run]
            expected.append((key, run_seconds[0], run_seconds[-1]))
    assert sorted_tuples(
        ordering.find_consecutive_runs(seconds, ["key"], "second", BLOCK_SIZE)
    ) == sorted(expected)


def test_find_gaps_ignores_block_boundaries(seconds, series):
    expected = [
        (k, a, b)
        for k, values in series.items()
        for a, b in zip(values, values[1:])
        if b > a + 1
    ]
    assert sorted_tuples(
        ordering.find_gaps(seconds, ["key"], "second", BLOCK_SIZE)
    ) == sorted(expected)


def test_get_latest_records_ranks_nulls_lowest(spark):
    rows = [("a", 1, "z"), ("a", 2, None), ("b", 1, None), ("b", 1, "")]
    versions_df = make_df(spark, rows, "key STRING, time INT, value STRING")
    assert sorted_tuples(
        ordering.get_latest_records(versions_df, ["key"], ["time"])
    ) == [("a", 2, None), ("b", 1, "")]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, seconds, how):
    lookup_df = make_df(
        spark, [("full", 1), ("single", 2), ("absent", 3)], "key STRING, label INT"
    )
    salted_df = salted_join(seconds, lookup_df, ["key"], ["second"], how)
    assert sorted_tuples(salted_df) == sorted_tuples(
        seconds.join(lookup_df, "key", how)
    )
