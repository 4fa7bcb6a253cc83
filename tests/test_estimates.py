"""Test that approximate queries match exact results within their stated error bounds."""

import math

import pytest

from celltide.plans import behavior, readings, sql
from tests.comparison import run_reference_sql
from tests.samples import sorted_tuples


@pytest.fixture(params=["dataset", "awkward_dataset"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(fragment_name, folder):
    table = run_reference_sql(sql.load_fragment(fragment_name), folder)
    return sorted(zip(*(column.to_pylist() for column in table.columns)))


def near(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantiles(estimates, sorted_values, rank_error):
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((quantile + rank_error) * len(sorted_values)), len(sorted_values)
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_daily_audience(spark, folder):
    expected = get_exact_rows("exact_daily_audience", folder)
    actual = sorted_tuples(behavior.daily_audience_estimates(spark, folder))
    assert actual == [
        (day, ratings, *map(near, counts)) for day, ratings, *counts in expected
    ]


def test_heavy_hitters(spark, folder):
    counts = dict(get_exact_rows("exact_item_counts", folder))
    total = sum(counts.values())
    actual = sorted_tuples(behavior.heavy_hitter_items_stream(spark, folder))
    heavy_hitters = {item for item, count in counts.items() if count >= 0.005 * total}
    assert heavy_hitters <= {row[0] for row in actual}
    for item, estimate, reported_total in actual:
        assert counts[item] >= 0.0025 * total
        assert estimate == pytest.approx(counts[item], abs=0.0025 * total)
        assert reported_total == total


def test_channel_quantiles(spark, folder):
    expected = get_exact_rows("sorted_channel_values", folder)
    actual = sorted_tuples(readings.channel_quantiles(spark, folder))
    assert [row[:4] for row in actual] == [
        (*key, len(values), values[-1]) for *key, values in expected
    ]
    for row, (*_, values) in zip(actual, expected):
        assert_quantiles(row[4:], values, 0.005)
