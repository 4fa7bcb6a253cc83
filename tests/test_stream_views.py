"""Streaming results must be independent of batch boundaries, read order, replays and compaction."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from celltide.plans import sql
from celltide.streaming import behavior_views, delivery_views, sensor_views
from tests.samples import (
    TopicFeed,
    timestamp_at,
    encode_envelope,
    encode_event,
    make_df,
    make_messages,
    make_time_key,
    sorted_tuples,
)


def run_with_crash_and_restart(spark, tmp_path, make_job, batches, topics):
    """Write the first batch, crash before checkpointing, compact, then restart with all batches."""
    feed = TopicFeed(spark, tmp_path / "topics")
    checkpoint = str(tmp_path / "progress")
    feed.deliver(batches[0])
    failing_job = make_job()
    write_batch = failing_job.handle

    def write_and_crash(batch):
        write_batch(batch)
        raise RuntimeError("crash")

    failing_job.handle = write_and_crash
    with pytest.raises(StreamingQueryException, match="crash"):
        failing_job.catch_up(feed.topics.stream(topics), checkpoint)
    failing_job.compact()
    for batch in batches[1:]:
        feed.deliver(batch)
    return make_job().catch_up(feed.topics.stream(topics), checkpoint)


def split_into_random_batches(dataset, table_name):
    table = pq.read_table(dataset.path(table_name))
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[start::3]) for start in range(3)]


def make_totals_job(spark, root, dataset):
    job = behavior_views.UserItemTotals(spark, root)
    job.start_from(dataset.table("rating_history"))
    return job


def plain_job_factory(job_class):
    return lambda spark, root, _: job_class(spark, root)


def audited_job_factory(job_class):
    def make_job(spark, root, dataset):
        job = job_class(spark, root, keep_history=True)
        if job.audit.registrations.is_new():
            job.audit.import_manifest(dataset.table("manifest_keys"))
        return job

    return make_job


def test_correction_can_remove_minute_from_rollup(spark, tmp_path, root):
    first_key = make_time_key(timestamp_at(0))
    second_key = make_time_key(timestamp_at(60))
    writes = [
        (first_key, "9"),
        (second_key, "1"),
        (first_key, "2"),
        (second_key, "ERR"),
    ]
    rows = make_messages(
        [encode_envelope(key, {"f:a": value}) for key, value in writes]
    )
    job = run_with_crash_and_restart(
        spark,
        tmp_path,
        lambda: sensor_views.ChannelRollup(spark, root),
        [rows[:2], rows[2:]],
        ["in"],
    )
    assert sorted_tuples(job.read()) == [
        ("t", "f:a", timestamp_at(0), 1, 2.0, 2.0, 2.0)
    ]


def test_heavy_hitters_meet_error_bounds_with_small_sketch(spark, tmp_path, root):
    rng = random.Random(6)
    num_counters = 39
    min_support = 0.05
    items = (
        [rng.randrange(100, 5000) for _ in range(3000)]
        + [1] * 900
        + [2] * 230
        + [3] * 100
    )
    rng.shuffle(items)
    items += [4] * 240
    rows = make_messages([encode_event("U1", "1", f"D{item}", "") for item in items])
    batches = [rows[start : start + 1200] for start in range(0, len(rows), 1200)]
    job = run_with_crash_and_restart(
        spark,
        tmp_path,
        lambda: behavior_views.HeavyHitters(spark, root, num_counters),
        batches,
        ["in"],
    )
    exact_counts = Counter(items)
    heavy_hitters = sorted_tuples(job.read(min_support))
    assert [item for item, _, _ in heavy_hitters] == [1, 2, 4]
    for item, estimate, total in heavy_hitters:
        assert total == len(items)
        assert abs(estimate - exact_counts[item]) <= total / (num_counters + 1)
    assert len(job.table.read().first().counts) <= num_counters


def test_delivery_estimates_count_distinct_keys(spark, tmp_path, root):
    keys = [("long", str(n % 4000)) for n in range(6000)] + [
        ("short", ""),
        ("short", ""),
    ]
    rows = make_messages([encode_envelope(key, {}, filename) for filename, key in keys])
    job = run_with_crash_and_restart(
        spark,
        tmp_path,
        lambda: delivery_views.DeliveryEstimates(spark, root),
        [rows[:3000], rows[3000:]],
        ["in"],
    )
    expected_counts = make_df(
        spark, [("long", 4100)], "filename STRING, expected BIGINT"
    )
    long_file, short_file = sorted_tuples(job.compared_with(expected_counts))
    assert long_file == ("long", 6000, 4100, pytest.approx(4000, rel=0.03))
    assert short_file == ("short", 2, None, 1)
