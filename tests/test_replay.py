"""Tests for replaying stored message tables in bounded micro-batches, using synthetic messages."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from celltide.plans import catalog, sql
from celltide.runtime import temporary_settings
from celltide.sources import filesystem
from celltide.sources.dataset import TABLE_SCHEMAS
from celltide.sources.replay import StoredTopics
from celltide.sources.topics import KafkaTopics
from celltide.streaming import runner
from tests.samples import make_arrow_table, timestamp_at, make_df, sorted_tuples

STREAMS_BY_SOURCE = {
    "behavior_messages": ["ingest_behavior_stream", "daily_top_items_stream"],
    "sensor_messages": [
        "ingest_sensor_stream",
        "file_completion_stream",
        "retire_finished_files",
    ],
}


def test_batches_are_bounded_offset_ordered_and_report_frontier(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    partition_sizes = {0: 150, 1: 40, 2: 10}
    rows = [
        ("in", partition, offset, timestamp_at(offset + rng.randrange(90)), None)
        for partition, size in partition_sizes.items()
        for offset in rng.sample(range(1000), size)
    ]
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS["sensor_messages"]), tmp_path / "table"
    )
    batches, frontiers = [], []

    def replay(fail_at: int | None = None):
        topics = StoredTopics(
            spark, str(tmp_path / "table"), str(tmp_path / "replay"), 48
        )
        get_frontier = topics.frontier(["in"])

        def process_batch(batch):
            if len(batches) == fail_at:
                raise RuntimeError("crash")
            batches.append(
                sorted_tuples(batch.rows, "partition_no", "msg_offset", "arrived_at")
            )
            frontiers.append(get_frontier(batch.rows))

        query = runner.run_stream(
            topics.stream(["in"]), process_batch, str(tmp_path / "progress")
        )
        query.awaitTermination()

    allowed_moves = iter(range(5))
    move_file = filesystem.move_file
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            filesystem,
            "move_file",
            lambda *args: (next(allowed_moves), move_file(*args)),
        )
        replay()
    with pytest.raises(StreamingQueryException, match="crash"):
        replay(fail_at=2)
    replay()

    assert max(map(len, batches)) <= 48 and len(batches) <= 10
    delivered = [message for batch in batches for message in batch]
    assert sorted(delivered, key=lambda message: message[0]) == sorted(
        row[1:4] for row in rows
    )
    for next_index, frontier in enumerate(frontiers, 1):
        pending_arrivals = (
            arrived_at for batch in batches[next_index:] for *_, arrived_at in batch
        )
        assert frontier == min(pending_arrivals, default=None)


def test_kafka_reports_frontier_only_for_full_batches(spark):
    rows = [("in", n % 2, n, timestamp_at(n * (1 + n % 2)), None) for n in range(10)]
    batch = make_df(spark, rows, "sensor_messages")
    frontier_fns = [
        KafkaTopics(spark, "", messages_per_batch=n).frontier(["in"]) for n in (11, 12)
    ]
    assert [get_frontier(batch) for get_frontier in frontier_fns] == [
        timestamp_at(8),
        None,
    ]
