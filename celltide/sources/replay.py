"""Replay a table of historical messages in bounded micro-batches, in broker delivery order."""

from __future__ import annotations

import math
import re
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltide.operators.shaping import broadcast_if_small
from celltide.runtime import get_core_count, has_few_splits, materialize
from celltide.schemas import MESSAGE_SCHEMA
from celltide.sources import filesystem
from celltide.sources.topics import (
    FILES_PER_BATCH,
    MESSAGES_PER_BATCH,
    FolderTopics,
    Frontier,
)

# Offsets are bucketed into ranges. These roughly cap the number of ranges per batch and per table.
_RANGES_PER_BATCH = 1024
_RANGES_PER_TABLE = 500_000
_RANGE_BYTES = 96
_FILES_PER_TASK = 4
# Spark part-file names contain the writing task's index and a file counter within that task.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)\..*parquet")


@dataclass(frozen=True)
class StoredTopics:
    """Topics backed by the Parquet table at ``path``, whose rows may be in any order.

    Each micro-batch has at most ``messages_per_batch`` messages and takes the next offset range of
    each partition. To allow this, a table larger than one batch is sorted once into the ``replay``
    folder, which is reused after a restart. The source table is never modified.
    """

    spark: SparkSession
    path: str
    replay: str
    messages_per_batch: int = MESSAGES_PER_BATCH

    def publish(self, lines: DataFrame, topic: str) -> None:
        raise ValueError(
            f"{self.path} holds past messages only; publish to its as_folder()"
        )

    def read(self, topics: Sequence[str]) -> DataFrame:
        return self._in_place.read(topics)

    def stream(self, topics: Sequence[str]) -> DataFrame:
        return self._in_batches.stream(topics)

    def frontier(self, topics: Sequence[str]) -> Frontier:
        return self._in_batches.frontier(topics)

    def as_folder(self) -> FolderTopics:
        """Return the sorted copy of the table, to which more messages can be published.

        File streams read in modification-time order, so the sorted files are moved into place in
        order, with increasing timestamps. If this is interrupted, the next call resumes it.
        """
        completed_attempts = filesystem.list_names(self.spark, f"{self.replay}/_sorted")
        attempt_id = completed_attempts[0] if completed_attempts else self._sort()
        start_millis, records_per_file = map(int, attempt_id.split("-"))
        staging_dir = f"{self.replay}/_sorting/{attempt_id}"
        matches = filter(
            None,
            map(
                _PART_FILE_PATTERN.fullmatch,
                filesystem.list_names(self.spark, staging_dir),
            ),
        )
        part_files = sorted(
            (int(match[1]), int(match[2]), match[0]) for match in matches
        )
        for index_from_end, (task_index, file_index, name) in enumerate(
            part_files, -len(part_files)
        ):
            target = f"{self.replay}/offsets-{task_index:09d}-{file_index:06d}.parquet"
            modified_millis = start_millis + 1000 * index_from_end
            filesystem.move_file(
                self.spark, f"{staging_dir}/{name}", target, modified_millis
            )
        files_per_batch = min(
            max(self.messages_per_batch // records_per_file, 1), FILES_PER_BATCH
        )
        return FolderTopics(self.spark, self.replay, files_per_batch)

    def _sort(self) -> str:
        """Write a sorted copy, sized for one file per core per batch, and return the attempt ID."""
        files_per_batch = min(get_core_count(self.spark), FILES_PER_BATCH)
        records_per_file = max(
            min(self.messages_per_batch, self._count) // files_per_batch, 1
        )
        range_size = max(
            self.messages_per_batch // _RANGES_PER_BATCH,
            self._count // _RANGES_PER_TABLE,
        )
        # Each task's last file is only partly full, so have every task write several files.
        num_partitions = max(
            math.ceil(self._count / (_FILES_PER_TASK * records_per_file)), 1
        )
        writer = sort_by_delivery_order(
            self._table(), max(range_size, 1), num_partitions
        ).write
        attempt_id = f"{time.time_ns() // 10**6}-{records_per_file}"
        writer.option("maxRecordsPerFile", records_per_file).parquet(
            f"{self.replay}/_sorting/{attempt_id}"
        )
        filesystem.create_marker(self.spark, f"{self.replay}/_sorted/{attempt_id}")
        return attempt_id

    def _table(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    @cached_property
    def _count(self) -> int:
        return self._table().count()

    @cached_property
    def _in_place(self) -> FolderTopics:
        min_partitions = (
            get_core_count(self.spark) if has_few_splits(self._table()) else None
        )
        return FolderTopics(
            self.spark, self.path, files_per_batch=None, min_partitions=min_partitions
        )

    @cached_property
    def _in_batches(self) -> FolderTopics:
        is_sorted = filesystem.exists(self.spark, f"{self.replay}/_sorted")
        if is_sorted or self._count > self.messages_per_batch:
            return self.as_folder()
        return self._in_place


def sort_by_delivery_order(
    messages: DataFrame, range_size: int, num_partitions: int
) -> DataFrame:
    """Interleave topic partitions by arrival time, preserving offset order within each.

    Each range of ``range_size`` offsets is ordered by the earliest arrival time in that range or
    any later one. This value never decreases within a partition, even if broker timestamps do.
    """
    range_keys = ["topic", "partition_no", "range_no"]
    bucketed_df = messages.withColumn(
        "range_no", F.expr(f"msg_offset div {range_size}")
    )
    ranges_df = bucketed_df.groupBy(*range_keys).agg(F.min("arrived_at").alias("due"))
    reverse_window = Window.partitionBy("topic", "partition_no").orderBy(
        F.desc("range_no")
    )
    ranges_df = materialize(
        ranges_df.withColumn("due", F.min("due").over(reverse_window))
    )
    joined_df = bucketed_df.join(
        broadcast_if_small(ranges_df, ranges_df.count(), _RANGE_BYTES),
        range_keys,
        "left",
    )
    sort_columns = ("due", "topic", "partition_no", "msg_offset")
    sorted_df = joined_df.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    return sorted_df.select(*messages.columns)
