"""Topics of keyless messages, backed by Kafka or by a Parquet folder when there is no broker."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.functions.clock import time_literal
from celltide.runtime import utc_now
from celltide.schemas import MESSAGE_SCHEMA
from celltide.sources import filesystem

MESSAGES_PER_BATCH = 10_000_000
FILES_PER_BATCH = 1_000

# Maps a micro-batch to the earliest ``arrived_at`` that later batches can still read from the
# backlog, or to None if the stream has caught up.
Frontier = Callable[[DataFrame], datetime | None]

_FILE_TIME_COLUMN = "_metadata.file_modification_time"


class Topics(Protocol):
    """A backend for topics. Messages follow :data:`celltide.schemas.MESSAGE_SCHEMA`."""

    spark: SparkSession

    def publish(self, lines: DataFrame, topic: str) -> None:
        """Publish the ``line`` column as one UTF-8 message per row, raising on failure."""

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Return all messages currently in the topics as a batch DataFrame."""

    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Return the topics as one streaming DataFrame, starting from the earliest message."""

    def frontier(self, topics: Sequence[str]) -> Frontier:
        """Return a function that reports the stream's arrival-time progress after each batch."""


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka`` connector on the classpath.

    Sends are retried until all replicas acknowledge them; a timeout fails the job. Large
    partitions are split across several read tasks. Streams process a backlog in micro-batches of
    at most ``messages_per_batch``. ``options`` are passed through to the connector.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    retries: int = 10
    messages_per_task: int = 500_000
    messages_per_batch: int = MESSAGES_PER_BATCH

    def write_options(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.retries": str(self.retries),
            "topic": topic,
            **self.options,
        }

    def read_options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(self.messages_per_task),
            **self.options,
        }

    def stream_options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **self.read_options(topics),
        }

    def publish(self, lines: DataFrame, topic: str) -> None:
        values_df = lines.selectExpr("CAST(line AS BINARY) AS value")
        values_df.write.format("kafka").options(**self.write_options(topic)).save()

    def read(self, topics: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.read_options(topics))
        return from_kafka_records(reader.load())

    def stream(self, topics: Sequence[str]) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.stream_options(topics)
        )
        return from_kafka_records(reader.load())

    def frontier(self, topics: Sequence[str]) -> Frontier:
        """Track the latest arrival time of the slowest partition while batches are full.

        This relies on a full batch reading from every partition's backlog, and on broker
        timestamps increasing within a partition.
        """

        def get_slowest_partition_time(batch: DataFrame) -> datetime | None:
            partition_stats_df = batch.groupBy("topic", "partition_no").agg(
                F.expr("max(arrived_at) AS reached"), F.expr("count(*) AS taken")
            )
            # The connector rounds each partition's share of the limit down, so add one for each.
            slowest_time, padded_count = partition_stats_df.selectExpr(
                "min(reached)", "coalesce(sum(taken + 1), 0)"
            ).first()
            return slowest_time if padded_count > self.messages_per_batch else None

        return get_slowest_partition_time


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema, dropping the key. Timestamps are in UTC."""
    return records.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS msg_offset",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + CAST(unix_micros(timestamp) * 0.000001"
        " AS INTERVAL SECOND) AS arrived_at",
        "value AS payload",
    )


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files at ``path``. Supports one publisher at a time.

    Each publishing task acts as a topic partition. Spark retries failed tasks, and a job that still
    fails publishes nothing. Streams read files of any age in write order, at most
    ``files_per_batch`` per micro-batch, and add each file's modification time as ``filed_at``.
    If ``min_partitions`` is set, messages are repartitioned into that many Spark partitions.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = FILES_PER_BATCH
    min_partitions: int | None = None

    def publish(self, lines: DataFrame, topic: str) -> None:
        # The low 33 bits of monotonically_increasing_id() are the row index within the partition.
        row_index = F.expr(f"monotonically_increasing_id() & {2**33 - 1}")
        messages = lines.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition_no"),
            (row_index + self._next_offset(topic)).alias("msg_offset"),
            time_literal(utc_now()).alias("arrived_at"),
            F.expr("CAST(line AS BINARY) AS payload"),
        )
        messages.write.mode("append").parquet(self.path)

    def read(self, topics: Sequence[str]) -> DataFrame:
        paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        return self._subscribe(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(*paths), topics
        )

    def stream(self, topics: Sequence[str]) -> DataFrame:
        messages = stream_parquet(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )
        return self._subscribe(
            messages.withColumn("filed_at", F.unix_micros(_FILE_TIME_COLUMN)), topics
        )

    def frontier(self, topics: Sequence[str]) -> Frontier:
        """Track the earliest arrival time in files newer than the batch, scanning each once."""
        pending_arrivals: dict[int, datetime] = {}

        def get_earliest_unread_time(batch: DataFrame) -> datetime | None:
            max_filed_at = batch.select(F.max("filed_at")).first()[0]
            all_messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
            is_new_file = F.col(_FILE_TIME_COLUMN) > F.timestamp_micros(
                F.lit(max([max_filed_at, *pending_arrivals]))
            )
            new_messages = all_messages.filter(
                is_new_file & F.col("topic").isin(*topics)
            )
            by_file = new_messages.groupBy(
                F.unix_micros(_FILE_TIME_COLUMN).alias("filed_at")
            )
            pending_arrivals.update(by_file.agg(F.min("arrived_at")).dropna().collect())
            for filed_at in [
                filed_at for filed_at in pending_arrivals if filed_at <= max_filed_at
            ]:
                del pending_arrivals[filed_at]
            return min(pending_arrivals.values(), default=None)

        return get_earliest_unread_time if self.files_per_batch else caught_up

    def _subscribe(self, messages: DataFrame, topics: Sequence[str]) -> DataFrame:
        messages = messages.filter(F.col("topic").isin(*topics))
        if self.min_partitions:
            return messages.repartition(
                self.min_partitions, "partition_no", "msg_offset"
            )
        return messages

    def _next_offset(self, topic: str) -> int:
        """Return the topic's largest offset plus one, and persist it as a high-water mark.

        Predicate pushdown skips messages below the last mark. The mark is only a lower bound, so
        it stays valid if publishing fails, and it prevents offset reuse once old files are deleted.
        """
        if not filesystem.exists(self.spark, self.path):
            return 0
        offsets_dir = f"{self.path}/_offsets/{topic}"
        high_water_mark = max(
            map(int, filesystem.list_names(self.spark, offsets_dir)), default=0
        )
        new_messages = self.read([topic]).filter(F.col("msg_offset") >= high_water_mark)
        next_offset = new_messages.selectExpr(
            f"coalesce(max(msg_offset) + 1, {high_water_mark})"
        ).first()[0]
        if next_offset > high_water_mark:
            filesystem.create_marker(self.spark, f"{offsets_dir}/{next_offset}")
        return next_offset


def caught_up(batch: DataFrame) -> None:
    """Report no backlog. This is the frontier of streams that read all available data per batch."""


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame over existing and future Parquet files at ``path``."""
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    elif not filesystem.exists(spark, path):
        filesystem.make_folder(spark, path)
    # By default Spark ignores files over a week older than the newest, such as restored files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "3650000d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
