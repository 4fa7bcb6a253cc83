"""Base class and micro-batch utilities shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from celltide.runtime import cached, temporary_settings
from celltide.sources.tables import Table
from celltide.sources.topics import Frontier, Topics, caught_up

# RocksDB keeps aggregation state on executor disks instead of the heap. With changelog
# checkpointing, each batch uploads only its state changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """The rows of a micro-batch and its idempotency token.

    ``token`` is stable across replays but changes if the stream restarts without its checkpoint.
    Tables use it to write each batch exactly once.
    """

    rows: DataFrame
    token: str


def run_stream(
    df: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    checkpoint: str,
    interval_seconds: float | None = None,
    output_mode: str = "append",
    cache: bool = True,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` on each micro-batch of ``df``.

    With a trigger interval, the query runs until stopped. Otherwise it processes the available
    data and terminates. Progress is saved to ``checkpoint`` after each batch. With ``cache``,
    each batch is computed only once and empty batches are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = MicroBatch(batch_df, f"{query_id}-{batch_id}")
        if not cache:
            batch_handler(batch)
            return
        with cached(batch_df):
            # count() evaluates every partition, committing its state even if no write follows.
            if batch_df.count():
                batch_handler(batch)

    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )
    with temporary_settings(df.sparkSession, STATE_SETTINGS):
        return writer.foreachBatch(process_batch).start()


class StreamJob(ABC):
    """Base class for jobs that transform a message stream and write the results to tables."""

    # Use "update" when :meth:`prepare` aggregates, so that batches contain the changed rows.
    output_mode = "append"

    # Set to False for stateless jobs that read each batch only once.
    caches_batch = True

    # Reports the time up to which the topics have been consumed. Requires unfiltered batches.
    frontier: Frontier = staticmethod(caught_up)

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Define the transformations applied to the streaming DataFrame."""

    @abstractmethod
    def handle(self, batch: MicroBatch) -> None:
        """Write one micro-batch. The same batch is replayed after a failure."""

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        interval_seconds: float | None = None,
    ) -> StreamingQuery:
        """Start the job, or resume it from ``checkpoint``."""

        def handle_and_bundle(batch: MicroBatch) -> None:
            self.handle(batch)
            for table in self._tables():
                table.bundle()

        return run_stream(
            self.prepare(messages),
            handle_and_bundle,
            checkpoint,
            interval_seconds,
            self.output_mode,
            self.caches_batch,
        )

    def follow(
        self,
        topics: Topics,
        topic_names: Sequence[str],
        checkpoint: str,
        interval_seconds: float | None = None,
    ) -> StreamingQuery:
        """Set ``frontier`` from the given topics and call :meth:`start` on their stream."""
        self.frontier = topics.frontier(topic_names)
        return self.start(topics.stream(topic_names), checkpoint, interval_seconds)

    def catch_up(self, messages: DataFrame, checkpoint: str) -> Self:
        """Process all available messages, then stop."""
        self.start(messages, checkpoint).awaitTermination()
        return self

    def compact(self) -> list[str]:
        """Compact each of the job's own tables. Safe to call while the job runs elsewhere.

        Returns the superseded paths, which are no longer needed.
        """
        for table in self._tables():
            table.compact()
        return [path for table in self._tables() for path in table.superseded_paths()]

    def _tables(self) -> list[Table]:
        return [attr for attr in vars(self).values() if isinstance(attr, Table)]


def preview(df: DataFrame, n: int = 10) -> None:
    """Print the first ``n`` rows of a batch report."""
    df.show(n, truncate=False)
