"""Streaming jobs that track upload delivery without storing cell data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltide.functions.clock import period_start
from celltide.operators.audit import rowkey_counts, rowkeys_per_interval
from celltide.operators.envelopes import (
    validate_envelopes,
    parse_envelopes,
    to_receipts,
)
from celltide.runtime import run_concurrently
from celltide.sources.audit_store import DeliveryAudit
from celltide.sources.tables import Table, distinct_rows, last_write_wins
from celltide.sources.topics import Topics
from celltide.streaming.runner import MicroBatch, StreamJob, preview
from celltide.streaming.sensor_ingest import DEFAULT_INTERVAL_SECONDS


class AuditStream(StreamJob):
    """Maintains the pending row keys and the audit record for each upload."""

    announces = False

    def __init__(self, spark: SparkSession, root: str, keep_history: bool = False):
        self.audit = DeliveryAudit(spark, root, keep_history, self.announces)

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        interval_seconds: float | None = None,
    ) -> StreamingQuery:
        self.audit.settle()
        return super().start(messages, checkpoint, interval_seconds)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return validate_envelopes(messages).drop("payload", "cells")

    def handle(self, batch: MicroBatch) -> None:
        receipts = to_receipts(batch.rows.filter("reason IS NULL"))
        self.audit.record(receipts, batch.token, self.frontier(batch.rows))


class CompletionStream(AuditStream):
    """An audit stream that also emits one completion notification per registration.

    The notification is emitted in the batch that completes the registered file.
    """

    announces = True


def audit_deliveries(
    topics: Topics,
    topic_names: Sequence[str],
    root: str,
    checkpoint: str,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    manifest: DataFrame | None = None,
    announce: bool = False,
    keep_history: bool = False,
) -> StreamingQuery:
    """Start auditing the topics against the uploads registered under ``root``.

    ``manifest`` holds earlier registrations (``filename``, ``rowkey``, ``registered_at``) used to
    initialize a new audit. ``announce`` enables completion notifications.
    """
    job = (CompletionStream if announce else AuditStream)(
        topics.spark, root, keep_history
    )
    if manifest is not None and job.audit.registrations.is_new():
        job.audit.import_manifest(manifest)
    return job.follow(topics, topic_names, checkpoint, interval_seconds)


class UploadProgress(StreamJob):
    """Records the row keys received for each file in each tumbling window of arrival time."""

    def __init__(
        self, spark: SparkSession, root: str, seconds: int = DEFAULT_INTERVAL_SECONDS
    ):
        schema = "interval_start TIMESTAMP_NTZ, filename STRING, rowkey STRING"
        self.arrivals = Table(spark, f"{root}/views/arrivals", schema, distinct_rows)
        self.seconds = seconds

    def prepare(self, messages: DataFrame) -> DataFrame:
        interval_start = period_start("arrived_at", self.seconds).alias(
            "interval_start"
        )
        return parse_envelopes(messages).select(interval_start, "filename", "rowkey")

    def handle(self, batch: MicroBatch) -> None:
        run_concurrently(
            batch.rows.sparkSession,
            lambda: self.arrivals.append(batch.rows, batch.token),
            lambda: preview(rowkey_counts(batch.rows).orderBy("filename")),
        )

    def read(self) -> DataFrame:
        return rowkeys_per_interval(self.arrivals.read())


class DeliveryEstimates(StreamJob):
    """Estimates the number of distinct rows delivered, using one HyperLogLog sketch per file.

    A sketch has at most ``2 ** precision`` registers regardless of file size. The default
    precision gives a standard error of 0.8%.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, precision: int = 14):
        schema = "filename STRING, messages BIGINT, delivered_estimate BIGINT"
        self.table = Table(
            spark, f"{root}/views/deliveries", schema, last_write_wins("filename")
        )
        self.precision = precision

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Hash the row key first because the sketch ignores empty strings.
        sketch = f"hll_sketch_agg(xxhash64(rowkey), {self.precision})"
        return (
            parse_envelopes(messages)
            .groupBy("filename")
            .agg(
                F.expr("count(*) AS messages"),
                F.expr(f"hll_sketch_estimate({sketch}) AS delivered_estimate"),
            )
        )

    def handle(self, batch: MicroBatch) -> None:
        self.table.append(batch.rows, batch.token)

    def read(self) -> DataFrame:
        return self.table.read()

    def compared_with(self, registrations: DataFrame) -> DataFrame:
        """Return the estimates with each file's expected key count (null if unregistered)."""
        joined = self.read().join(registrations, "filename", "left")
        return joined.select("filename", "messages", "expected", "delivered_estimate")
