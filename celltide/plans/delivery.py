"""Queries on sensor uploads: ingestion, auditing, repair and delivery metrics."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs import sensors
from celltide.operators import audit, delivery, envelopes
from celltide.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    repartition_if_few_splits,
)
from celltide.sources.audit_store import DeliveryAudit
from celltide.sources.dataset import SENSOR_TOPICS, UPLOAD_TOPIC, Dataset
from celltide.sources.quarantine import Quarantine
from celltide.sources.text_files import read_file_set
from celltide.sources.topics import FolderTopics
from celltide.streaming import delivery_views
from celltide.streaming.runner import StreamJob
from celltide.streaming.sensor_ingest import SensorIngest

Job = TypeVar("Job", bound=StreamJob)


def run_sensor_job(job: Job, data: Dataset) -> Job:
    """Run a streaming job over all of the dataset's sensor messages."""
    checkpoint = new_scratch_path(data.spark, "progress")
    job.follow(
        data.topics("sensor_messages"), SENSOR_TOPICS, checkpoint
    ).awaitTermination()
    return job


def _read_sensor_messages(data: Dataset) -> DataFrame:
    return data.topics("sensor_messages").read(SENSOR_TOPICS)


def _read_all_messages(data: Dataset) -> DataFrame:
    return data.table("sensor_messages").union(data.table("behavior_messages"))


def _read_envelopes(data: Dataset) -> DataFrame:
    return envelopes.parse_envelopes(_read_sensor_messages(data))


def _read_manifest(data: Dataset) -> DataFrame:
    return audit.current_manifest(data.table("manifest_keys"))


def _get_pending_rowkeys(data: Dataset) -> DataFrame:
    return audit.pending_rowkeys(_read_manifest(data), _read_envelopes(data))


def ingest_sensor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both sensor topics into an empty store with auditing, and return the stored cells."""
    data = Dataset(spark, folder)
    job = SensorIngest(spark, new_scratch_path(spark, "sensors"))
    job.audit.import_manifest(data.table("manifest_keys"))
    return run_sensor_job(job, data).store.scan_cells()


def _run_audit(data: Dataset, manifest: DataFrame, **options: bool) -> DeliveryAudit:
    root = new_scratch_path(data.spark, "audit")
    delivery_views.audit_deliveries(
        data.topics("sensor_messages"),
        SENSOR_TOPICS,
        root,
        checkpoint=f"{root}/progress",
        interval_seconds=None,
        manifest=manifest,
        **options,
    ).awaitTermination()
    return DeliveryAudit(data.spark, root)


def audit_sensor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the sensor topics against the manifest, and return each file's counts and status."""
    data = Dataset(spark, folder)
    status = _run_audit(data, data.table("manifest_keys")).file_status()
    return status.select("filename", "expected", "received", "pending", "status")


def file_completion_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Emit file completion notifications, and return each registered file's last progress time."""
    data = Dataset(spark, folder)
    return _run_audit(data, _read_manifest(data), announce=True).completion_times()


def retire_finished_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the audit with only pending keys kept in state, and return a summary of each upload."""
    data = Dataset(spark, folder)
    return _run_audit(data, data.table("manifest_keys")).upload_accounts()


def batch_rowkey_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct row keys received per file in each five-second window of the stream."""
    job = delivery_views.UploadProgress(spark, new_scratch_path(spark, "arrivals"))
    return run_sensor_job(job, Dataset(spark, folder)).read()


def delivery_count_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a running estimate of distinct rows delivered per file with the expected count."""
    data = Dataset(spark, folder)
    job = delivery_views.DeliveryEstimates(spark, new_scratch_path(spark, "estimates"))
    registrations = audit.latest_registrations(data.table("manifest_keys").distinct())
    return run_sensor_job(job, data).compared_with(registrations)


def envelope_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid sensor messages, and return the first validation error for each."""
    quarantine = Quarantine(
        spark, new_scratch_path(spark, "rejects"), "sensor_messages"
    )
    quarantine.add_messages(
        envelopes.validate_envelopes(_read_sensor_messages(Dataset(spark, folder)))
    )
    rejects = quarantine.read()
    return rejects.selectExpr(
        "source AS topic", "partition_no", "position AS msg_offset", "reason"
    )


def routed_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty store from the stored messages, and return the counts written per table."""
    topics = Dataset(spark, folder).topics("sensor_messages")
    return sensors.backfill_tables(
        topics, SENSOR_TOPICS, new_scratch_path(spark, "store")
    )


def register_file_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Register the upload folder on top of earlier uploads, and return the updated manifest."""
    data = Dataset(spark, folder)
    audit_store = DeliveryAudit(spark, new_scratch_path(spark, "audit"))
    lines = envelopes.validate_file_lines(
        repartition_if_few_splits(data.table("sensor_files"))
    )
    _, new_manifest = run_concurrently(
        spark,
        lambda: audit_store.import_manifest(data.table("manifest_keys")),
        lambda: materialize(audit.build_manifest(lines)),
    )
    renewed_files = audit_store.register_manifest(new_manifest).selectExpr(
        "filename", "true AS renewed"
    )
    flagged_rowkeys = audit_store.pending_rowkeys().join(
        renewed_files, "filename", "left"
    )
    return flagged_rowkeys.selectExpr(
        "filename", "rowkey", "renewed IS NOT NULL AS renewed"
    )


def pending_rowkeys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's expected row keys that have not arrived since its latest registration."""
    return _get_pending_rowkeys(Dataset(spark, folder))


def pending_time_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's undelivered rows as ranges of consecutive seconds."""
    return audit.pending_time_ranges(_get_pending_rowkeys(Dataset(spark, folder)))


def unmatched_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered rows that match no registration, with the reason."""
    data = Dataset(spark, folder)
    return audit.unmatched_receipts(_read_manifest(data), _read_envelopes(data))


def resend_pending_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Republish and return the file lines whose rows are still pending."""
    data = Dataset(spark, folder)
    topics = FolderTopics(spark, new_scratch_path(spark, "topics"))
    lines = repartition_if_few_splits(data.table("sensor_files"))
    resent_lines = sensors.resend_pending(
        topics, lines, _get_pending_rowkeys(data), UPLOAD_TOPIC
    )
    return resent_lines.select("filename", "line_no", "tablename", "rowkey")


def reconcile_files_with_store(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each row of the upload folder as missing from the store, equal or different."""
    data = Dataset(spark, folder)
    rows = envelopes.parse_file_rows(
        repartition_if_few_splits(data.table("sensor_files"))
    )
    return delivery.reconcile(rows, data.table("cell_versions"))


def redelivery_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows delivered more than once, with their number of conflicting cells."""
    return delivery.find_redelivery_conflicts(_read_envelopes(Dataset(spark, folder)))


def delivery_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-table quantiles of the lag between measurement and arrival in the topic."""
    return delivery.compute_lag_quantiles(_read_envelopes(Dataset(spark, folder)))


def topic_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily volume, burst and skew metrics for each topic partition."""
    return delivery.compute_partition_load(_read_all_messages(Dataset(spark, folder)))


def topic_offset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each partition's stored offsets are complete before using them for a backfill."""
    return delivery.compute_offset_coverage(_read_all_messages(Dataset(spark, folder)))


def export_sensor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the wide-format readings as upload files, then read back and return their lines."""
    export_path = new_scratch_path(spark, "export")
    sensors.export_readings(
        repartition_if_few_splits(Dataset(spark, folder).table("sensor_readings")),
        export_path,
    )
    rows = envelopes.parse_file_rows(read_file_set(spark, export_path))
    return rows.select("filename", "rowkey", "cell_count", "line")
