"""Sensor pipeline jobs: export readings to files, publish them and retry incomplete uploads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.operators.audit import build_manifest, lines_to_resend
from celltide.operators.delivery import truncate_at_blank_line
from celltide.operators.envelopes import (
    count_cells_per_table,
    validate_file_lines,
    parse_envelopes,
    tag_envelopes,
    to_envelopes,
)
from celltide.operators.shaping import broadcast_if_small
from celltide.runtime import cached, run_concurrently, materialize
from celltide.schemas import CELL_KEY
from celltide.sources.audit_store import DeliveryAudit
from celltide.sources.cell_store import CellStore
from celltide.sources.puts import ClientFactory
from celltide.sources.quarantine import Quarantine
from celltide.sources.text_files import plain_file_names, read_file_set, write_file_set
from celltide.sources.topics import Topics
from celltide.streaming.runner import preview
from celltide.streaming.sensor_ingest import ingest_envelopes, route_cells

_MAX_NAME_BYTES = 256


def export_readings(readings: DataFrame, folder: str) -> None:
    """Write wide readings as one upload file per table and day, overwriting same-named files."""
    filename_expr = (
        "concat('data/', replace(tablename, ':', '_'), '_', string(date(ts)), '.txt')"
    )
    lines = to_envelopes(readings).selectExpr(
        f"{filename_expr} AS filename", "tablename", "line"
    )
    write_file_set(lines, folder)


def read_until_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's stripped, numbered lines, truncating each file at its first blank line."""
    return truncate_at_blank_line(read_file_set(spark, folder, numbered=True))


def read_upload_folder(
    spark: SparkSession, folder: str, tablename: str | None, stop_at_blank: bool = False
) -> DataFrame:
    """Read the folder's lines with their target table, taken from ``tablename`` or the folder."""
    lines = (read_until_blank if stop_at_blank else read_file_set)(spark, folder)
    if tablename is not None:
        return lines.withColumn("tablename", F.lit(tablename))
    if "tablename" in lines.columns:
        return lines
    if not lines.isEmpty():
        raise ValueError(
            f"the files in {folder} do not name their table; pass a tablename"
        )
    return lines.withColumn("tablename", F.lit(""))


def publish_files(
    topics: Topics,
    folder: str,
    topic: str,
    root: str,
    tablename: str | None = None,
    stop_at_blank: bool = False,
) -> DataFrame:
    """Register the row keys of every file in the folder, then publish its lines to ``topic``.

    Registration runs first so that no receipt can precede it, and it replaces the file's previous
    manifest. Invalid lines are quarantined. Blank lines are skipped, or end the file if
    ``stop_at_blank`` is set. Returns each file's ``line_count``, the number of lines ``sent`` and
    the number of ``keys`` registered, and prints a preview of that report.
    """
    spark = topics.spark
    raw_lines = read_upload_folder(spark, folder, tablename, stop_at_blank)
    with cached(validate_file_lines(raw_lines)) as lines:
        # Register empty files too, which resets their previous manifest.
        manifest_input = lines.unionByName(
            plain_file_names(spark, folder), allowMissingColumns=True
        )
        registered = DeliveryAudit(spark, root).register_manifest(
            build_manifest(manifest_input)
        )
        line_counts = lines.groupBy("filename").agg(
            F.expr("count(*) AS line_count"), F.expr("count(rowkey) AS sent")
        )
        key_counts = registered.selectExpr("filename", "expected AS keys")
        report, *_ = run_concurrently(
            spark,
            lambda: materialize(
                line_counts.join(key_counts, "filename", "right").fillna(0)
            ),
            lambda: topics.publish(
                tag_envelopes(lines.filter("rowkey IS NOT NULL")), topic
            ),
            lambda: Quarantine(spark, root, "sensor_lines").add_lines(lines),
        )
    preview(report)
    return report


def upload_and_ingest(
    topics: Topics, folder: str, topic: str, root: str, tablename: str | None = None
) -> DataFrame:
    """Upload the folder, ingest the topic, and return each file's audited delivery status."""
    upload_report = publish_files(topics, folder, topic, root, tablename).drop("keys")
    checkpoint = f"{root}/checkpoints/sensor_ingest"
    ingest_envelopes(topics, [topic], root, checkpoint, None).awaitTermination()
    audit = DeliveryAudit(topics.spark, root)
    return (
        upload_report.join(audit.accepted_since_registration(), "filename", "left")
        .fillna(0)
        .join(
            audit.file_status().select("filename", "expected", "pending", "status"),
            "filename",
        )
    )


def resend_pending(
    topics: Topics, lines: DataFrame, pending_keys: DataFrame, topic: str
) -> DataFrame:
    """Republish the file lines whose row keys are in ``pending_keys``, and return them.

    The files are not re-registered, so the new receipts clear the same pending keys.
    """
    pending_lines = materialize(
        lines_to_resend(validate_file_lines(lines), materialize(pending_keys))
    )
    topics.publish(tag_envelopes(pending_lines), topic)
    return pending_lines


def backfill_tables(
    topics: Topics,
    topic_names: Sequence[str],
    root: str,
    mirror: ClientFactory | None = None,
) -> DataFrame:
    """Route all messages in the topics to their tables in one batch and return per-table counts.

    A rerun appends the same versions again but leaves cell values unchanged. ``mirror`` receives
    the current value of every cell that the messages reference.
    """
    store = CellStore(topics.spark, root, mirror)
    with cached(parse_envelopes(topics.read(topic_names))) as envelopes:
        written_counts = materialize(count_cells_per_table(envelopes))
        route_cells(store, envelopes)
    table_names = broadcast_if_small(
        written_counts.select("tablename"), written_counts.count(), _MAX_NAME_BYTES
    )
    with store.bounded_tasks():
        cell_keys = (
            store.versions()
            .join(table_names, "tablename", "left_semi")
            .select(*CELL_KEY)
            .distinct()
        )
        stored_counts = materialize(
            cell_keys.groupBy("tablename").agg(F.expr("count(*) AS cells_stored"))
        )
    return written_counts.join(stored_counts, "tablename", "left").fillna(0)
