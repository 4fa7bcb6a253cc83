"""Delivery reports for sensor rows: duplicates, lag, partition load and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltide.functions.clock import period_index, parse_rowkey_time, seconds_between
from celltide.functions.text import strip_whitespace
from celltide.operators.cells import get_latest_cells
from celltide.operators.envelopes import flatten_envelopes, explode_cells
from celltide.operators.ordering import find_gaps
from celltide.operators.shaping import salted_join
from celltide.runtime import materialize
from celltide.schemas import CELL_KEY

_ROW_KEY_COLUMNS = ["tablename", "rowkey"]


def truncate_at_blank_line(lines: DataFrame) -> DataFrame:
    """Strip numbered lines and truncate each file at its first blank line, like older uploaders."""
    stripped = lines.withColumn("line", strip_whitespace("line"))
    cutoffs = (
        stripped.filter("line = ''")
        .groupBy("filename")
        .agg(F.expr("min(line_no) AS blank_at"))
    )
    joined = salted_join(stripped, cutoffs, ["filename"], ["line_no"], "left")
    return joined.filter("blank_at IS NULL OR line_no < blank_at").select(
        *lines.columns
    )


def find_redelivery_conflicts(envelopes: DataFrame) -> DataFrame:
    """Return the rows delivered more than once, with a count of cells whose values conflict.

    Only the duplicated rows, which are few, are exploded into cells.
    """
    envelopes = materialize(
        envelopes.select(*_ROW_KEY_COLUMNS, "filename", "arrived_at", "cells")
    )
    duplicates = materialize(
        envelopes.groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT filename) AS files"),
            F.expr("min(arrived_at) AS first_arrived_at"),
            F.expr("max(arrived_at) AS last_arrived_at"),
        )
        .filter("messages > 1")
    )
    has_conflict = "min(cell_value) != max(cell_value) OR count(cell_value) BETWEEN 1 AND count(*) - 1"
    conflicts = (
        explode_cells(envelopes.join(duplicates, _ROW_KEY_COLUMNS, "left_semi"))
        .groupBy(*_ROW_KEY_COLUMNS, "cell_name")
        .agg(F.expr(f"{has_conflict} AS differs"))
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(F.expr("count_if(differs) AS conflicts"))
    )
    return duplicates.join(conflicts, _ROW_KEY_COLUMNS, "left").selectExpr(
        *_ROW_KEY_COLUMNS,
        "messages",
        "files",
        "coalesce(conflicts, 0) AS conflicting_cells",
        "first_arrived_at",
        "last_arrived_at",
    )


def reconcile(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare the last line for each file and row key with the stored values, cell by cell.

    A row is ``missing`` if none of its cells are stored, and otherwise ``equal`` or ``different``.
    Stored cells that are absent from the line are not compared.
    """
    line_key = ["filename", *_ROW_KEY_COLUMNS]
    last_lines = materialize(
        rows.groupBy(*line_key).agg(F.expr("max_by(cells, line_no) AS cells"))
    )
    matched_versions = versions.join(last_lines, _ROW_KEY_COLUMNS, "left_semi")
    stored = materialize(
        get_latest_cells(matched_versions).select(*CELL_KEY, "cell_value")
    )
    mismatch_counts = (
        flatten_envelopes(last_lines)
        .join(
            stored.selectExpr(*CELL_KEY, "struct(cell_value) AS stored"),
            list(CELL_KEY),
            "left",
        )
        .filter("stored IS NULL OR NOT (cell_value <=> stored.cell_value)")
        .groupBy(*line_key)
        .count()
    )
    stored_rows = stored.selectExpr(*_ROW_KEY_COLUMNS, "true AS is_stored").distinct()
    return (
        last_lines.select(*line_key)
        .join(stored_rows, _ROW_KEY_COLUMNS, "left")
        .join(mismatch_counts, line_key, "left")
        .selectExpr(
            *line_key,
            "int(coalesce(count, 0)) AS differing_cells",
            """CASE WHEN is_stored IS NULL THEN 'missing'
                    WHEN count IS NULL THEN 'equal' ELSE 'different' END AS state""",
        )
    )


def compute_lag_quantiles(envelopes: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute per-table quantiles of the lag in seconds from row key timestamp to arrival.

    The quantiles come from mergeable sketches and have a rank error of at most ``1 / accuracy``.
    """
    lag = seconds_between(parse_rowkey_time("rowkey"), "arrived_at")
    return (
        envelopes.select("tablename", lag.alias("lag"))
        .dropna()
        .groupBy("tablename")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr(f"percentile_approx(lag, array(0.5, 0.95, 0.99), {accuracy}) AS q"),
        )
        .selectExpr(
            "tablename", "messages", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99"
        )
    )


def compute_offset_coverage(messages: DataFrame) -> DataFrame:
    """Compute the offset range and gap statistics for each topic partition."""
    partition_key = ["topic", "partition_no"]
    offset_ranges = messages.groupBy(*partition_key).agg(
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
        F.expr("count(*) AS messages"),
    )
    gap_stats = (
        find_gaps(messages, partition_key, "msg_offset")
        .groupBy(*partition_key)
        .agg(
            F.expr("count(*) AS gaps"),
            F.expr("sum(next - last - 1) AS missing_offsets"),
            F.expr("max(next - last - 1) AS longest_gap"),
        )
    )
    return offset_ranges.join(gap_stats, partition_key, "left").fillna(0)


def compute_partition_load(messages: DataFrame, burst_seconds: int = 5) -> DataFrame:
    """Compute each partition's daily volume, peak burst and share of its topic's messages."""
    daily_key = ["topic", "partition_no", "arrival_day"]
    bursts = (
        messages.withColumn("arrival_day", F.expr("date(arrived_at)"))
        .groupBy(*daily_key, period_index("arrived_at", burst_seconds))
        .agg(
            F.expr("count(*) AS burst"),
            F.expr("sum(coalesce(length(payload), 0)) AS bytes"),
        )
    )
    daily_load = bursts.groupBy(*daily_key).agg(
        F.expr("sum(burst) AS messages"),
        F.expr("sum(bytes) AS payload_bytes"),
        F.expr("max(burst) AS peak_messages"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic", "arrival_day"))
    return daily_load.withColumn("topic_share", F.col("messages") / topic_total)
