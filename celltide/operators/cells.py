"""Operators on wide-column table cells: latest values, history, pivoting and bulk loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import (
    MINUTE,
    epoch_millis,
    period_index,
    parse_rowkey_time,
    time_literal,
)
from celltide.functions.text import to_decimal, to_double
from celltide.operators.ordering import get_latest_records
from celltide.operators.shaping import salted_join, with_parsed
from celltide.runtime import get_task_count
from celltide.schemas import CELL_KEY, CHANNEL_QUALIFIERS, MAIN_FAMILY

# Cell versions are resolved by last-write-wins, with ties broken by the greater value.
VERSION_ORDER = ("written_at", "cell_value")


def get_latest_cells(
    versions: DataFrame, order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest version of each cell. A null value also supersedes older versions."""
    return get_latest_records(versions, CELL_KEY, order_by).select(*versions.columns)


def get_cells_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest version of each cell written at or before ``as_of``."""
    return get_latest_cells(versions.filter(F.col("written_at") <= time_literal(as_of)))


def with_decimal_value(
    cells: DataFrame, precision: int = 38, scale: int = 18
) -> DataFrame:
    """Add ``value_decimal``: the cell value as an exact decimal, or null if it is not numeric."""
    return cells.withColumn("value_decimal", to_decimal("cell_value", precision, scale))


def pivot_cells(
    versions: DataFrame,
    keys: Sequence[str],
    qualifiers: Mapping[str, str],
    order_by: Sequence[str],
) -> DataFrame:
    """Pivot cells into one row per key that has any of ``qualifiers`` (``{column: qualifier}``).

    Each column takes the value of its qualifier's greatest version by ``order_by``, even if that
    value is null. Version selection and pivoting run in a single aggregation.
    """
    filtered = versions.filter(F.col("qualifier").isin(*qualifiers.values()))
    return _pivot(filtered, keys, qualifiers, order_by)


def _pivot(
    versions: DataFrame,
    keys: Sequence[str],
    qualifiers: Mapping[str, str],
    order_by: Sequence[str],
) -> DataFrame:
    sort_columns = list(dict.fromkeys([*order_by, "cell_value"]))
    max_sql = f"(max(struct({', '.join(sort_columns)})) {{}}).cell_value"
    if sort_columns == ["cell_value"]:
        max_sql = "max(cell_value) {}"
    agg_exprs = [
        F.expr(
            max_sql.format(f"FILTER (WHERE qualifier = {_quote_sql_string(name)})")
        ).alias(column)
        for column, name in qualifiers.items()
    ]
    return versions.groupBy(*keys).agg(*agg_exprs)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def pivot_sensor_readings(versions: DataFrame) -> DataFrame:
    """Pivot rig table cells into wide readings with ``ts`` and one double column per channel."""
    cells = versions.filter(f"family = '{MAIN_FAMILY}'")
    parsed = cells.withColumns(
        {"cell_text": F.col("cell_value"), "cell_value": to_double("cell_value")}
    )
    row_key = ["tablename", "rowkey"]
    readings = _pivot(parsed, row_key, CHANNEL_QUALIFIERS, ("written_at", "cell_text"))
    return readings.select(
        *row_key, parse_rowkey_time("rowkey").alias("ts"), *CHANNEL_QUALIFIERS
    )


def scan_time_range(versions: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the latest cells whose row key timestamp is in ``[start, end)``.

    Row keys are salted with their seconds, so a time range spans 60 prefixes. Filtering on those
    60 key ranges allows predicate pushdown to the Parquet reader, which can then skip row groups
    in files sorted by key.
    """
    low, high = (bound.isoformat(" ", "seconds") for bound in (start, end))
    ranges = [
        f"rowkey BETWEEN '{salt:02d}{low}' AND '{salt:02d}{high}'"
        for salt in range(MINUTE)
    ]
    scanned = versions.filter(" OR ".join(ranges))
    with_ts = get_latest_cells(scanned).withColumn("ts", parse_rowkey_time("rowkey"))
    in_range = (F.col("ts") >= time_literal(start)) & (F.col("ts") < time_literal(end))
    return with_ts.filter(in_range).select(*CELL_KEY, "ts", "cell_value")


def compact_versions(
    versions: DataFrame,
    retention_time: datetime,
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Compact each cell's versions at or before ``retention_time`` down to the latest one.

    Later versions are deduplicated by cell and write time.
    """
    dedup_key = F.when(
        F.col("written_at") > time_literal(retention_time), F.col("written_at")
    )
    retained = get_latest_records(
        versions.withColumn("slot", dedup_key), [*CELL_KEY, "slot"], order_by
    )
    return retained.select(*versions.columns)


def compute_validity_periods(versions: DataFrame) -> DataFrame:
    """Return the ``valid_from`` to ``valid_to`` period of each value of each cell (SCD Type 2).

    Rewriting the same value does not start a new period, and the current period has a null
    ``valid_to``. To limit skew from frequently written cells, versions are processed in one-minute
    blocks, and only the periods at block boundaries are compared across blocks.
    """
    writes = versions.groupBy(*CELL_KEY, "written_at").agg(
        F.max("cell_value").alias("cell_value")
    )
    block_window = f"(PARTITION BY {', '.join(CELL_KEY)}, block ORDER BY written_at)"
    segments = (
        writes.withColumn("block", period_index("written_at", MINUTE))
        .selectExpr(
            "*",
            f"row_number() OVER {block_window} = 1 AS opens_block",
            f"lag(cell_value) OVER {block_window} AS value_before",
        )
        .filter("opens_block OR NOT (cell_value <=> value_before)")
        .selectExpr("*", f"lead(written_at) OVER {block_window} AS replaced_at")
        .selectExpr("*", "IF(opens_block OR replaced_at IS NULL, NULL, block) AS lane")
    )
    merge_window = f"(PARTITION BY {', '.join(CELL_KEY)}, lane ORDER BY written_at)"
    with_valid_to = segments.selectExpr(
        *CELL_KEY,
        "lane",
        "written_at",
        "cell_value",
        f"coalesce(replaced_at, lead(written_at) OVER {merge_window}) AS valid_to",
        f"opens_block AND cell_value <=> lag(cell_value) OVER {merge_window} AS continues",
    )
    return (
        with_valid_to.selectExpr(
            "*", f"count_if(NOT continues) OVER {merge_window} AS period"
        )
        .groupBy(*CELL_KEY, "lane", "period")
        .agg(
            F.expr("min(written_at) AS valid_from"),
            F.expr("max_by(valid_to, written_at) AS valid_to"),
            F.expr("max(cell_value) AS cell_value"),
        )
        .drop("lane", "period")
    )


def group_cells_by_row(cells: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect each row's current ``cells``, sorted by family and qualifier, for a single put.

    ``value_decimal`` and ``extra_columns`` are included with each cell's value when present.
    """
    columns = [
        name
        for name in ("cell_value", "value_decimal", *extra_columns)
        if name in cells.columns
    ]
    sorted_cells = (
        f"sort_array(collect_list(struct(family, qualifier, {', '.join(columns)})))"
    )
    fields = ", ".join(f"c.{name}" for name in columns)
    to_named_cell = f"c -> struct(concat(c.family, ':', c.qualifier) AS name, {fields})"
    grouped = cells.groupBy("tablename", "rowkey")
    return grouped.agg(F.expr(f"transform({sorted_cells}, {to_named_cell}) AS cells"))


def pivot_rows(rows: DataFrame, qualifiers: Mapping[str, str]) -> DataFrame:
    """Pivot each row's sorted ``cells`` array like :func:`pivot_cells`, but without a shuffle.

    If several cells share a qualifier, the one whose family sorts last is used.
    """
    value_sql = (
        "try_element_at(filter(cells, c -> c.qualifier = {}), -1).cell_value AS {}"
    )
    exprs = [
        value_sql.format(_quote_sql_string(name), column)
        for column, name in qualifiers.items()
    ]
    return rows.selectExpr("rowkey", *exprs)


def to_scan_format(rows: DataFrame) -> DataFrame:
    """Replace ``cells`` with ``cell_count`` and ``cells_text``, one JSON line per cell."""

    def to_json_line(cell: Column) -> Column:
        fields = F.struct(
            F.col("rowkey").alias("row"),
            cell["family"].alias("columnFamily"),
            cell["qualifier"].alias("qualifier"),
            epoch_millis(cell["written_at"]).cast("string").alias("timestamp"),
            F.lit("Put").alias("type"),
            cell["cell_value"].alias("value"),
        )
        return F.to_json(fields, {"ignoreNullFields": "false"})

    text = F.array_join(F.transform("cells", to_json_line), "\n")
    return rows.withColumns({"cell_count": F.size("cells"), "cells_text": text}).drop(
        "cells"
    )


def profile_columns(versions: DataFrame) -> DataFrame:
    """Profile each column's current values: fill rate, null/distinct/numeric counts, max length."""
    column_key = ("tablename", "family", "qualifier")
    value_counts = get_latest_cells(versions).groupBy(*column_key, "cell_value").count()
    profile = (
        value_counts.withColumn("number", to_double("cell_value"))
        .groupBy(*column_key)
        .agg(
            F.expr("sum(count) AS cells"),
            F.expr("sum(IF(cell_value IS NULL, count, 0)) AS null_values"),
            F.expr("count(cell_value) AS distinct_values"),
            F.expr("sum(IF(number IS NULL, 0, count)) AS numeric_values"),
            F.expr("max(char_length(cell_value)) AS max_length"),
        )
    )
    row_counts = versions.groupBy("tablename").agg(
        F.expr("count(DISTINCT rowkey) AS row_count")
    )
    return salted_join(
        profile, row_counts, ["tablename"], ["family", "qualifier"]
    ).selectExpr(
        *column_key,
        "cells",
        "cells / row_count AS fill_rate",
        "null_values",
        "distinct_values",
        "numeric_values",
        "max_length",
    )


def compute_split_points(
    cells: DataFrame,
    num_ranges: int = 16,
    num_shards: int | None = None,
    keys_per_shard: int = 512,
) -> DataFrame:
    """Return the row keys that split each table into ``num_ranges`` equally sized key ranges.

    Keys are hashed into ``num_shards`` shards. Each shard is sorted independently and sampled at
    even intervals, with each sample weighted by the number of keys it represents. The rank error
    of a split point is therefore below ``1 / keys_per_shard`` of the table, and zero if no shard
    has more than ``keys_per_shard`` keys.
    """
    num_shards = num_shards or 8 * get_task_count(cells.sparkSession)
    keys = cells.select("tablename", "rowkey").distinct()
    shard_window = "PARTITION BY tablename, shard"
    samples = (
        keys.selectExpr("*", f"pmod(xxhash64(rowkey), {num_shards}) AS shard")
        .selectExpr(
            "*",
            f"row_number() OVER ({shard_window} ORDER BY rowkey) - 1 AS keys_before",
            f"count(*) OVER ({shard_window}) AS shard_size",
        )
        .selectExpr("*", f"ceil(shard_size / {keys_per_shard}) AS step")
        .filter("keys_before % step = 0")
        .selectExpr(
            "tablename", "rowkey", "least(step, shard_size - keys_before) AS weight"
        )
    )
    table_window = "PARTITION BY tablename"
    cumulative_weights = samples.selectExpr(
        "*",
        f"sum(weight) OVER ({table_window} ORDER BY rowkey) AS up_to",
        f"sum(weight) OVER ({table_window}) AS total",
    )
    has_split = f"cut * total >= (up_to - weight) * {num_ranges} AND cut * total < up_to * {num_ranges}"
    return cumulative_weights.selectExpr(
        "tablename",
        f"explode(filter(sequence(1, {num_ranges - 1}), cut -> {has_split})) AS cut_no",
        "rowkey AS split_key",
    )


def parse_cell_csv(lines: DataFrame, tablename: str) -> DataFrame:
    """Parse ``rowkey,family,qualifier,value`` lines into cells, with a ``reason`` if invalid.

    Quoting is not supported and fields are not trimmed. Commas after the third are part of the
    value.
    """
    fields = ("rowkey", "family", "qualifier", "cell_value")
    return (
        with_parsed(lines, fields=F.split("line", ",", len(fields)))
        .selectExpr(
            *lines.columns,
            *(f"get(fields, {index}) AS {name}" for index, name in enumerate(fields)),
            f"CASE WHEN size(fields) < {len(fields)} THEN 'field_count' END AS reason",
        )
        .withColumn("tablename", F.lit(tablename))
    )


def deduplicate_load_lines(parsed: DataFrame) -> DataFrame:
    """Keep the last valid line per cell of a bulk load, with the cell's line count in ``lines``."""
    latest = F.expr("max(struct(line_no, cell_value)) AS last")
    cells = (
        parsed.filter("reason IS NULL")
        .groupBy(*CELL_KEY)
        .agg(latest, F.expr("count(*) AS lines"))
    )
    return cells.select(*CELL_KEY, "last.*", "lines")


def summarize_load_changes(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Count a bulk load's inserted, unchanged and changed cells and superseded lines per column."""
    stored = current.selectExpr(
        *CELL_KEY, "cell_value AS stored_value", "true AS is_stored"
    )
    return (
        incoming.join(stored, list(CELL_KEY), "left")
        .groupBy("family", "qualifier")
        .agg(
            F.expr("count_if(is_stored IS NULL) AS inserted"),
            F.expr("count_if(cell_value <=> stored_value) AS unchanged"),
            F.expr(
                "count_if(is_stored AND NOT (cell_value <=> stored_value)) AS changed"
            ),
            F.expr("sum(lines - 1) AS superseded"),
        )
    )
