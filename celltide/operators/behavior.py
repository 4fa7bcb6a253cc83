"""Parse behaviour events from messages and scanned rows into cells and integer ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import MINUTE, parse_time, period_index, seconds_between
from celltide.functions.json_text import parse_lines
from celltide.functions.text import parse_id, to_int32, decode_utf8
from celltide.operators.cells import VERSION_ORDER, pivot_cells
from celltide.operators.ordering import with_next_value, with_row_number
from celltide.operators.shaping import with_parsed
from celltide.schemas import (
    EVENT_QUALIFIERS,
    EVENT_SEPARATOR,
    ITEM_PREFIX,
    MAIN_FAMILY,
    USER_PREFIX,
)

EVENT_FIELDS = tuple(EVENT_QUALIFIERS)

# Rejection reasons that drop a message at ingestion. Events that only lack a rating are stored.
INVALID_EVENT_REASONS = ("no_payload", "bad_encoding", "field_count")

# Offsets are unique within a partition, so this also caps the number of messages per block.
OFFSETS_PER_BLOCK = 2**13

_SCANNED_CELL_SCHEMA = "columnFamily STRING, qualifier STRING, value STRING"


def validate_events(messages: DataFrame) -> DataFrame:
    """Add the four event fields to each message, and a rejection ``reason`` if it is invalid.

    A valid event is a UTF-8 payload with exactly four fields. Empty fields count, and values are
    not trimmed.
    """
    parsed = with_parsed(
        messages, fields=F.split(decode_utf8("payload"), EVENT_SEPARATOR)
    )
    return parsed.selectExpr(
        *messages.columns,
        *(f"get(fields, {index}) AS {name}" for index, name in enumerate(EVENT_FIELDS)),
        f"""CASE WHEN payload IS NULL THEN 'no_payload'
                 WHEN fields IS NULL THEN 'bad_encoding'
                 WHEN size(fields) != {len(EVENT_FIELDS)} THEN 'field_count' END AS reason""",
    )


def parse_behavior(messages: DataFrame) -> DataFrame:
    """Return the valid events, with the payload replaced by its parsed fields."""
    return validate_events(messages).filter("reason IS NULL").drop("payload", "reason")


def validate_ratings(events: DataFrame) -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating`` and the ``reason`` for the first failed check.

    All three must be 32-bit integers once the id prefixes are stripped. The behaviour code is used
    as the rating. An existing ``reason`` takes precedence.
    """
    existing_reason = "reason" if "reason" in events.columns else "NULL"
    parsed = with_parsed(
        events,
        user_id=parse_id("uid", USER_PREFIX),
        item_id=parse_id("aid", ITEM_PREFIX),
        rating=to_int32("behavior"),
    )
    reason_sql = f"""coalesce({existing_reason}, CASE
        WHEN uid IS NULL OR aid IS NULL OR behavior IS NULL THEN 'missing_cell'
        WHEN user_id IS NULL THEN 'bad_user'
        WHEN item_id IS NULL THEN 'bad_item'
        WHEN rating IS NULL THEN 'bad_behavior' END)"""
    return parsed.withColumn("reason", F.expr(reason_sql))


def to_ratings(events: DataFrame) -> DataFrame:
    """Return the events with a valid rating, replacing the raw strings with parsed integers."""
    return (
        validate_ratings(events)
        .filter("reason IS NULL")
        .drop("uid", "aid", "behavior", "reason")
    )


def with_sequential_rowkey(
    events: DataFrame, base: int = 0, num_tasks: int | None = None
) -> DataFrame:
    """Add sequential string row keys from ``base`` to one topic's events, by partition and offset.

    The keys are deterministic, so a replayed batch gets the same ones. Each partition is numbered
    in blocks of offsets, using ``num_tasks`` tasks or, by default, as many as Spark chooses.
    """
    with_block = events.withColumn(
        "block", F.expr(f"msg_offset div {OFFSETS_PER_BLOCK}")
    )
    block_key = ["partition_no", "block"]
    numbered = with_row_number(
        with_block, ["topic"], block_key, "msg_offset", "number", num_tasks
    )
    return numbered.selectExpr(
        *events.columns, f"CAST(number + {base - 1}L AS STRING) AS rowkey"
    )


def get_next_rowkey_base(rows: DataFrame) -> int:
    """Return the largest numeric row key plus one, or 0 if there is none."""
    numeric_key_rows = rows.filter(r"rowkey RLIKE r'^[0-9]{1,18}\z'")
    return numeric_key_rows.selectExpr(
        "coalesce(max(try_cast(rowkey AS BIGINT)) + 1, 0)"
    ).first()[0]


def summarize_arrival_delays(events: DataFrame) -> DataFrame:
    """Count untimed, early and late events per arrival day, and report the maximum delay.

    An event is late if its arrival date is after its event date, which changes a completed day.
    """
    with_ts = events.withColumn("ts", parse_time("time_text"))
    return with_ts.groupBy(F.expr("date(arrived_at) AS arrival_day")).agg(
        F.expr("count(*) AS events"),
        F.expr("count_if(ts IS NULL) AS untimed"),
        F.expr("count_if(arrived_at < ts) AS early"),
        F.expr("count_if(date(arrived_at) > date(ts)) AS late"),
        F.max(seconds_between("ts", "arrived_at")).alias("longest_delay_seconds"),
    )


def behavior_to_cells(events: DataFrame, tablename: str) -> DataFrame:
    """Unpivot each event, keyed by ``rowkey``, into four cells. Other columns pass through."""
    stack_args = ", ".join(
        f"'{qualifier}', {field}" for field, qualifier in EVENT_QUALIFIERS.items()
    )
    return events.selectExpr(
        *(name for name in events.columns if name not in EVENT_FIELDS),
        f"'{MAIN_FAMILY}' AS family",
        f"stack({len(EVENT_FIELDS)}, {stack_args}) AS (qualifier, cell_value)",
    ).withColumn("tablename", F.lit(tablename))


def explode_scan_result(scanned: DataFrame) -> DataFrame:
    """Explode an exported scan into one row per cell, dropping rows with any malformed line."""
    cells = _with_scanned_cells(scanned).selectExpr(
        "rowkey", "posexplode(cells) AS (at, cell)"
    )
    return cells.selectExpr(
        "rowkey",
        "at + 1 AS cell_no",
        "cell.columnFamily AS family",
        "cell.qualifier",
        "cell.value AS cell_value",
    )


def parse_scanned_events(scanned: DataFrame) -> DataFrame:
    """Add the event fields to each scanned row, setting ``reason`` to ``not_json`` if malformed.

    The column family is ignored and the last line for each qualifier is used. A scanned row
    already contains all its cells, so no shuffle is needed.
    """
    value_sql = (
        "try_element_at(filter(cells, cell -> cell.qualifier = '{}'), -1).value AS {}"
    )
    return _with_scanned_cells(scanned).selectExpr(
        *scanned.columns,
        *(
            value_sql.format(qualifier, field)
            for field, qualifier in EVENT_QUALIFIERS.items()
        ),
        "CASE WHEN cells IS NULL THEN 'not_json' END AS reason",
    )


def _with_scanned_cells(scanned: DataFrame) -> DataFrame:
    return with_parsed(scanned, cells=parse_lines("cells_text", _SCANNED_CELL_SCHEMA))


def get_current_events(versions: DataFrame) -> DataFrame:
    """Return the current event for each row key from the cell versions of one behaviour table."""
    return pivot_cells(
        versions, ["rowkey"], EVENT_QUALIFIERS, ("family", *VERSION_ORDER)
    )


def get_event_history(versions: DataFrame) -> DataFrame:
    """Return every event written to a behaviour table, flagging those that were overwritten.

    Cells belong to the same event if they share a row key and a write time.
    """
    cells = versions.filter(f"family = '{MAIN_FAMILY}'")
    events = pivot_cells(
        cells, ["rowkey", "written_at"], EVENT_QUALIFIERS, ("cell_value",)
    )
    minute_bucket = period_index("written_at", MINUTE)
    with_next = with_next_value(
        events, ["rowkey"], minute_bucket, "written_at", "replaced_at"
    )
    return with_next.selectExpr(
        *events.columns, "replaced_at IS NOT NULL AS overwritten"
    )
