"""Build, validate and parse envelopes: JSON records that each hold one row of sensor cells.

A file line is ``{"data": {"<row key>": {"<family>:<qualifier>": "<value>", ...}}}``. The upload
step adds ``filename`` and ``tablename``, and ingestion routes the cells by ``tablename``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import salted_rowkey
from celltide.functions.json_text import (
    extract_field_json,
    has_unquoted_numbers,
    parse_object,
    quote_numbers,
)
from celltide.functions.text import strip_whitespace, decode_utf8
from celltide.operators.shaping import with_parsed
from celltide.schemas import CHANNEL_QUALIFIERS, MAIN_FAMILY

_DATA_SCHEMA = "data MAP<STRING, MAP<STRING, STRING>>"
_TAGS_SCHEMA = "filename STRING, tablename STRING"

# Parses the row keys regardless of the type of their values.
_SHALLOW_DATA_SCHEMA = "data MAP<STRING, STRING>"

# True if ``envelope`` has exactly one row and every cell name contains exactly one colon.
_HAS_ONE_VALID_ROW = """size(envelope.data) = 1 AND forall(
    map_keys(get(map_values(envelope.data), 0)),
    name -> contains(name, ':') AND substring_index(name, ':', 2) = name)"""
_IS_VALID_ENVELOPE = f"envelope.filename IS NOT NULL AND envelope.tablename IS NOT NULL AND {_HAS_ONE_VALID_ROW}"


def to_envelopes(
    readings: DataFrame,
    family: str = MAIN_FAMILY,
    qualifiers: Mapping[str, str] = CHANNEL_QUALIFIERS,
) -> DataFrame:
    """Serialize each wide reading with a non-null ``ts`` to a JSON ``line`` with a salted key.

    ``qualifiers`` maps columns to cell qualifiers. Null, NaN and infinite values are omitted.
    """
    struct_args = ", ".join(
        f"'{family}:{qualifier}', IF(abs({column}) < double('inf'), string({column}), NULL)"
        for column, qualifier in qualifiers.items()
    )
    record = F.expr(f"struct(map(rowkey, named_struct({struct_args})) AS data)")
    return (
        readings.filter("ts IS NOT NULL")
        .withColumn("rowkey", salted_rowkey("ts"))
        .withColumn("line", F.to_json(record, {"ignoreNullFields": "true"}))
        .drop(*qualifiers)
    )


def validate_file_lines(lines: DataFrame) -> DataFrame:
    """Strip each ``line`` and add its first ``rowkey`` and ``rowkey_count``, or a ``reason``.

    A line is valid if it is a JSON object whose ``data`` has at least one key. Its cells are
    validated later, at ingestion. Blank lines get a null ``rowkey`` and a null ``reason``.
    """
    stripped = lines.withColumn("line", strip_whitespace("line"))
    return with_parsed(
        stripped, rows=parse_object("line", _SHALLOW_DATA_SCHEMA)
    ).selectExpr(
        *lines.columns,
        "get(map_keys(rows.data), 0) AS rowkey",
        "size(rows.data) AS rowkey_count",
        """CASE WHEN line = '' OR size(rows.data) > 0 THEN NULL
                WHEN rows IS NULL THEN 'not_an_envelope' ELSE 'no_rows' END AS reason""",
    )


def tag_envelopes(lines: DataFrame) -> DataFrame:
    """Add ``filename`` and ``tablename`` to the JSON of each valid line.

    The tags are spliced into the string so that the original text is preserved. Only lines that
    may already contain tags are rebuilt from their ``data`` field.
    """
    rebuilt = F.concat(F.lit('{"data":'), extract_field_json("line", "data"))
    has_tags = F.expr(
        """contains(line, '"filename"') OR contains(line, '"tablename"')"""
    )
    json_prefix = F.when(has_tags, rebuilt).otherwise(
        F.expr("left(line, length(line) - 1)")
    )
    tags = F.expr("substring(to_json(struct(filename, tablename)), 2)")
    return lines.withColumn("line", F.concat(json_prefix, F.lit(","), tags))


def parse_file_rows(lines: DataFrame) -> DataFrame:
    """Return the lines that ingestion would accept, with their ``rowkey`` and ``cells`` map."""
    stripped = lines.withColumn("line", strip_whitespace("line"))
    parsed = with_parsed(stripped, envelope=parse_object("line", _DATA_SCHEMA)).filter(
        _HAS_ONE_VALID_ROW
    )
    return parsed.select(*lines.columns, *_row_columns())


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse valid messages into ``filename``, ``tablename``, ``rowkey`` and a ``cells`` map.

    Validation is all-or-nothing: a message must be UTF-8 JSON with both tags and exactly one row,
    and every cell name must contain exactly one colon. Values keep their original text.
    """
    passthrough_columns = [name for name in messages.columns if name != "payload"]
    accepted = _with_envelope(messages).filter(_IS_VALID_ENVELOPE)
    return accepted.select(
        *passthrough_columns, "envelope.filename", "envelope.tablename", *_row_columns()
    )


def validate_envelopes(messages: DataFrame) -> DataFrame:
    """Parse messages like :func:`parse_envelopes`, but keep rejected ones with a ``reason``.

    Only rejected messages keep their ``payload`` and are reparsed to find the first failed check.
    """
    validated = with_parsed(
        _with_envelope(messages), is_accepted=F.expr(f"({_IS_VALID_ENVELOPE}) IS TRUE")
    )
    return validated.select(
        *(name for name in messages.columns if name != "payload"),
        F.expr("IF(is_accepted, NULL, payload) AS payload"),
        "envelope.filename",
        "envelope.tablename",
        *_row_columns(),
        F.when(~F.col("is_accepted"), _rejection_reason()).alias("reason"),
    )


def _rejection_reason() -> Column:
    """Return the reason a message was rejected.

    Fields are reparsed as strings, which accept any JSON value, to narrow down the cause.
    """
    fields = parse_object("line", f"data STRING, {_TAGS_SCHEMA}")
    non_null_fields = F.array_compact(
        F.array(fields["data"], fields["filename"], fields["tablename"])
    )
    return (
        F.when(F.expr("payload IS NULL OR length(payload) = 0"), "no_payload")
        .when(F.expr("line IS NULL"), "bad_encoding")
        .when(fields.isNull(), "not_json")
        .when(F.size(non_null_fields) < 3, "missing_field")
        .when(
            F.size(parse_object("line", _SHALLOW_DATA_SCHEMA)["data"]) == 1, "bad_cells"
        )
        .otherwise("row_count")
    )


def _with_envelope(messages: DataFrame) -> DataFrame:
    lines = messages.withColumn("line", decode_utf8("payload"))
    return with_parsed(
        lines, envelope=parse_object("line", f"{_DATA_SCHEMA}, {_TAGS_SCHEMA}")
    )


def _row_columns() -> list[Column]:
    # Reparse lines with unquoted numbers to preserve their original text. This is rarely needed,
    # and is pruned from plans that do not read the values.
    verbatim_data = F.from_json(quote_numbers("line"), _DATA_SCHEMA)["data"]
    data = F.when(has_unquoted_numbers("line"), verbatim_data).otherwise(
        F.col("envelope.data")
    )
    return [
        F.expr("get(map_keys(envelope.data), 0) AS rowkey"),
        F.get(F.map_values(data), 0).alias("cells"),
        F.expr("size(get(map_values(envelope.data), 0)) AS cell_count"),
    ]


def explode_cells(envelopes: DataFrame) -> DataFrame:
    """Explode ``cells`` into one row per cell, with its full ``cell_name`` and ``cell_value``."""
    passthrough_columns = [name for name in envelopes.columns if name != "cells"]
    return envelopes.selectExpr(
        *passthrough_columns, "explode(cells) AS (cell_name, cell_value)"
    )


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return one row per cell, with its name split into ``family`` and ``qualifier``."""
    return split_cell_name(explode_cells(envelopes))


def split_cell_name(cells: DataFrame) -> DataFrame:
    """Split ``cell_name`` at its first colon into ``family`` and ``qualifier``."""
    name_parts = {
        "family": F.expr("substring_index(cell_name, ':', 1)"),
        "qualifier": F.expr("substring(cell_name, instr(cell_name, ':') + 1)"),
    }
    return cells.withColumns(name_parts).drop("cell_name")


def to_receipts(envelopes: DataFrame) -> DataFrame:
    """Return one delivery receipt per accepted message, including messages with no cells."""
    return envelopes.select(
        "filename", "tablename", "rowkey", "arrived_at", "cell_count"
    )


def count_cells_per_table(envelopes: DataFrame) -> DataFrame:
    """Count ``messages`` and ``cells_written`` per target table, including duplicates."""
    return envelopes.groupBy("tablename").agg(
        F.expr("count(*) AS messages"), F.expr("sum(cell_count) AS cells_written")
    )
