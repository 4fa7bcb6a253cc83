"""Wall-clock arithmetic on TIMESTAMP_NTZ columns, and timestamp-based row keys.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These functions use intervals instead, so
results do not depend on session settings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.text import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Using 0001-01-01 as the origin keeps every offset non-negative, so integer division
# is equivalent to floor division.
_ORIGIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Matches yyyy-MM-dd HH:mm:ss, the format in events and sensor row keys, without the seconds.
_TIMESTAMP_PREFIX_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:"


def time_literal(dt: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def format_sortable_time(dt: datetime) -> str:
    """Format a datetime as a filename-safe digit string that sorts chronologically."""
    return f"{(dt - datetime.min) // datetime.resolution:018d}"


def parse_sortable_time(digits: str) -> datetime:
    return datetime.min + int(digits) * datetime.resolution


def epoch_millis(ts: Column | str) -> Column:
    """Return the milliseconds from 1970-01-01 00:00:00 to ``ts``, rounded down."""
    seconds = (as_column(ts) - time_literal(datetime(1970, 1, 1))).cast("decimal(18,6)")
    return F.floor(seconds * 1000).cast("bigint")


def to_second_index(ts: Column | str) -> Column:
    """Return the number of whole seconds from 0001-01-01 00:00:00 to ``ts``."""
    return (as_column(ts) - F.expr(_ORIGIN_TIMESTAMP_SQL)).cast("bigint")


def from_second_index(second_index: Column | str) -> Column:
    """Convert a :func:`to_second_index` value to the timestamp at the start of that second."""
    return F.expr(_ORIGIN_TIMESTAMP_SQL) + as_column(second_index).cast(
        "interval second"
    )


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the clock-aligned period of length ``seconds`` containing ``ts``."""
    return F.call_function("div", to_second_index(ts), F.lit(seconds))


def period_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the clock-aligned period of length ``seconds`` containing ``ts``."""
    return from_second_index(period_index(ts, seconds) * seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def parse_time(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"^{_TIMESTAMP_PREFIX_PATTERN}[0-9]{{2}}\z"),
        text.try_cast("timestamp_ntz"),
    )


def salted_rowkey(ts: Column | str) -> Column:
    """Build a reading's row key: the seconds field as a salt, then the second-precision timestamp.

    The salt spreads consecutive readings over 60 prefixes to avoid hotspotting one store node.
    """
    text = as_column(ts).cast("string")
    return F.concat(F.substring(text, 18, 2), F.substring(text, 1, 19))


def parse_rowkey_time(rowkey: Column | str) -> Column:
    """Extract the timestamp from a :func:`salted_rowkey`, returning null for any other key."""
    rowkey = as_column(rowkey)
    is_well_formed = rowkey.rlike(rf"^([0-9]{{2}}){_TIMESTAMP_PREFIX_PATTERN}\1\z")
    return F.when(is_well_formed, F.substring(rowkey, 3, 19).try_cast("timestamp_ntz"))
