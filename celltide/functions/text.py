"""Strict conversions between text and numbers. Invalid input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.schemas import ID_WIDTH

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts also accept tabs, "NaN" and "1.5d", so the format is validated first.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
PLAIN_DECIMAL_PATTERN = r"^[0-9]{1,9}+\.[0-9]{1,24}+\z"
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip_whitespace(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends. ``trim`` would leave tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def decode_utf8(payload: Column | str) -> Column:
    """Decode the payload as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def to_int32(text: Column | str) -> Column:
    """Parse ASCII digits, with an optional sign and surrounding spaces, as a 32-bit integer."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_double(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a finite double."""
    text = as_column(text)
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def to_decimal(text: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """Parse decimal or scientific notation as an exact decimal, rounding half away from zero.

    The result is cast directly from the text. A double is used only to guard against extreme
    exponents, for which the decimal cast would throw or expand the number digit by digit.
    """
    text = as_column(text)
    decimal_type = f"decimal({precision},{scale})"
    exact_value = text.try_cast(decimal_type)
    magnitude = F.abs(text.try_cast("double"))
    range_checked = F.when(
        magnitude < 10.0 ** (-scale - 1), F.lit(0).cast(decimal_type)
    ).when(magnitude < 10.0 ** (precision - scale + 1), exact_value)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), exact_value).when(
        text.rlike(NUMBER_PATTERN), range_checked
    )


def parse_id(text: Column | str, prefix: str) -> Column:
    """Parse the number in an ID such as ``U0000012``. Every occurrence of the prefix is removed."""
    return to_int32(F.replace(text, F.lit(prefix))).cast("bigint")


def format_id(number: Column | str, prefix: str) -> Column:
    """Format an ID as the prefix plus the zero-padded number. Longer numbers are not truncated."""
    return F.format_string(f"{prefix}%0{ID_WIDTH}d", number)
