"""Strict JSON parsing on top of ``from_json``."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.text import as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_SENTINEL_KEY = f"m{token_hex(8)}"
# The newline stops an unterminated string from consuming the sentinel.
_SENTINEL_SUFFIX = f'\n,{{"{_SENTINEL_KEY}":true}}'

# Group 1 captures everything before the next number outside a string; group 2 is that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_NUMERIC_VALUE_PATTERN = r'"\s*+:\s*+[0-9-]'


def parse_object(text: Column | str, fields: str) -> Column:
    """Parse one complete JSON object, or return null if it is invalid or violates ``fields``."""
    return F.get(_parse_with_sentinels(as_column(text), fields, F.lit(1)), 0)


def parse_lines(text: Column | str, fields: str) -> Column:
    """Parse JSON Lines into an array, or return null unless every line is one complete object."""
    text = as_column(text)
    line_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    return _parse_with_sentinels(
        F.replace(text, F.lit("\n"), F.lit(f"{_SENTINEL_SUFFIX},")), fields, line_count
    )


def _parse_with_sentinels(
    objects_json: Column, fields: str, expected_count: Column
) -> Column:
    """Parse ``expected_count`` objects in one pass, requiring a sentinel after each.

    On its own, ``from_json`` ignores anything after the first value and returns partial structs
    for malformed input. A sentinel only appears at its expected index if it follows exactly one
    complete object. The sentinel and wrapper use a random key, so input cannot forge either.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), objects_json, F.lit(f"{_SENTINEL_SUFFIX}]}}")
    )
    schema = f"{_SENTINEL_KEY} ARRAY<STRUCT<{fields}, {_SENTINEL_KEY} BOOLEAN>>, corrupt STRING"

    def validate_and_unwrap(parsed: Column) -> Column:
        entries = parsed[_SENTINEL_KEY]
        sentinels = F.filter(
            entries, lambda entry, i: (i % 2 == 1) & entry[_SENTINEL_KEY]
        )
        objects = F.filter(entries, lambda entry, i: (i % 2 == 0) & entry.isNotNull())
        counts_match = (F.size(sentinels) == expected_count) & (
            F.size(objects) == expected_count
        )
        is_valid = (
            parsed["corrupt"].isNull()
            & (F.size(entries) == 2 * expected_count)
            & counts_match
        )
        return F.when(
            is_valid,
            F.transform(objects, lambda entry: entry.dropFields(_SENTINEL_KEY)),
        )

    # The one-element array binds the result to a lambda variable, so from_json runs only once.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
            validate_and_unwrap,
        ),
        0,
    )


def has_unquoted_numbers(text: Column | str) -> Column:
    """Check whether any field of the JSON text may contain an unquoted number."""
    return as_column(text).rlike(_NUMERIC_VALUE_PATTERN)


def quote_numbers(text: Column | str) -> Column:
    """Quote the numbers in valid JSON, so that ``0.50`` is not read as ``0.5``."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def extract_field_json(text: Column | str, name: str) -> Column:
    """Extract an object-valued field from valid JSON as text, preserving number formatting.

    Spark would reformat the numbers, so each is temporarily stored as a string in a marker object.
    """
    wrapped_json = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, r'$1{"\\u0000":"$2"}')
    field_json = F.from_json(wrapped_json, f"{name} STRING")[name]
    return F.regexp_replace(field_json, r'\{"\\u0000":"([^"]*+)"\}', "$1")
