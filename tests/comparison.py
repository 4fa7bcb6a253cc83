"""Helpers for comparing query results with DuckDB reference results on the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from celltide.sources.dataset import TABLE_SCHEMAS


def run_reference_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def describe_difference(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first mismatch between two tables, or return None if they match.

    Row order is ignored, and floats are compared with a relative tolerance of 1e-9.
    """
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} != {expected.column_names}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_close, actual_row, expected_row)):
            return f"{actual_row} != {expected_row} (of {len(actual_rows)} and {len(expected_rows)} rows)"
    if len(actual_rows) != len(expected_rows):
        return f"{len(actual_rows)} != {len(expected_rows)} rows, such as {max(actual_rows, expected_rows, key=len)[-1]}"
    return None


def _sorted_rows(table: pa.Table) -> list[tuple]:
    key_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [repr(value) for value, is_key in zip(row, key_mask) if is_key],
    )


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
