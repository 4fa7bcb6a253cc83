"""Query plan optimisations that Catalyst does not apply automatically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 32
MAX_BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(count: int, row_bytes: int) -> bool:
    """Return whether ``count`` rows (an exact count or upper bound) fit the broadcast limit."""
    return count * row_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, count: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the broadcast limit; otherwise return it unchanged."""
    return F.broadcast(rows) if fits_broadcast(count, row_bytes) else rows


def with_parsed(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines an ordinary column's expression into every filter that references it, which
    would parse a payload once per predicate. Wrapping the columns in a generator prevents this.
    """
    parsed_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(parsed_struct)))


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``summary`` with one row per key, salting the join key to handle skew.

    Each key's rows are distributed over :data:`NUM_SALTS` salts by hashing ``salt_cols``. Both
    sides then read directly from a shuffle, so adaptive query execution can split skewed partitions
    further, or broadcast the summary if runtime statistics show that it is small.
    """
    salt = F.pmod(F.xxhash64(*salt_cols), NUM_SALTS)
    all_salts = F.expr(f"explode(sequence(0L, {NUM_SALTS - 1}L))")
    replicated_df = summary.withColumn("_salt", all_salts)
    return (
        rows.withColumn("_salt", salt)
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )
