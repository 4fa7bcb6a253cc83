"""Order-dependent operations that stay parallel under key skew.

A plain window function sends all rows of a key to one task. These operators first split each key's
rows into blocks of bounded size, then combine only one or two rows per block across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERS_PER_BLOCK = 2**14


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's greatest row by ``order_by`` (nulls lowest), using map-side aggregation."""
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest_record = F.expr(
        f"max(struct({', '.join([*order_by, *other_cols])})) AS newest"
    )
    return df.groupBy(*keys).agg(latest_record).select(*keys, "newest.*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's top ``k`` rows and ``place``. Tasks shuffle at most ``k`` per group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: str,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number each key's rows consecutively from 1, ordered by ``block_cols`` then ``order_by``.

    Rows are numbered within their block, then offset by the total size of the preceding blocks.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*keys, *block_cols)
        .count()
        .select(
            *keys,
            *block_cols,
            F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
                "_before"
            ),
        )
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, *block_cols).orderBy(order_by)
    )
    partitioned_df = (
        df.repartition(num_partitions, *keys, *block_cols) if num_partitions else df
    )
    numbered_df = partitioned_df.withColumn("_inside", block_row_number).join(
        offsets_df, [*keys, *block_cols]
    )
    return numbered_df.select(
        *df.columns, F.expr("_before + _inside").alias(output_col)
    )


def with_next_value(
    df: DataFrame, keys: Sequence[str], block_id: Column, order_by: str, output_col: str
) -> DataFrame:
    """Add the next ``order_by`` value within each key, or null for the key's last row.

    ``order_by`` must be unique within a key, and ``block_id`` must be non-decreasing in that order.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    lag_lead_df = df.withColumn("_block", block_id).withColumns(
        {
            "_previous": F.lag(order_by).over(block_window),
            "_next": F.lead(order_by).over(block_window),
        }
    )
    # Interior rows stay partitioned by block. The first and last rows of all blocks get a null
    # subpartition, so they share one window partition per key.
    subpartition = F.expr(
        "CASE WHEN _previous IS NOT NULL AND _next IS NOT NULL THEN _block END"
    )
    cross_block_window = Window.partitionBy(*keys, "_lane").orderBy(order_by)
    next_value = F.coalesce("_next", F.lead(order_by).over(cross_block_window))
    return lag_lead_df.withColumn("_lane", subpartition).select(
        *df.columns, next_value.alias(output_col)
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    block_length: int = NUMBERS_PER_BLOCK,
) -> DataFrame:
    """Collapse each key's distinct, non-negative integers into runs from ``first`` to ``last``."""
    block_runs_df = _find_runs_within_blocks(df, keys, sequence_col, block_length)
    # Only a run that touches a block boundary can continue into another block.
    is_interior = f"first % {block_length} != 0 AND (last + 1) % {block_length} != 0"
    subpartitioned_df = block_runs_df.withColumn(
        "_lane", F.expr(f"CASE WHEN {is_interior} THEN block END")
    )
    cumulative_window = Window.partitionBy(*keys, "_lane").orderBy("first")
    cumulative_length = F.expr("sum(last - first + 1)").over(cumulative_window)
    return (
        subpartitioned_df.withColumn("_run", F.col("last") - cumulative_length)
        .groupBy(*keys, "_lane", "_run")
        .agg(F.expr("min(first) AS first"), F.expr("max(last) AS last"))
        .drop("_lane", "_run")
    )


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    block_length: int = NUMBERS_PER_BLOCK,
) -> DataFrame:
    """Return the ``last`` and ``next`` values around each gap in a key's distinct integers."""
    block_runs_df = _find_runs_within_blocks(df, keys, sequence_col, block_length)
    with_next_df = with_next_value(block_runs_df, keys, F.col("block"), "first", "next")
    return with_next_df.filter("next > last + 1").select(*keys, "last", "next")


def _find_runs_within_blocks(
    df: DataFrame, keys: Sequence[str], sequence_col: str, block_length: int
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "block").orderBy(sequence_col)
    )
    return (
        df.withColumn("block", F.expr(f"{sequence_col} div {block_length}"))
        .withColumn("_run", F.col(sequence_col) - row_number)
        .groupBy(*keys, "block", "_run")
        .agg(
            F.expr(f"min({sequence_col}) AS first"),
            F.expr(f"max({sequence_col}) AS last"),
        )
        .drop("_run")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, block_width: int
) -> DataFrame:
    """Compute each key's ``count`` and exact ``median`` of the integer column ``value_col``.

    Values are counted in blocks of ``block_width``, and only the blocks containing the one or two
    middle values are sorted.
    """
    value_counts_df = df.groupBy(*keys, value_col).count()
    value_counts_df = value_counts_df.withColumn(
        "_block", F.expr(f"{value_col} div {block_width}")
    )
    key_window = Window.partitionBy(*keys)
    blocks_df = value_counts_df.groupBy(*keys, "_block").agg(
        F.sum("count").alias("_size")
    )
    blocks_df = blocks_df.withColumn(
        "_upto", F.sum("_size").over(key_window.orderBy("_block"))
    )
    blocks_df = blocks_df.withColumn("_total", F.sum("_size").over(key_window))
    median_ranks = F.expr(
        "explode(array_distinct(array((_total + 1) div 2, _total div 2 + 1)))"
    )
    median_blocks_df = blocks_df.withColumn("_rank", median_ranks).filter(
        "_rank > _upto - _size AND _rank <= _upto"
    )
    block_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_block", "_rank").orderBy(value_col)
    )
    last_rank = F.expr("_upto - _size") + block_running_count
    ranked_df = value_counts_df.join(median_blocks_df, [*keys, "_block"]).withColumn(
        "_last", last_rank
    )
    return (
        ranked_df.filter("_rank > _last - count AND _rank <= _last")
        .groupBy(*keys)
        .agg(F.max("_total").alias("count"), F.avg(value_col).alias("median"))
    )
