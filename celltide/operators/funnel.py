"""Conversion funnels over each item's behaviour codes, ordered from weakest to strongest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltide.functions.clock import HOUR
from celltide.operators.ordering import compute_exact_medians
from celltide.runtime import materialize

_USER_ITEM_KEY = ["user_id", "item_id"]
_MICROS_PER_SECOND = 1_000_000


def compute_funnel(ratings: DataFrame, steps: int = 5) -> DataFrame:
    """Compute ``users``, ``conversion`` and ``median_seconds`` for each item and funnel step.

    A user reaches step 1 at their earliest rating of 1, and step N at their earliest rating of N
    at or after the previous step. Ratings with a null timestamp are ignored. Each step is a join
    and a min aggregation, so no single task has to collect all ratings of a high-volume user.
    """
    timestamped_df = ratings.filter("rated_at IS NOT NULL")
    first_step_df = (
        timestamped_df.filter("rating = 1")
        .groupBy(*_USER_ITEM_KEY)
        .agg(F.min("rated_at").alias("reached_at"))
    )
    reached_df = started_df = materialize(first_step_df)
    duration_dfs = []
    for step in range(2, steps + 1):
        candidates_df = timestamped_df.filter(F.col("rating") == step).join(
            reached_df, _USER_ITEM_KEY
        )
        duration_expr = "CAST(min(rated_at - reached_at) AS DECIMAL(18, 6))"
        reached_df = materialize(
            candidates_df.filter("rated_at >= reached_at")
            .groupBy(*_USER_ITEM_KEY)
            .agg(
                F.expr("min(rated_at) AS reached_at"),
                F.expr(f"bigint({duration_expr} * {_MICROS_PER_SECOND}) AS micros"),
            )
        )
        duration_dfs.append(
            reached_df.select("item_id", F.lit(step).alias("step"), "micros")
        )
    all_durations_df = reduce(lambda acc, df: acc.union(df), duration_dfs)
    medians_df = compute_exact_medians(
        all_durations_df, ["item_id", "step"], "micros", HOUR * _MICROS_PER_SECOND
    )
    item_steps_df = started_df.groupBy("item_id").agg(F.expr("count(*) AS starters"))
    item_steps_df = item_steps_df.withColumn(
        "step", F.expr(f"explode(sequence(1, {steps}))")
    )
    counts_df = item_steps_df.join(medians_df, ["item_id", "step"], "left").withColumn(
        "users", F.expr("IF(step = 1, starters, coalesce(count, 0))")
    )
    prev_step_users = F.lag("users").over(Window.partitionBy("item_id").orderBy("step"))
    return counts_df.select(
        "item_id",
        "step",
        "users",
        F.try_divide("users", prev_step_users).alias("conversion"),
        (F.col("median") / _MICROS_PER_SECOND).alias("median_seconds"),
    )
