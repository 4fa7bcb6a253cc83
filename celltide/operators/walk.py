"""Global item ranking by a PageRank-style random walk on the bipartite user-item graph."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.operators.shaping import fits_broadcast
from celltide.runtime import cached, materialize, get_task_count

# In a shuffle join, a user or item with more edges than this is salted across several tasks.
EDGES_PER_TASK = 1_000_000

# Truncate the lineage periodically: long plans are slow to optimise and costly to recompute after
# a failure.
CHECKPOINT_INTERVAL = 4

_CONTRIBUTION_BYTES = 48

# Maps vertices with ``degree`` and ``score`` to the receiving vertices with their propagated scores.
StepFunction = Callable[[DataFrame], DataFrame]


def compute_random_walk_scores(
    pairs: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute each item's ``score`` after ``steps`` iterations over distinct user-item ``pairs``.

    In each iteration, every item splits its score evenly among its users, and every user splits
    the total received evenly among their items. A fraction ``1 - damping`` of the total score is
    distributed uniformly instead. Scores sum to 1, and duplicate ratings have no effect.
    """
    edges_df = materialize(pairs)
    item_degrees_df = _compute_degrees(edges_df, "item_id")
    num_items = item_degrees_df.count()
    uniform_score = 1 / max(num_items, 1)
    damped_score = F.expr(f"{(1 - damping) * uniform_score!r}D + {damping!r}D * score")

    def run_iterations(step_fn: StepFunction) -> DataFrame:
        scores_df = item_degrees_df.withColumn("score", F.lit(uniform_score))
        for iteration in range(1, steps + 1):
            scores_df = step_fn(scores_df).withColumn("score", damped_score)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == steps:
                scores_df = materialize(scores_df)
        return scores_df.withColumnRenamed("degree", "user_count")

    if fits_broadcast(num_items, _CONTRIBUTION_BYTES):
        edges_by_user_df = edges_df.repartition(
            get_task_count(edges_df.sparkSession), "user_id"
        )
        with cached(
            edges_by_user_df.sortWithinPartitions("user_id")
        ) as cached_edges_df:
            return run_iterations(_build_broadcast_step(cached_edges_df))
    propagate_to_users = _build_shuffle_half_step(
        edges_df, item_degrees_df, "user_id", links_per_task
    )
    propagate_to_items = _build_shuffle_half_step(
        edges_df, _compute_degrees(edges_df, "user_id"), "item_id", links_per_task
    )
    return run_iterations(
        lambda scores_df: propagate_to_items(propagate_to_users(scores_df))
    )


def _compute_degrees(edges_df: DataFrame, key: str) -> DataFrame:
    return materialize(edges_df.groupBy(key).agg(F.expr("count(*) AS degree")))


def _sum_contributions(contributions_df: DataFrame, dst_col: str) -> DataFrame:
    agg_exprs = F.expr("count(*) AS degree"), F.expr("sum(share) AS score")
    return contributions_df.groupBy(dst_col).agg(*agg_exprs)


def _build_broadcast_step(edges_by_user_df: DataFrame) -> StepFunction:
    """Build a step that broadcasts the item scores, for use when there are few items.

    The edges are not reshuffled, and the item count bounds the size of each user's window.
    """

    def step(scores_df: DataFrame) -> DataFrame:
        item_contributions_df = F.broadcast(
            scores_df.selectExpr("item_id", "score / degree AS given")
        )
        contributions_df = edges_by_user_df.join(
            item_contributions_df, "item_id"
        ).selectExpr("item_id", "avg(given) OVER (PARTITION BY user_id) AS share")
        return _sum_contributions(contributions_df, "item_id")

    return step


def _build_shuffle_half_step(
    edges_df: DataFrame, src_degrees_df: DataFrame, dst_col: str, edges_per_task: int
) -> StepFunction:
    """Build a shuffle-join half step for any graph size, salting hot keys by their degree."""
    src_col = src_degrees_df.columns[0]
    salt_expr = f"pmod(xxhash64({dst_col}), (coalesce(degree, 1) - 1) div {edges_per_task} + 1) AS salt"
    hot_keys_df = src_degrees_df.filter(f"degree > {edges_per_task}")
    salted_edges_df = materialize(
        edges_df.join(hot_keys_df, src_col, "left").selectExpr(
            src_col, dst_col, salt_expr
        )
    )

    def propagate_scores(scores_df: DataFrame) -> DataFrame:
        all_salts_expr = (
            f"explode(sequence(0, (degree - 1) div {edges_per_task})) AS salt"
        )
        contributions_df = scores_df.selectExpr(
            src_col, "score / degree AS share", all_salts_expr
        )
        return _sum_contributions(
            salted_edges_df.join(contributions_df, [src_col, "salt"]), dst_col
        )

    return propagate_scores
