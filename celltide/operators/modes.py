"""K-means clustering of rig readings into a small number of operating modes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from celltide.functions.clock import from_second_index
from celltide.operators.points import (
    MEAN_POINT_EXPR,
    POINT_EXPR,
    to_ml_vectors,
    squared_distance,
)
from celltide.runtime import cached, create_small_dataframe
from celltide.schemas import CHANNELS

_FINE_CLUSTERS_PER_MODE = 8
_RESTARTS = 64
_MAX_ITERATIONS = 50

# Refinement stops once an iteration would reduce the sum of squared distances by less than this
# fraction.
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ModeModel:
    """Fitted modes. Points are assigned to the nearest of ``anchors``; ``centres`` are the means."""

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's ``mode_no``."""
        return _with_nearest_mode(points, self.anchors).drop("squared")

    def label(self, points: DataFrame) -> DataFrame:
        """Return each point's timestamp, ``mode_no`` and ``distance`` from its mode's centre."""
        distance_exprs = ", ".join(map(squared_distance, self.centres)) or "0D"
        return self.assign(points).select(
            "tablename",
            from_second_index("second").alias("ts"),
            "mode_no",
            F.expr(f"sqrt(array({distance_exprs})[mode_no]) AS distance"),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            range(len(self.anchors)), self.anchors.tolist(), self.centres.tolist()
        )
        schema = "mode_no INT, anchor ARRAY<DOUBLE>, centre ARRAY<DOUBLE>"
        return create_small_dataframe(spark, list(rows), schema)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> ModeModel:
        rows = model_df.orderBy("mode_no").collect()
        return cls(
            np.array([row.anchor for row in rows]),
            np.array([row.centre for row in rows]),
        )


def fit_modes(points: DataFrame, num_modes: int = 4, seed: int = 10) -> ModeModel:
    """Cluster the points into ``num_modes`` modes, or fewer if there are too few distinct points.

    A single k-means run often converges to a poor local optimum, and every restart would rescan
    all points. Instead, Spark ML fits many fine-grained clusters once, the restarts run on their
    weighted centres, and the best result is refined on the full dataset.
    """
    if points.isEmpty():
        return ModeModel(np.empty(0), np.empty(0))
    with cached(to_ml_vectors(points)) as vectors_df:
        fine_model = KMeans(
            k=num_modes * _FINE_CLUSTERS_PER_MODE, maxIter=3, seed=seed
        ).fit(vectors_df)
        centres = np.array(fine_model.clusterCenters())
        sizes = np.array(fine_model.summary.clusterSizes[: len(centres)], dtype=float)
    return _refine_centres(
        points,
        _select_initial_centres(centres[sizes > 0], sizes[sizes > 0], num_modes, seed),
        num_modes,
    )


def _select_initial_centres(
    points: np.ndarray, weights: np.ndarray, num_modes: int, seed: int
) -> np.ndarray:
    """Run weighted k-means++ repeatedly on a small point set and return the lowest-cost centres."""
    rng = np.random.default_rng(seed)

    def compute_squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = points[:0], weights
        while len(centres) < num_modes and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * compute_squared_distances(centres).min(axis=1)
        for _ in range(10):
            labels = compute_squared_distances(centres).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centres

    candidates = [run_kmeans() for _ in range(_RESTARTS)]
    return min(
        candidates,
        key=lambda centres: weights @ compute_squared_distances(centres).min(axis=1),
    )


def _refine_centres(
    points: DataFrame, anchors: np.ndarray, num_modes: int
) -> ModeModel:
    """Run Lloyd's algorithm, seeding each missing mode with the point farthest from its anchor."""
    for _ in range(_MAX_ITERATIONS):
        summaries = _summarize_modes(points, anchors)
        model = ModeModel(
            anchors[[mode.mode_no for mode in summaries]],
            np.array([mode.centre for mode in summaries]),
        )
        squared_shifts = ((model.centres - model.anchors) ** 2).sum(axis=1)
        cost_reduction = np.dot([mode.size for mode in summaries], squared_shifts)
        farthest_points = [mode.farthest for mode in summaries if mode.varies]
        anchors = model.centres
        if len(summaries) < num_modes and farthest_points:
            anchors = np.vstack([anchors, max(farthest_points).point])
        elif not farthest_points or cost_reduction <= _CONVERGENCE_TOLERANCE * sum(
            mode.cost for mode in summaries
        ):
            break
    return model


def _summarize_modes(points: DataFrame, anchors: np.ndarray) -> list[Row]:
    summaries_df = (
        _with_nearest_mode(points, anchors)
        .groupBy("mode_no")
        .agg(
            F.expr(f"{MEAN_POINT_EXPR} AS centre"),
            F.expr("count(*) AS size"),
            F.expr("sum(squared) AS cost"),
            F.expr(f"max(struct(squared, {POINT_EXPR} AS point)) AS farthest"),
            F.expr(
                f"{' OR '.join(f'min({c}) < max({c})' for c in CHANNELS)} AS varies"
            ),
        )
    )
    return sorted(summaries_df.collect(), key=lambda mode: mode.mode_no)


def _with_nearest_mode(points: DataFrame, anchors: np.ndarray) -> DataFrame:
    candidate_exprs = ", ".join(
        f"({squared_distance(anchor)}, {i})" for i, anchor in enumerate(anchors)
    )
    nearest_df = points.selectExpr(
        "*", f"array_min(array({candidate_exprs or '(0D, 0)'})) AS nearest"
    )
    return nearest_df.selectExpr(
        *points.columns, "nearest.col1 AS squared", "nearest.col2 AS mode_no"
    )
