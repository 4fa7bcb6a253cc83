"""PCA of the channel readings, with per-second anomaly scores based on reconstruction error."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.functions.clock import from_second_index
from celltide.operators.points import (
    MEAN_POINT_EXPR,
    to_ml_vectors,
    double_literal,
    dot_product_expr,
)
from celltide.runtime import create_small_dataframe
from celltide.schemas import CHANNELS


@dataclass(frozen=True)
class PcaModel:
    """A fitted PCA model: the ``mean`` point and the principal ``components``, one per row."""

    mean: np.ndarray
    components: np.ndarray

    def score(self, points: DataFrame) -> DataFrame:
        """Compute each point's ``residual``, its squared reconstruction error."""
        projection_cols = [f"along{i}" for i in range(len(self.components))]
        projection_exprs = [
            f"{dot_product_expr(CHANNELS, component)} AS {name}"
            for name, component in zip(projection_cols, self.components)
        ]
        reconstruction_exprs = [
            dot_product_expr(projection_cols, loadings)
            for loadings in self.components.T
        ]
        residual_expr = " + ".join(
            f"pow({c} - ({expr}), 2)" for c, expr in zip(CHANNELS, reconstruction_exprs)
        )
        projected_df = _centre_points(points, self.mean).selectExpr(
            "*", *projection_exprs
        )
        return projected_df.select(
            "tablename",
            from_second_index("second").alias("ts"),
            F.expr(f"{residual_expr} AS residual"),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = (self.mean.tolist(), self.components.tolist())
        return create_small_dataframe(
            spark, [row], "mean ARRAY<DOUBLE>, components ARRAY<ARRAY<DOUBLE>>"
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> PcaModel:
        row = model_df.first()
        return cls(np.array(row.mean), np.array(row.components))


def fit_pca(points: DataFrame, num_components: int = 4) -> PcaModel:
    """Fit the mean and principal components of the points."""
    count, channel_means = points.selectExpr("count(*)", MEAN_POINT_EXPR).first()
    mean = np.array([channel_mean or 0.0 for channel_mean in channel_means])
    if count < 2:
        return PcaModel(mean, np.eye(num_components, len(CHANNELS)))
    spark_model = PCA(k=num_components, inputCol="features").fit(
        to_ml_vectors(_centre_points(points, mean))
    )
    return PcaModel(mean, spark_model.pc.toArray().T)


def _centre_points(points: DataFrame, mean: np.ndarray) -> DataFrame:
    centred_exprs = [
        f"{column} - {double_literal(value)} AS {column}"
        for column, value in zip(CHANNELS, mean)
    ]
    return points.selectExpr("tablename", "second", *centred_exprs)
