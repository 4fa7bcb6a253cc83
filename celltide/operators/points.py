"""Helpers and SQL expressions for points: per-second rows with a reading on every channel.

Distances and projections are SQL expressions over the channel columns, with the model parameters
inlined as literals. They compile to plain arithmetic and need neither a join nor a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.schemas import CHANNELS

POINT_EXPR = f"array({', '.join(CHANNELS)})"
MEAN_POINT_EXPR = f"array({', '.join(f'avg({column})' for column in CHANNELS)})"


def filter_complete_points(per_second_df: DataFrame) -> DataFrame:
    """Drop rows of :func:`celltide.operators.readings.aggregate_per_second` with a null channel."""
    return per_second_df.dropna(subset=list(CHANNELS))


def to_ml_vectors(points: DataFrame) -> DataFrame:
    """Convert the points to a ``features`` vector column for Spark ML."""
    return points.select(array_to_vector(F.expr(POINT_EXPR)).alias("features"))


def double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def squared_distance(centre: Iterable[float]) -> str:
    return " + ".join(
        f"pow({c} - {double_literal(x)}, 2)" for c, x in zip(CHANNELS, centre)
    )


def dot_product_expr(columns: Iterable[str], weights: Iterable[float]) -> str:
    return " + ".join(
        f"{column} * {double_literal(weight)}"
        for column, weight in zip(columns, weights)
    )
