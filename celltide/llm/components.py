"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so no task holds a node's adjacency list in memory, and the
number of rounds is logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.llm.corpus import stored
from celltide.runtime import materialize, create_small_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the lowest reachable node.

    The lowest node of each component is omitted from the result. Self-loops, duplicate edges and
    edges with a null endpoint are ignored.
    """
    src, dst = map(F.col, edges.columns)
    oriented = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(oriented.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def empty_components(spark: SparkSession) -> DataFrame:
    """Return an empty components table, representing a graph with no edges."""
    return create_small_dataframe(spark, [], "node BIGINT, component BIGINT")


def with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str = "doc_id",
    output_col: str = "component",
) -> DataFrame:
    """Add ``output_col`` with the component of ``node_col``, defaulting to the node itself."""
    joined = df.join(components.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, whose two columns hold component ids."""
    merged = connected_components(edges)
    relabelled = with_component(components, merged, "component", "now").select(
        "node", "now"
    )
    return stored(relabelled.toDF(*merged.columns).union(merged), "components")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Deriving the join key from an aggregate forces a separate shuffle for the join, which lets
    # AQE split skewed partitions when one node has most of the edges.
    grouped = edges.groupBy(F.col("high").alias("node"))
    return grouped.agg(
        F.min("high").alias(join_key), F.min("low").alias("lowest")
    ).drop("node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
