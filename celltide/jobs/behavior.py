"""Behaviour pipeline jobs: publish and ingest logs, train a model and export recommendations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from celltide.functions.text import strip_whitespace
from celltide.operators.behavior import validate_ratings, parse_scanned_events
from celltide.operators.cells import pivot_rows
from celltide.operators.factorization import AlsSettings, FactorModel, train_implicit
from celltide.operators.ratings import keep_users, top_users, user_activity
from celltide.operators.scoring import best_items, format_recommendations
from celltide.runtime import run_concurrently, materialize, repartition_if_few_splits
from celltide.schemas import EVENT_QUALIFIERS, SCANNED_ROW_SCHEMA
from celltide.sources import scans
from celltide.sources.cell_store import CellStore
from celltide.sources.jdbc import ExportTarget
from celltide.sources.quarantine import Quarantine
from celltide.sources.text_files import read_file_set
from celltide.sources.topics import Topics
from celltide.streaming.behavior_ingest import ingest_behavior

TOP_USERS = 1000
ITEMS_PER_USER = 3

_RATING_QUALIFIERS = {
    field: EVENT_QUALIFIERS[field] for field in ("uid", "behavior", "aid")
}


def publish_log(topics: Topics, folder: str, topic: str) -> None:
    """Publish every line of the folder's log files to ``topic``, stripped but not validated."""
    lines = read_file_set(topics.spark, folder)
    topics.publish(lines.select(strip_whitespace("line").alias("line")), topic)


def recommend_for_top_users(
    ratings: DataFrame,
    top_n: int = TOP_USERS,
    k: int = ITEMS_PER_USER,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train on the ``top_n`` most active users and recommend ``k`` items for each.

    Previously seen items are not excluded. Returns the columns ``Uid``, ``ratings`` (the user's
    rating count) and ``results``. The input DataFrame is read twice.
    """
    active_users = materialize(top_users(user_activity(ratings), top_n))
    model = train_implicit(keep_users(ratings, active_users, at_most=top_n), settings)
    recommendations = best_items(model.users, model.items, k)
    return materialize(
        format_recommendations(recommendations.join(active_users, "user_id"), "ratings")
    )


def recommend_from_scan(
    spark: SparkSession, scan_path: str, root: str, target: ExportTarget, **options
) -> DataFrame:
    """Overwrite ``target`` with recommendations from an exported scan of the behaviour table.

    Rows without a valid rating are quarantined. ``options`` are passed to
    :func:`recommend_for_top_users`.
    """
    events = parse_scanned_events(
        repartition_if_few_splits(
            spark.read.schema(SCANNED_ROW_SCHEMA).parquet(scan_path)
        )
    )
    return _recommend_and_export(events, "cells_text", root, target, options)


def recommend_from_store(
    spark: SparkSession, root: str, tablename: str, target: ExportTarget, **options
) -> DataFrame:
    """Like :func:`recommend_from_scan`, but read a table from the cell store under ``root``."""
    events = CellStore(spark, root).scan_rows(tablename, EVENT_QUALIFIERS)
    return _recommend_and_export(
        events, _to_json_expr(EVENT_QUALIFIERS), root, target, options
    )


def recommend_from_external_store(
    spark: SparkSession,
    client_factory: scans.ConnectToScan,
    tablename: str,
    root: str,
    target: ExportTarget,
    range_rows: int | None = None,
    **options,
) -> DataFrame:
    """Like :func:`recommend_from_scan`, but scan a table in an external store by key range.

    Each range is one table region, or at most ``range_rows`` rows if that is set. Only the three
    columns needed for a rating are fetched from the store.
    """
    ranges = scans.key_ranges(spark, client_factory, [tablename], range_rows)
    events = pivot_rows(
        scans.scan_rows(ranges, client_factory, _RATING_QUALIFIERS.values()),
        _RATING_QUALIFIERS,
    )
    return _recommend_and_export(
        events, _to_json_expr(_RATING_QUALIFIERS), root, target, options
    )


def export_from_model(
    model: FactorModel, target: ExportTarget, k: int = ITEMS_PER_USER
) -> DataFrame:
    """Overwrite ``target`` with the top ``k`` items for every user in a model, and return them."""
    recommendations = materialize(
        format_recommendations(best_items(model.users, model.items, k))
    )
    target.replace(recommendations)
    return recommendations


def _to_json_expr(fields: Iterable[str]) -> str:
    return f"to_json(struct({', '.join(fields)}))"


def _recommend_and_export(
    events: DataFrame, raw_expr: str, root: str, target: ExportTarget, options: dict
) -> DataFrame:
    spark = events.sparkSession
    validated = materialize(
        validate_ratings(events).selectExpr(
            "user_id",
            "item_id",
            "rating",
            "reason",
            "IF(reason IS NULL, NULL, rowkey) AS rowkey",
            f"IF(reason IS NULL, NULL, {raw_expr}) AS raw",
        )
    )
    ratings = validated.filter("reason IS NULL").select("user_id", "item_id", "rating")
    recommendations, _ = run_concurrently(
        spark,
        lambda: recommend_for_top_users(ratings, **options),
        lambda: Quarantine(spark, root, "behavior_rows").replace_rows(validated),
    )
    target.replace(recommendations.select("Uid", "results"))
    return recommendations


def run_recommendation_pipeline(
    topics: Topics,
    folder: str,
    topic: str,
    root: str,
    tablename: str,
    target: ExportTarget,
) -> DataFrame:
    """Publish the log files, ingest the topic, and export recommendations from the stored table."""
    publish_log(topics, folder, topic)
    checkpoint = f"{root}/checkpoints/behavior_ingest"
    ingest_behavior(topics, topic, root, tablename, checkpoint, None).awaitTermination()
    return recommend_from_store(topics.spark, root, tablename, target)
