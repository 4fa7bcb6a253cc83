"""Queries on behaviour events: ingestion, cleaning, user activity and streaming aggregates."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.operators import behavior, ratings
from celltide.operators.funnel import compute_funnel
from celltide.operators.retention import compute_weekly_retention
from celltide.runtime import new_scratch_path, repartition_if_few_splits
from celltide.sources.dataset import BEHAVIOR_TABLE, BEHAVIOR_TOPIC, Dataset
from celltide.sources.quarantine import Quarantine
from celltide.streaming import behavior_views
from celltide.streaming.behavior_ingest import BehaviorIngest
from celltide.streaming.runner import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def run_behavior_job(job: Job, data: Dataset) -> Job:
    """Run a streaming job over all of the dataset's behaviour messages."""
    checkpoint = new_scratch_path(data.spark, "progress")
    job.follow(
        data.topics("behavior_messages"), [BEHAVIOR_TOPIC], checkpoint
    ).awaitTermination()
    return job


def _read_behavior_versions(spark: SparkSession, folder: str) -> DataFrame:
    return (
        Dataset(spark, folder)
        .table("cell_versions")
        .filter(F.col("tablename") == BEHAVIOR_TABLE)
    )


def ingest_behavior_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the behaviour topic into an empty table and return its rows, numbered from 0."""
    job = BehaviorIngest(spark, new_scratch_path(spark, "behavior"), BEHAVIOR_TABLE)
    return run_behavior_job(job, Dataset(spark, folder)).ingested_events()


def behavior_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages with no valid rating and report why and whether they are still stored."""
    messages = Dataset(spark, folder).topics("behavior_messages").read([BEHAVIOR_TOPIC])
    quarantine = Quarantine(
        spark, new_scratch_path(spark, "rejects"), "behavior_messages"
    )
    quarantine.add_messages(
        behavior.validate_ratings(behavior.validate_events(messages))
    )
    return quarantine.read().select(
        "partition_no",
        F.col("position").alias("msg_offset"),
        "reason",
        (~F.col("reason").isin(*behavior.INVALID_EVENT_REASONS)).alias("is_stored"),
    )


def behavior_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of late, early and untimestamped events, and the maximum delay."""
    messages = Dataset(spark, folder).topics("behavior_messages").read([BEHAVIOR_TOPIC])
    return behavior.summarize_arrival_delays(behavior.parse_behavior(messages))


def explode_scan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the exported scan of the behaviour table into one row per cell."""
    return behavior.explode_scan_result(
        repartition_if_few_splits(Dataset(spark, folder).table("behavior_scan"))
    )


def scan_to_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract an integer rating from each row of the exported scan that holds a valid event."""
    events = behavior.parse_scanned_events(
        repartition_if_few_splits(Dataset(spark, folder).table("behavior_scan"))
    )
    return behavior.to_ratings(events).select("rowkey", "user_id", "item_id", "rating")


def stored_cells_to_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract integer ratings from the current cell versions of the stored behaviour table."""
    ratings_df = behavior.to_ratings(
        behavior.get_current_events(_read_behavior_versions(spark, folder))
    )
    return ratings_df.select("rowkey", "user_id", "item_id", "rating", "time_text")


def recover_overwritten_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events in the version history, flagging those overwritten by a counter reset."""
    return behavior.get_event_history(_read_behavior_versions(spark, folder))


def top_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 1000 users, ranked by event count."""
    activity = ratings.user_activity(Dataset(spark, folder).table("rating_history"))
    return ratings.with_places(ratings.top_users(activity))


def top_user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommender's training set: all ratings by the 1000 most active users."""
    return ratings.top_user_ratings(Dataset(spark, folder).table("rating_history"))


def daily_audience_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users and items per day, and distinct users per week."""
    return ratings.daily_audience(Dataset(spark, folder).table("rating_history"))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Split each user's events into sessions after more than 30 minutes of inactivity."""
    return ratings.sessions(Dataset(spark, folder).table("rating_history"))


def dedupe_behavior_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream, returning each event's first arrival time and occurrence count."""
    job = behavior_views.DistinctEvents(spark, new_scratch_path(spark, "events"))
    return run_behavior_job(job, Dataset(spark, folder)).read()


def user_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's rating count and first and last arrival times in the stream."""
    job = behavior_views.UserActivity(spark, new_scratch_path(spark, "activity"))
    return run_behavior_job(job, Dataset(spark, folder)).read()


def merge_user_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stream into the historical totals per user and item, and return the result."""
    data = Dataset(spark, folder)
    job = behavior_views.UserItemTotals(spark, new_scratch_path(spark, "totals"))
    job.start_from(data.table("rating_history"))
    return run_behavior_job(job, data).read()


def daily_top_items_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most rated items per day in the stream."""
    job = behavior_views.DailyTopItems(spark, new_scratch_path(spark, "top-items"))
    return run_behavior_job(job, Dataset(spark, folder)).read()


def heavy_hitter_items_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Find the items with at least 0.5% of the stream's ratings, using a bounded-size sketch."""
    job = behavior_views.HeavyHitters(spark, new_scratch_path(spark, "heavy-hitters"))
    return run_behavior_job(job, Dataset(spark, folder)).read()


def behavior_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-item user conversions and time to convert from each behaviour code to the next."""
    return compute_funnel(Dataset(spark, folder).table("rating_history"))


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Group users into cohorts by first active week and count active and returning users weekly."""
    return compute_weekly_retention(Dataset(spark, folder).table("rating_history"))
