"""Streaming jobs that incrementally maintain aggregate views of behaviour events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.functions.clock import parse_time
from celltide.operators.behavior import EVENT_FIELDS, parse_behavior, to_ratings
from celltide.operators.factorization import FactorModel
from celltide.operators.ordering import top_k_per_group
from celltide.operators.scoring import RANKED, best_items, ranked_rows
from celltide.operators.shaping import salted_join
from celltide.runtime import materialize
from celltide.sources.tables import MAX_OPEN_WRITES, Table, last_write_wins
from celltide.streaming.runner import MicroBatch, StreamJob


def _parse_ratings(messages: DataFrame) -> DataFrame:
    return to_ratings(parse_behavior(messages))


class _KeyedAggregate(StreamJob):
    """A streaming aggregation whose changed rows are upserted into ``table`` after each batch."""

    output_mode = "update"
    table: Table

    def handle(self, batch: MicroBatch) -> None:
        self.table.append(batch.rows, batch.token)

    def read(self) -> DataFrame:
        return self.table.read()


class DistinctEvents(_KeyedAggregate):
    """Deduplicates events, regardless of how often or how late producers resend them."""

    def __init__(self, spark: SparkSession, root: str):
        fields = ", ".join(f"{name} STRING" for name in EVENT_FIELDS)
        schema = f"{fields}, first_arrived_at TIMESTAMP_NTZ, copies BIGINT"
        self.table = Table(
            spark, f"{root}/views/events", schema, last_write_wins(*EVENT_FIELDS)
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            parse_behavior(messages)
            .groupBy(*EVENT_FIELDS)
            .agg(
                F.expr("min(arrived_at) AS first_arrived_at"),
                F.expr("count(*) AS copies"),
            )
        )


class UserActivity(_KeyedAggregate):
    """Maintains rating counts per user, so finding the most active users needs no full scan."""

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "user_id BIGINT, ratings BIGINT, first_arrived_at TIMESTAMP_NTZ,"
            " last_arrived_at TIMESTAMP_NTZ"
        )
        self.table = Table(
            spark, f"{root}/views/user_activity", schema, last_write_wins("user_id")
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            _parse_ratings(messages)
            .groupBy("user_id")
            .agg(
                F.expr("count(*) AS ratings"),
                F.expr("min(arrived_at) AS first_arrived_at"),
                F.expr("max(arrived_at) AS last_arrived_at"),
            )
        )


class UserItemTotals(StreamJob):
    """Maintains totals per user and item, backfilled from history and updated by the stream.

    The totals are mergeable, so each batch is stored as a partial aggregate and merged on read
    or during compaction. This avoids streaming state that grows with the table.
    """

    caches_batch = False

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "user_id BIGINT, item_id BIGINT, ratings BIGINT, rating_sum BIGINT, best_rating INT,"
            " new_ratings BIGINT"
        )
        self.table = Table(
            spark, f"{root}/views/user_item_totals", schema, self._added_up
        )

    def start_from(self, history: DataFrame) -> None:
        """Backfill the totals from ``history``. Subsequent calls are no-ops."""
        self.table.append(self._totals(history, is_new=False), "history-0")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _parse_ratings(messages).select("user_id", "item_id", "rating")

    def handle(self, batch: MicroBatch) -> None:
        self.table.append(self._totals(batch.rows, is_new=True), batch.token)

    def read(self) -> DataFrame:
        return self.table.read()

    @classmethod
    def _totals(cls, ratings: DataFrame, is_new: bool) -> DataFrame:
        return cls._added_up(
            ratings.selectExpr(
                "user_id",
                "item_id",
                "1 AS ratings",
                "rating AS rating_sum",
                "rating AS best_rating",
                f"{int(is_new)} AS new_ratings",
            )
        )

    @staticmethod
    def _added_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("user_id", "item_id").agg(
            F.expr("sum(ratings) AS ratings"),
            F.expr("sum(rating_sum) AS rating_sum"),
            F.expr("max(best_rating) AS best_rating"),
            F.expr("sum(new_ratings) AS new_ratings"),
        )


class DailyTopItems(StreamJob):
    """Maintains the top ``k`` items by rating count per event-time day, including late events.

    Counts only increase, so a day's top ``k`` can be recomputed from its previous top ``k`` and
    the updated counts.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, k: int = 10):
        schema = "event_day DATE, place INT, item_id BIGINT, ratings BIGINT"
        merge = last_write_wins("event_day", "place")
        self.table = Table(spark, f"{root}/views/daily_top_items", schema, merge)
        self.k = k

    def prepare(self, messages: DataFrame) -> DataFrame:
        ratings = _parse_ratings(messages).withColumn(
            "event_day", parse_time("time_text").cast("date")
        )
        grouped = ratings.filter("event_day IS NOT NULL").groupBy(
            "event_day", "item_id"
        )
        return grouped.agg(F.expr("count(*) AS ratings"))

    def handle(self, batch: MicroBatch) -> None:
        self.table.compact(beyond=MAX_OPEN_WRITES)
        updates = materialize(batch.rows)
        current_top_k = (
            self.table.read().join(updates, "event_day", "left_semi").drop("place")
        )
        grouped = current_top_k.unionByName(updates).groupBy("event_day", "item_id")
        candidates = grouped.agg(F.expr("max(ratings) AS ratings"))
        order = [F.desc("ratings"), "item_id"]
        self.table.append(
            top_k_per_group(candidates, ["event_day"], order, self.k), batch.token
        )

    def read(self) -> DataFrame:
        return self.table.read()


class HeavyHitters(StreamJob):
    """Tracks the most frequent items using a summary of at most ``counters`` items.

    Each batch's exact counts are merged into a Misra-Gries summary (Agarwal et al., "Mergeable
    Summaries", 2012). The summary undercounts an item by at most ``shortfall``, which never
    exceeds the total divided by ``counters + 1``.
    """

    def __init__(self, spark: SparkSession, root: str, counters: int = 1000):
        schema = "total BIGINT, shortfall BIGINT, counts ARRAY<STRUCT<count: BIGINT, item_id: BIGINT>>"
        self.table = Table(spark, f"{root}/views/heavy_hitters", schema)
        self.counters = counters

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _parse_ratings(messages).select("item_id")

    def handle(self, batch: MicroBatch) -> None:
        summary = self.table.read()
        prior_totals = summary.selectExpr(
            "coalesce(sum(total), 0)", "coalesce(sum(shortfall), 0)"
        )
        total, shortfall = prior_totals.first()
        merged_counts = (
            summary.selectExpr("inline(counts)")
            .unionByName(batch.rows.selectExpr("1L AS count", "item_id"))
            .groupBy("item_id")
            .agg(F.expr("sum(count) AS count"))
        )
        # Subtract the largest evicted count from every retained counter.
        top_counts = merged_counts.orderBy(F.desc("count"), "item_id").limit(
            self.counters + 1
        )
        updated_summary = top_counts.selectExpr(
            "collect_list(struct(count, item_id)) AS counts",
            f"IF(count(*) > {self.counters}, min(count), 0) AS cut",
        ).selectExpr(
            f"{total + batch.rows.count()}L AS total",
            f"{shortfall}L + cut AS shortfall",
            """transform(filter(counts, c -> c.count > cut),
                         c -> struct(c.count - cut AS count, c.item_id)) AS counts""",
        )
        self.table.replace(updated_summary, batch.token)

    def read(self, share: float = 0.005) -> DataFrame:
        """Return estimated counts for all items that may have at least ``share`` of all ratings."""
        if share * (self.counters + 1) <= 1:
            raise ValueError(
                f"{self.counters} counters cannot find every item with share {share}"
            )
        return (
            self.table.read()
            .selectExpr("total", "shortfall", "inline(counts)")
            .filter(f"count + shortfall >= {share} * total")
            .selectExpr(
                "item_id",
                "count + shortfall div 2 AS ratings_estimate",
                "total AS total_ratings",
            )
        )


class RecommendationRefresh(StreamJob):
    """Refreshes recommendations for each user in a batch with the model's top unrated items.

    Spark's keyed state tracks each user's rated items, limited to items in the model. This bounds
    the state per user, but a model with new items requires a new checkpoint.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, model: FactorModel, k: int = 3):
        self.lists = Table(
            spark, f"{root}/views/user_lists", RANKED, last_write_wins("user_id")
        )
        self.model = model
        self.k = k

    def prepare(self, messages: DataFrame) -> DataFrame:
        items = self.model.items.selectExpr("item_id", "item_id AS known_item")
        # Streams run without adaptive query execution, so salt the join to handle skewed items.
        ratings = salted_join(
            _parse_ratings(messages), items, ["item_id"], ["user_id"], "left"
        )
        return ratings.groupBy("user_id").agg(F.collect_set("known_item").alias("seen"))

    def handle(self, batch: MicroBatch) -> None:
        # Materialize first: a self-join would miss the batch's cache and update the state twice.
        seen_by_user = materialize(batch.rows)
        users = self.model.users.join(seen_by_user.select("user_id"), "user_id")
        seen_items = seen_by_user.selectExpr("user_id", "explode(seen) AS item_id")
        self.lists.append(
            best_items(users, self.model.items, self.k, seen_items), batch.token
        )

    def read(self) -> DataFrame:
        return ranked_rows(self.lists.read())
