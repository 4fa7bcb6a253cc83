"""Streaming jobs that incrementally maintain aggregate views of sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.functions.clock import (
    MINUTE,
    to_second_index,
    period_start,
    parse_rowkey_time,
)
from celltide.functions.text import to_double
from celltide.operators.envelopes import explode_cells, parse_envelopes
from celltide.operators.ordering import get_latest_records
from celltide.operators.shaping import with_parsed
from celltide.sources.tables import Table, last_write_wins
from celltide.streaming.runner import MicroBatch, StreamJob

_WRITE_ORDER_COLUMNS = ["arrived_at", "msg_offset", "cell_value"]


def _timestamped_rows(messages: DataFrame) -> DataFrame:
    envelopes = parse_envelopes(messages).withColumn("ts", parse_rowkey_time("rowkey"))
    timestamped = envelopes.filter("ts IS NOT NULL")
    return timestamped.select("tablename", "ts", "arrived_at", "msg_offset", "cells")


class LatestReadings(StreamJob):
    """Maintains the latest reading for each rig and channel.

    Readings are ordered by the event time in the row key, both within a batch and when merging
    the table, so a late upload never overwrites a newer reading.
    """

    caches_batch = False

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "tablename STRING, cell_name STRING, ts TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ,"
            " msg_offset BIGINT, cell_value STRING"
        )
        self.table = Table(spark, f"{root}/views/latest_readings", schema, self._latest)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _timestamped_rows(messages)

    def handle(self, batch: MicroBatch) -> None:
        # Among rows with the same cell names only the latest matters, so drop the others before
        # exploding. Each task shuffles only its own latest rows.
        rank = """rank() OVER (PARTITION BY tablename, map_keys(cells)
                               ORDER BY ts DESC, arrived_at DESC, msg_offset DESC) AS recency"""
        latest_rows = (
            batch.rows.selectExpr("*", rank).filter("recency = 1").drop("recency")
        )
        self.table.append(self._latest(explode_cells(latest_rows)), batch.token)

    def read(self) -> DataFrame:
        return self.table.read().drop("msg_offset")

    @staticmethod
    def _latest(cells: DataFrame) -> DataFrame:
        return get_latest_records(
            cells, ["tablename", "cell_name"], ["ts", *_WRITE_ORDER_COLUMNS]
        )


class ChannelRollup(StreamJob):
    """Maintains per-minute statistics for each channel, with corrections replacing earlier values.

    A minimum does not support retraction, so Spark's keyed state holds a channel's last write for
    each second of the minute. A batch updates state only for the minutes it contains.
    """

    output_mode = "update"

    _MINUTE = ["tablename", "cell_name", "minute_start"]

    def __init__(self, spark: SparkSession, root: str):
        self.minutes = Table(
            spark,
            f"{root}/views/rollup_minutes",
            "tablename STRING, cell_name STRING, minute_start TIMESTAMP_NTZ, readings BIGINT,"
            " mean_value DOUBLE, min_value DOUBLE, max_value DOUBLE",
            last_write_wins(*self._MINUTE),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        writes = explode_cells(_timestamped_rows(messages)).select(
            "tablename",
            "cell_name",
            period_start("ts", MINUTE).alias("minute_start"),
            (to_second_index("ts") % MINUTE).alias("second"),
            F.struct(*_WRITE_ORDER_COLUMNS).alias("write"),
        )
        last_writes = (f"max(write) FILTER (WHERE second = {n})" for n in range(MINUTE))
        values = F.expr(f"array({', '.join(last_writes)}).cell_value AS cell_values")
        return writes.groupBy(*self._MINUTE).agg(values)

    def handle(self, batch: MicroBatch) -> None:
        numeric_values = F.array_compact(
            F.transform("cell_values", lambda value: to_double(value))
        )
        statistics = with_parsed(batch.rows, numbers=numeric_values).selectExpr(
            *self._MINUTE,
            "size(numbers) AS readings",
            "try_divide(aggregate(numbers, 0D, (sum, x) -> sum + x), size(numbers)) AS mean_value",
            "array_min(numbers) AS min_value",
            "array_max(numbers) AS max_value",
        )
        self.minutes.append(statistics, batch.token)

    def read(self) -> DataFrame:
        # If corrections remove all of a minute's numeric values, it is stored with zero readings.
        return self.minutes.read().filter("readings > 0")
