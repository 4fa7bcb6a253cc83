"""Queries on vibration readings: streaming aggregates, time series analysis and ML models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from celltide.operators import readings
from celltide.operators.modes import fit_modes
from celltide.operators.points import filter_complete_points
from celltide.operators.variation import fit_pca
from celltide.operators.wear import forecast_alarms, forecast_wear
from celltide.plans.delivery import run_sensor_job
from celltide.runtime import materialize, resolve_output_folder, new_scratch_path
from celltide.sources.dataset import Dataset
from celltide.streaming.sensor_views import ChannelRollup, LatestReadings

FORECAST_DATE = date(2025, 8, 25)


def _read_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("sensor_readings")


def _read_per_second_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings.aggregate_per_second(_read_sensor_readings(spark, folder))


def _read_complete_points(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(filter_complete_points(_read_per_second_readings(spark, folder)))


def channel_rollup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-minute statistics for each channel in the stream, with corrections applied."""
    job = ChannelRollup(spark, new_scratch_path(spark, "rollup"))
    return run_sensor_job(job, Dataset(spark, folder)).read()


def latest_reading_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading by event time for each rig and channel in the stream."""
    job = LatestReadings(spark, new_scratch_path(spark, "latest"))
    return run_sensor_job(job, Dataset(spark, folder)).read()


def downsample_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the readings to per-minute and hourly statistics for each rig and channel."""
    return readings.downsample(_read_per_second_readings(spark, folder))


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intervals in which a rig recorded no readings."""
    return readings.find_outages(_read_per_second_readings(spark, folder))


def fill_short_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return interpolated values for gaps of up to ten seconds."""
    return readings.interpolate_gaps(_read_per_second_readings(spark, folder))


def vibration_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings more than six standard deviations from their channel's previous minute."""
    return readings.detect_spikes(_read_per_second_readings(spark, folder))


def vibration_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each rig's spikes into incidents and count the affected channels."""
    return readings.merge_spikes_into_incidents(
        readings.detect_spikes(_read_per_second_readings(spark, folder))
    )


def stuck_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of ten or more seconds in which a channel's value did not change."""
    return readings.find_stuck_runs(_read_per_second_readings(spark, folder))


def channel_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper quantiles for each rig and channel."""
    return readings.compute_quantiles(_read_sensor_readings(spark, folder))


def channel_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairwise channel correlations for each rig."""
    return readings.compute_correlations(_read_per_second_readings(spark, folder))


def operating_modes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model of four operating modes, and label each second with complete data."""
    points = _read_complete_points(spark, folder)
    model = fit_modes(points)
    model.to_frame(spark).coalesce(1).write.parquet(
        resolve_output_folder(spark, "modes", output)
    )
    return model.label(points)


def reading_anomaly_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a PCA model of the channels, and return an anomaly score for each second."""
    points = _read_complete_points(spark, folder)
    model = fit_pca(points)
    model.to_frame(spark).coalesce(1).write.parquet(
        resolve_output_folder(spark, "variation", output)
    )
    return model.score(points)


def _read_readings_with_check_runs(data: Dataset) -> DataFrame:
    """Union the readings with the rigs' daily check runs, since wear takes weeks to appear."""
    return data.table("sensor_readings").union(data.table("wear_readings"))


def channel_wear_forecast(
    spark: SparkSession, folder: str, forecast_date: date = FORECAST_DATE
) -> DataFrame:
    """Flag the channels that show wear as of ``forecast_date`` and forecast their alarm dates."""
    data = Dataset(spark, folder)
    return forecast_alarms(
        _read_readings_with_check_runs(data), data.table("alarm_levels"), forecast_date
    )


def channel_wear_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's latest level and drift, with the trend's start time and z-score."""
    data = Dataset(spark, folder)
    return forecast_wear(
        readings.aggregate_per_second(_read_readings_with_check_runs(data)),
        data.table("alarm_levels"),
    )
