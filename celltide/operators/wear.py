"""Detect wear (a gradual rise in a channel's vibration) and forecast when it will raise an alarm.

Spark aggregates the finite readings to a daily median per rig and channel, which reflects the
rig's dominant operating mode on that day. This leaves 16 values per rig and day. One task per rig
then selects the days in its usual mode and fits a piecewise linear model to each channel.
"""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import (
    DAY,
    to_second_index,
    from_second_index,
    time_literal,
)
from celltide.operators.readings import select_finite_readings, unpivot_channels

MIN_Z_SCORE = 4.0
# A channel with no configured alarm level uses this multiple of its baseline (initial median).
BASELINE_FACTOR = 1.5
BASELINE_DAYS = 5
# With fewer days a trend cannot be distinguished from noise, so none is reported.
MIN_DAYS = 6
# Maintenance planning requires at least four weeks of observations per channel.
MIN_FORECAST_DAYS = 28

_SERIES_KEY = ["tablename", "channel"]
_MIN_RISING_DAYS = 4
_TYPICAL_DAY_CANDIDATES = 16
# A day is in another mode if its distance from the typical day exceeds this multiple of the median.
_MAX_MODE_DISTANCE = 4
_TREND_SCHEMA = (
    "tablename STRING, channel INT, days_observed BIGINT, days_in_usual_mode BIGINT,"
    " last_second BIGINT, baseline DOUBLE, level DOUBLE, drift_per_day DOUBLE, z_score DOUBLE,"
    " since_second BIGINT"
)
_MAX_SECOND = 3_652_059 * DAY - 1


class _TrendSegment(NamedTuple):
    """The last linear segment of a series: its start day, latest level, slope and z-score."""

    since: float
    level: float
    slope: float | None
    z_score: float | None


def forecast_wear(
    readings: DataFrame, alarm_levels: DataFrame, min_z_score: float = MIN_Z_SCORE
) -> DataFrame:
    """Detect wear and forecast the alarm time for each rig and channel that has readings.

    ``level`` is the latest level in the rig's usual mode, for which alarm levels are defined.
    Only the trend since the last changepoint (``trend_since``) is used, so a remounted sensor or a
    replaced part is not mistaken for wear, and stable history does not dilute a recent rise. A
    channel is wearing if the slope is at least ``min_z_score`` standard errors and the total rise
    is at least ``min_z_score`` times the daily noise. ``is_wearing`` is null with too few days.
    The lowest finite value in ``alarm_levels`` applies, falling back to a multiple of the
    channel's baseline. ``alarm_at`` is null if it would exceed the maximum supported timestamp.
    """
    forecasts = _compute_trends(readings, alarm_levels).selectExpr(
        "*",
        f"coalesce(given, {BASELINE_FACTOR}D * baseline) AS alarm_level",
        f"z_score >= {min_z_score}D AS is_wearing",
        "IF(is_wearing, greatest(alarm_level - level, 0) / drift_per_day, NULL) AS days_to_alarm",
        f"last_second + days_to_alarm * {DAY} AS alarm_second",
    )
    alarm_second = F.expr(
        f"IF(alarm_second < {_MAX_SECOND}, bigint(alarm_second), NULL)"
    )
    return forecasts.select(
        *_SERIES_KEY,
        "days_observed",
        "days_in_usual_mode",
        from_second_index("last_second").alias("last_seen"),
        "level",
        "alarm_level",
        F.col("given").isNotNull().alias("alarm_level_is_set"),
        from_second_index("since_second").alias("trend_since"),
        "drift_per_day",
        "z_score",
        "is_wearing",
        "days_to_alarm",
        from_second_index(alarm_second).alias("alarm_at"),
    )


def forecast_alarms(
    readings: DataFrame,
    alarm_levels: DataFrame,
    forecast_date: date,
    min_days: int = MIN_FORECAST_DAYS,
) -> DataFrame:
    """Forecast alarms as of ``forecast_date``, using only the readings before that date.

    Returns one row per rig and channel with a finite reading: ``days_seen``, the lowest finite
    ``alarm_level``, a ``wearing`` flag (same test as :func:`forecast_wear`) and the ``alarm_date``
    on which the trend reaches that level. ``wearing`` is null with fewer than ``min_days`` days.
    Only wearing channels with an alarm level get a date, which is never before ``forecast_date``.
    """
    cutoff = time_literal(datetime.combine(forecast_date, datetime.min.time()))
    trends = _compute_trends(
        select_finite_readings(readings.where(F.col("ts") < cutoff)), alarm_levels
    )
    is_rising = F.expr(f"coalesce(nanvl(z_score, 0), 0) >= {MIN_Z_SCORE}")
    is_wearing = F.when(F.col("days_observed") >= min_days, is_rising)
    alarm_second = F.expr(
        f"last_second + {DAY} * try_divide(given - level, drift_per_day)"
    )
    clamped_second = F.least(
        F.greatest(alarm_second, to_second_index(cutoff)), F.lit(_MAX_SECOND)
    )
    alarm_date = from_second_index(clamped_second.cast("long")).cast("date")
    return trends.select(
        *_SERIES_KEY,
        F.col("days_observed").cast("int").alias("days_seen"),
        F.col("given").alias("alarm_level"),
        is_wearing.alias("wearing"),
        F.when(is_wearing & F.col("given").isNotNull(), alarm_date).alias("alarm_date"),
    )


def _compute_trends(readings: DataFrame, alarm_levels: DataFrame) -> DataFrame:
    """Fit each channel's latest trend and join its configured alarm level as ``given``."""
    by_day = unpivot_channels(readings).groupBy(
        *_SERIES_KEY, F.expr(f"second div {DAY} AS day_no")
    )
    daily_medians = by_day.agg(
        F.expr(f"avg(second) / {DAY} AS day"),
        F.expr("max(second) AS last_second"),
        F.expr("median(reading) AS value"),
    )
    trends = daily_medians.groupBy("tablename").applyInPandas(
        _fit_rig_trends, _TREND_SCHEMA
    )
    finite_levels = alarm_levels.where("abs(alarm_level) < double('inf')")
    min_levels = finite_levels.groupBy(*_SERIES_KEY).agg(
        F.min("alarm_level").alias("given")
    )
    return trends.join(min_levels, _SERIES_KEY, "left")


def _fit_rig_trends(rig: pd.DataFrame) -> pd.DataFrame:
    usual_days = _find_usual_mode_days(
        rig.pivot(index="day_no", columns="channel", values="value")
    )
    rows = []
    for (tablename, channel), medians in rig.sort_values("day_no").groupby(_SERIES_KEY):
        usual_medians = medians[medians.day_no.isin(usual_days)]
        series = usual_medians if len(usual_medians) else medians.tail(MIN_DAYS - 1)
        last_second = medians.last_second.max()
        trend = _fit_last_segment(
            series.day.to_numpy(), series.value.to_numpy(), last_second / DAY
        )
        baseline = series.value.head(BASELINE_DAYS).median()
        summary = (
            tablename,
            channel,
            len(medians),
            len(usual_medians),
            last_second,
            baseline,
        )
        rows.append(
            (*summary, trend.level, trend.slope, trend.z_score, int(trend.since * DAY))
        )
    return pd.DataFrame(rows)


def _find_usual_mode_days(levels: pd.DataFrame) -> pd.Index:
    """Return the days that are close to the rig's most typical day, ignoring missing channels.

    A mode change shifts every channel while wear affects only some, so the distance between two
    days is the lower quartile of their absolute per-channel differences.
    """
    candidates = levels.iloc[:: max(1, len(levels) // _TYPICAL_DAY_CANDIDATES)]
    distances = [
        (levels - day).abs().quantile(0.25, axis=1) for _, day in candidates.iterrows()
    ]
    best_distances = min(
        distances, key=lambda distance: distance.fillna(np.inf).median()
    )
    return best_distances.index[
        ~(best_distances > _MAX_MODE_DISTANCE * best_distances.median())
    ]


def _fit_last_segment(
    days: np.ndarray, values: np.ndarray, last_seen: float
) -> _TrendSegment:
    """Fit constant and linear segments by penalised least squares and return the last one."""
    if len(days) < MIN_DAYS:
        return _TrendSegment(days[0], float(np.median(values[-3:])), None, None)
    # Estimate noise from second differences, which remove the trend. The median is robust to jumps.
    noise = max(np.median(np.abs(np.diff(values, 2))) / (0.6745 * 6**0.5), 1e-9)
    rolling_median = (
        pd.Series(values).rolling(5, center=True, min_periods=3).median().to_numpy()
    )
    despiked = np.where(
        np.abs(values - rolling_median) > 6 * noise, rolling_median, values
    )
    x = days - last_seen
    y = (despiked - np.median(despiked)) / noise
    start, has_slope = _find_last_changepoint(x, y)
    x, y = x[start:], y[start:]
    if not has_slope:
        return _TrendSegment(days[start], float(despiked[start:].mean()), 0.0, 0.0)
    slope, level = np.polyfit(x, y, 1)
    mse = max(np.sum((y - level - slope * x) ** 2) / (len(x) - 2), 1)
    # In a long series even a small step gives a significant slope, so test the total rise as well.
    z_score = (
        slope * min(np.sqrt(np.sum((x - x.mean()) ** 2)), x[-1] - x[0]) / np.sqrt(mse)
    )
    return _TrendSegment(
        days[start], level * noise + np.median(despiked), slope * noise, z_score
    )


def _find_last_changepoint(x: np.ndarray, y: np.ndarray) -> tuple[int, bool]:
    """Return the start index of the optimal segmentation's last segment and whether it slopes."""
    param_penalty = 2 * np.log(len(x))
    prefix_sums = np.zeros((6, len(x) + 1))
    np.cumsum(
        [np.ones_like(x), x, y, x * x, x * y, y * y], axis=1, out=prefix_sums[:, 1:]
    )
    costs = np.zeros(len(x) + 1)
    for end in range(1, len(x) + 1):
        n, sx, sy, sxx, sxy, syy = prefix_sums[:, [end]] - prefix_sums[:, :end]
        constant_cost = syy - sy * sy / n
        gain = (sxy - sx * sy / n) ** 2 / np.maximum(sxx - sx * sx / n, 1e-9)
        linear_cost = np.where(
            n >= _MIN_RISING_DAYS, constant_cost - gain + param_penalty, np.inf
        )
        candidate_costs = (
            costs[:end] + np.minimum(constant_cost, linear_cost) + 2 * param_penalty
        )
        start = int(candidate_costs.argmin())
        costs[end] = candidate_costs[start]
    return start, bool(linear_cost[start] < constant_cost[start])
