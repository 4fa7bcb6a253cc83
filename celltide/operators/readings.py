"""Vibration time series: statistics, gaps, spikes, stuck channels and correlations.

Most operators take the output of :func:`aggregate_per_second`. Windows never span a rig's entire
series: it is partitioned by hour, and each partition also includes the preceding seconds that its
first rows need for lookback.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import (
    HOUR,
    MINUTE,
    to_second_index,
    period_index,
    from_second_index,
)
from celltide.operators.ordering import find_consecutive_runs, find_gaps
from celltide.runtime import materialize, get_task_count
from celltide.schemas import CHANNELS

_HOUR_WINDOW = "PARTITION BY tablename, hour ORDER BY second"

_SPIKE_SCHEMA = (
    "tablename STRING, channel INT, second BIGINT, reading DOUBLE, baseline_count INT,"
    " baseline_mean DOUBLE, z_score DOUBLE"
)
_MOMENTS_SCHEMA = (
    "tablename STRING, channel_a INT, channel_b INT, n BIGINT, anchor_a DOUBLE, anchor_b DOUBLE,"
    " mean_a DOUBLE, mean_b DOUBLE, aa DOUBLE, bb DOUBLE, ab DOUBLE"
)


def _finite_or_null(column: str) -> str:
    # Spark orders NaN above infinity. Adding zero normalises -0.0 to 0.0.
    return f"IF(abs({column}) < double('inf'), {column} + 0D, NULL)"


def _unpivot_channels_expr(**templates: str) -> str:
    """Build a ``stack`` expression with one row per channel. ``{}`` expands to the channel column."""
    row_exprs = (
        ", ".join(
            [
                str(channel_no),
                *(template.format(column) for template in templates.values()),
            ]
        )
        for channel_no, column in enumerate(CHANNELS, 1)
    )
    return f"stack({len(CHANNELS)}, {', '.join(row_exprs)}) AS (channel, {', '.join(templates)})"


def aggregate_per_second(readings: DataFrame) -> DataFrame:
    """Return one row per table and recorded ``second``, with each channel's maximum finite value."""
    return (
        readings.filter("ts IS NOT NULL")
        .groupBy("tablename", to_second_index("ts").alias("second"))
        .agg(
            *(
                F.expr(f"max({_finite_or_null(column)}) AS {column}")
                for column in CHANNELS
            )
        )
        .filter(f"coalesce({', '.join(CHANNELS)}) IS NOT NULL")
    )


def select_finite_readings(readings: DataFrame) -> DataFrame:
    """Return the same columns as :func:`aggregate_per_second`, but keep one row per reading."""
    finite_cols = (
        F.expr(f"{_finite_or_null(column)} AS {column}") for column in CHANNELS
    )
    timestamped_df = readings.filter("ts IS NOT NULL")
    return timestamped_df.select(
        "tablename", to_second_index("ts").alias("second"), *finite_cols
    )


def unpivot_channels(per_second_df: DataFrame) -> DataFrame:
    """Unpivot to one row per ``channel`` (1-based) with a ``reading``, keeping other columns."""
    other_cols = [name for name in per_second_df.columns if name not in CHANNELS]
    return per_second_df.selectExpr(
        *other_cols, _unpivot_channels_expr(reading="{}")
    ).filter("reading IS NOT NULL")


def _bucket_by_hour(per_second_df: DataFrame, lookback_seconds: int) -> DataFrame:
    """Partition rows by ``hour``, duplicating those that fall in the next hour's lookback."""
    hour_expr = f"explode(sequence(second div {HOUR}, (second + {lookback_seconds}) div {HOUR})) AS hour"
    bucketed_df = per_second_df.selectExpr("*", hour_expr).selectExpr(
        "*", f"hour = second div {HOUR} AS is_own"
    )
    return bucketed_df.repartition(
        get_task_count(per_second_df.sparkSession), "tablename", "hour"
    )


def downsample(per_second_df: DataFrame) -> DataFrame:
    """Compute each channel's count, mean, RMS, minimum and maximum per minute and per hour."""
    per_minute_df = (
        unpivot_channels(per_second_df)
        .groupBy(
            "tablename", "channel", F.expr(f"second - second % {MINUTE} AS minute")
        )
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("sum(reading) AS total"),
            F.expr("sum(reading * reading) AS squares"),
            F.expr("min(reading) AS low"),
            F.expr("max(reading) AS high"),
        )
    )
    grains_expr = f"stack(2, 'minute', minute, 'hour', minute - minute % {HOUR}) AS (grain, start)"
    return (
        per_minute_df.selectExpr("*", grains_expr)
        .groupBy(
            "tablename",
            "channel",
            "grain",
            from_second_index("start").alias("period_start"),
        )
        .agg(
            F.expr("sum(readings) AS readings"),
            F.expr("sum(total) / sum(readings) AS mean_value"),
            F.expr("sqrt(sum(squares) / sum(readings)) AS rms"),
            F.expr("min(low) AS min_value"),
            F.expr("max(high) AS max_value"),
        )
    )


def find_outages(per_second_df: DataFrame) -> DataFrame:
    """Find the intervals with no data between two recorded seconds of a table."""
    return find_gaps(per_second_df, ["tablename"], "second").select(
        "tablename",
        from_second_index("last").alias("last_seen"),
        from_second_index("next").alias("next_seen"),
        F.expr("next - last - 1 AS missing_seconds"),
    )


def interpolate_gaps(per_second_df: DataFrame, max_gap_seconds: int = 10) -> DataFrame:
    """Linearly interpolate each missing second in channel gaps of up to ``max_gap_seconds``."""
    preceding_window = (
        f"OVER ({_HOUR_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    with_previous_df = _bucket_by_hour(per_second_df, max_gap_seconds + 1).selectExpr(
        "*",
        *(f"last({c}, true) {preceding_window} AS {c}_before" for c in CHANNELS),
        *(
            f"max(IF({c} IS NULL, NULL, second)) {preceding_window} AS {c}_seen"
            for c in CHANNELS
        ),
    )
    gaps_df = (
        with_previous_df.filter("is_own")
        .selectExpr(
            "tablename",
            "second",
            _unpivot_channels_expr(
                after="{}", before="{}_before", gap_seconds="second - {}_seen - 1"
            ),
        )
        .filter(f"after IS NOT NULL AND gap_seconds BETWEEN 1 AND {max_gap_seconds}")
    )
    interpolation_expr = "before + (after - before) * step / (gap_seconds + 1)"
    return gaps_df.selectExpr("*", "explode(sequence(1, gap_seconds)) AS step").select(
        "tablename",
        "channel",
        from_second_index(F.expr("second - gap_seconds - 1 + step")).alias("ts"),
        F.expr(
            f"least(greatest({interpolation_expr}, least(before, after)), greatest(before, after))"
        ).alias("filled_value"),
        F.expr("int(gap_seconds) AS gap_seconds"),
    )


def detect_spikes(
    per_second_df: DataFrame,
    threshold: float = 6.0,
    baseline_seconds: int = MINUTE,
    min_count: int = 10,
) -> DataFrame:
    """Find readings more than ``threshold`` standard deviations from their trailing baseline mean.

    A baseline needs at least ``min_count`` readings and non-zero variance. Spark recomputes a
    sliding window frame for every row, so each hour's baselines are vectorised in NumPy instead.
    """

    def detect_in_group(hour: pa.Table) -> pa.Table:
        return _detect_spikes_in_hour(hour, threshold, baseline_seconds, min_count)

    hourly_groups = _bucket_by_hour(per_second_df, baseline_seconds).groupBy(
        "tablename", "hour"
    )
    spikes_df = hourly_groups.applyInArrow(detect_in_group, _SPIKE_SCHEMA).withColumn(
        "ts", from_second_index("second")
    )
    return spikes_df.select(
        "tablename",
        "channel",
        "ts",
        "reading",
        "baseline_count",
        "baseline_mean",
        "z_score",
    )


def _detect_spikes_in_hour(
    hour: pa.Table, threshold: float, baseline_seconds: int, min_count: int
) -> pa.Table:
    seconds = hour["second"].to_numpy()
    positions = seconds - seconds.min()
    series = np.full((len(CHANNELS), baseline_seconds + positions.max() + 1), np.nan)
    series[:, baseline_seconds + positions] = _to_channel_matrix(hour)
    in_hour_indices = np.flatnonzero(hour["is_own"].to_numpy())
    readings = series[:, baseline_seconds + positions[in_hour_indices]]
    baselines = sliding_window_view(series, baseline_seconds, axis=1)[
        :, positions[in_hour_indices]
    ]

    is_present = ~np.isnan(baselines)
    count = is_present.sum(axis=2)
    # Subtract the minimum so that a constant baseline has exactly zero variance.
    baseline_min = np.fmin.reduce(baselines, axis=2)
    offsets = np.where(is_present, baselines - baseline_min[:, :, None], 0)
    with np.errstate(all="ignore"):
        mean_offset = offsets.sum(axis=2) / count
        deviations = (offsets - mean_offset[:, :, None]) * is_present
        stddev = np.sqrt(np.einsum("cts,cts->ct", deviations, deviations) / (count - 1))
        z_score = (readings - baseline_min - mean_offset) / stddev
    is_spike = (count >= min_count) & (stddev > 0) & (np.abs(z_score) > threshold)
    channel_indices, row_indices = np.nonzero(is_spike)
    return pa.table(
        {
            "tablename": pa.repeat(hour["tablename"][0], len(row_indices)),
            "channel": (channel_indices + 1).astype(np.int32),
            "second": seconds[in_hour_indices[row_indices]],
            "reading": readings[is_spike],
            "baseline_count": count[is_spike].astype(np.int32),
            "baseline_mean": (baseline_min + mean_offset)[is_spike],
            "z_score": z_score[is_spike],
        }
    )


def _to_channel_matrix(hour: pa.Table) -> np.ndarray:
    """Return a matrix with one row per channel and NaN for missing readings."""
    return np.stack([hour[column].to_numpy() for column in CHANNELS])


def merge_spikes_into_incidents(spikes_df: DataFrame) -> DataFrame:
    """Merge a rig's spikes in consecutive minutes, across all channels, into a single incident."""
    per_minute_df = materialize(
        spikes_df.groupBy("tablename", period_index("ts", MINUTE).alias("minute")).agg(
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("count(*) AS spikes"),
            F.expr("bit_or(shiftleft(1, channel)) AS channel_bits"),
            F.expr("max(abs(z_score)) AS peak_z_score"),
        )
    )
    runs_df = find_consecutive_runs(per_minute_df, ["tablename"], "minute")
    run_minutes_df = runs_df.selectExpr(
        "tablename", "first", "explode(sequence(first, last)) AS minute"
    )
    return (
        per_minute_df.join(run_minutes_df, ["tablename", "minute"])
        .groupBy("tablename", "first")
        .agg(
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
            F.expr("sum(spikes) AS spikes"),
            F.expr("bit_count(bit_or(channel_bits)) AS channels"),
            F.expr("max(peak_z_score) AS peak_z_score"),
        )
        .drop("first")
    )


def find_stuck_runs(per_second_df: DataFrame, min_seconds: int = 10) -> DataFrame:
    """Find runs of at least ``min_seconds`` (2 or more) in which a channel's value is constant.

    Only rows that repeat the previous second's value are grouped into runs.
    """
    is_consecutive = f"lag(second) OVER ({_HOUR_WINDOW}) = second - 1 AS follows"
    repeat_exprs = (
        f"IF({c} = lag({c}) OVER ({_HOUR_WINDOW}), {c}, NULL) AS {c}" for c in CHANNELS
    )
    compared_df = _bucket_by_hour(per_second_df, 1).selectExpr(
        "tablename", "second", "is_own", is_consecutive, *repeat_exprs
    )
    repeated_df = unpivot_channels(
        compared_df.filter("is_own AND follows").drop("is_own", "follows")
    )
    return (
        find_consecutive_runs(
            repeated_df, ["tablename", "channel", "reading"], "second"
        )
        .filter(f"last - first + 2 >= {min_seconds}")
        .select(
            "tablename",
            "channel",
            from_second_index(F.expr("first - 1")).alias("first_ts"),
            from_second_index("last").alias("last_ts"),
            F.expr("last - first + 2 AS run_seconds"),
            "reading",
        )
    )


def compute_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the count, maximum and approximate quantiles of each channel's finite values.

    The quantiles come from mergeable sketches with a rank error of at most ``1 / accuracy``.
    """
    summary_template = (
        "struct(count({0}) AS n, max({0}) AS high,"
        f" percentile_approx({{0}}, array(0.5, 0.95, 0.99), {accuracy}) AS q) AS {{0}}"
    )
    return (
        readings.selectExpr(
            "tablename", *(f"{_finite_or_null(c)} AS {c}" for c in CHANNELS)
        )
        .groupBy("tablename")
        .agg(*(F.expr(summary_template.format(column)) for column in CHANNELS))
        .selectExpr("tablename", _unpivot_channels_expr(summary="{}"))
        .filter("summary.n > 0")
        .selectExpr(
            "tablename",
            "channel",
            "summary.n AS value_count",
            "summary.high AS max_value",
            *(
                f"summary.q[{i}] AS {name}"
                for i, name in enumerate(["p50", "p95", "p99"])
            ),
        )
    )


def compute_correlations(per_second_df: DataFrame) -> DataFrame:
    """Compute each table's pairwise Pearson correlations over seconds with both channels present.

    Each hour of a table is reduced to centred moments, which are then merged (Chan, Golub and
    LeVeque, 1979). The correlation is null if either channel has zero variance.
    """
    hourly_groups = per_second_df.groupBy("tablename", F.expr(f"second div {HOUR}"))
    pair_keys = ["tablename", "channel_a", "channel_b"]
    pair_window = f"OVER (PARTITION BY {', '.join(pair_keys)})"

    def build_rebased_mean_expr(suffix: str) -> str:
        # Each hourly mean is an offset from one of that hour's values (its anchor). Rebasing all
        # means onto a common anchor avoids losing precision in their small differences.
        common_anchor = f"min(IF(n > 0, anchor_{suffix}, NULL)) {pair_window}"
        return f"anchor_{suffix} - {common_anchor} + mean_{suffix} AS mean_{suffix}"

    moments_df = (
        hourly_groups.applyInArrow(_compute_hourly_moments, _MOMENTS_SCHEMA)
        .selectExpr(
            *pair_keys,
            "n",
            "aa",
            "bb",
            "ab",
            build_rebased_mean_expr("a"),
            build_rebased_mean_expr("b"),
        )
        .selectExpr(
            "*",
            f"mean_a - try_divide(sum(n * mean_a) {pair_window}, sum(n) {pair_window}) AS shift_a",
            f"mean_b - try_divide(sum(n * mean_b) {pair_window}, sum(n) {pair_window}) AS shift_b",
        )
        .groupBy(*pair_keys)
        .agg(
            F.expr("sum(n) AS seconds_paired"),
            F.expr("sum(aa + n * shift_a * shift_a) AS aa"),
            F.expr("sum(bb + n * shift_b * shift_b) AS bb"),
            F.expr("sum(ab + n * shift_a * shift_b) AS ab"),
        )
    )
    clamped_correlation = "least(1D, greatest(-1D, ab / (sqrt(aa) * sqrt(bb))))"
    return moments_df.selectExpr(
        *pair_keys,
        "seconds_paired",
        f"IF(aa > 0 AND bb > 0, {clamped_correlation}, NULL) AS correlation",
    )


def _compute_hourly_moments(hour: pa.Table) -> pa.Table:
    values = _to_channel_matrix(hour)
    indices_a, indices_b = np.triu_indices(len(CHANNELS), 1)
    is_paired = ~np.isnan(values[indices_a]) & ~np.isnan(values[indices_b])
    n = is_paired.sum(axis=1)

    def centre_channels(channel_indices: np.ndarray) -> tuple[np.ndarray, ...]:
        # Subtract one of the channel's own values so a constant channel has exactly zero variance.
        anchor = np.nan_to_num(values[channel_indices, is_paired.argmax(axis=1)])
        offsets = np.where(is_paired, values[channel_indices] - anchor[:, None], 0)
        mean_offset = offsets.sum(axis=1) / np.maximum(n, 1)
        return (
            anchor,
            mean_offset,
            np.where(is_paired, offsets - mean_offset[:, None], 0),
        )

    (anchor_a, mean_a, centred_a), (anchor_b, mean_b, centred_b) = centre_channels(
        indices_a
    ), centre_channels(indices_b)
    return pa.table(
        {
            "tablename": pa.repeat(hour["tablename"][0], len(n)),
            "channel_a": (indices_a + 1).astype(np.int32),
            "channel_b": (indices_b + 1).astype(np.int32),
            "n": n,
            "anchor_a": anchor_a,
            "anchor_b": anchor_b,
            "mean_a": mean_a,
            "mean_b": mean_b,
            "aa": (centred_a * centred_a).sum(axis=1),
            "bb": (centred_b * centred_b).sum(axis=1),
            "ab": (centred_a * centred_b).sum(axis=1),
        }
    )
