"""Test mode clustering, PCA and wear detection against NumPy and known synthetic patterns."""

from datetime import timedelta

import numpy as np
import pytest

from celltide.operators import readings
from celltide.operators.modes import ModeModel, fit_modes
from celltide.operators.points import filter_complete_points
from celltide.operators.variation import PcaModel, fit_pca
from celltide.plans import readings as plans
from celltide.plans import sql
from celltide.schemas import CHANNELS
from celltide.sources.dataset import Dataset
from tests.comparison import run_reference_sql
from tests.samples import timestamp_at, make_df, sorted_tuples, write_dataset


def get_complete_points(readings_df):
    return filter_complete_points(readings.aggregate_per_second(readings_df))


def make_synthetic_readings(spark, matrix, seconds=None, table="rig"):
    seconds = range(len(matrix)) if seconds is None else seconds
    rows = [
        (table, timestamp_at(second), *map(float, values))
        for second, values in zip(seconds, matrix)
    ]
    return make_df(spark, rows, "sensor_readings")


def load_point_matrix(spark, dataset_dir):
    points = sorted_tuples(
        get_complete_points(Dataset(spark, dataset_dir).table("sensor_readings"))
    )
    return np.array([row[2:] for row in points])


def squared_distances(matrix, centroids):
    return ((matrix[:, None] - centroids) ** 2).sum(axis=2)


def best_cost(matrix, restarts=40):
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = matrix[rng.choice(len(matrix), 4, replace=False)]
        for _ in range(15):
            labels = squared_distances(matrix, centroids).argmin(axis=1)
            centroids = np.array(
                [matrix[labels == mode].mean(axis=0) for mode in set(labels)]
            )
        costs.append(squared_distances(matrix, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("source", ["dataset", "awkward_dataset"])
def test_mode_clustering_is_near_optimal(spark, request, source):
    dataset_dir = request.getfixturevalue(source)
    matrix = load_point_matrix(spark, dataset_dir)
    _, _, modes, distances = map(
        np.array, zip(*sorted_tuples(plans.operating_modes(spark, dataset_dir)))
    )
    assert set(modes) == {0, 1, 2, 3}
    sq_distances = squared_distances(
        matrix, np.array([matrix[modes == m].mean(axis=0) for m in range(4)])
    )
    np.testing.assert_allclose(
        distances**2, sq_distances[np.arange(len(matrix)), modes], rtol=1e-6
    )
    assert (sq_distances.argmin(axis=1) == modes).mean() >= 0.995
    assert (distances**2).sum() <= 1.1 * best_cost(matrix)


@pytest.mark.parametrize("levels", [[0.1], [0.1, 0.7], [0, 1e-9, 1, 1e9]])
def test_mode_count_is_limited_by_distinct_points(spark, levels):
    points = get_complete_points(
        make_synthetic_readings(
            spark, [[level] * 16 for level in levels + levels[:1] * 300]
        )
    )
    model = ModeModel.from_frame(fit_modes(points).to_frame(spark))
    labels = sorted_tuples(model.label(points), "mode_no", "distance")
    assert {mode for mode, _ in labels} == set(range(len(levels)))
    assert max(distance for _, distance in labels) < 1e-12


@pytest.mark.parametrize("source", ["dataset", "awkward_dataset"])
def test_anomaly_scores_match_svd_reconstruction_error(spark, request, source):
    dataset_dir = request.getfixturevalue(source)
    matrix = load_point_matrix(spark, dataset_dir)
    centred = matrix - matrix[0] - (matrix - matrix[0]).mean(axis=0)
    minor_components = np.linalg.svd(centred, full_matrices=False).Vh[4:]
    actual = [
        row[2]
        for row in sorted_tuples(plans.reading_anomaly_scores(spark, dataset_dir))
    ]
    np.testing.assert_allclose(
        actual, ((centred @ minor_components.T) ** 2).sum(axis=1), atol=1e-9, rtol=0
    )


def test_restored_pca_model_scores_new_readings(spark):
    rng = np.random.default_rng(1)
    baseline = np.zeros((50, 16))
    baseline[:, :4] = rng.normal(size=(50, 4))
    model = fit_pca(get_complete_points(make_synthetic_readings(spark, baseline)))
    new_points = get_complete_points(
        make_synthetic_readings(spark, [[9] * 4 + [0] * 12, [0] * 15 + [3]])
    )
    scores = PcaModel.from_frame(model.to_frame(spark)).score(new_points)
    assert [row[2] for row in sorted_tuples(scores)] == pytest.approx([0, 9], abs=1e-12)
    single_point = get_complete_points(make_synthetic_readings(spark, baseline[:1]))
    assert sorted_tuples(fit_pca(single_point).score(single_point), "residual") == [
        (0,)
    ]


def test_wear_detection_ignores_mode_changes_repairs_spikes_and_dead_channels(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    seconds = [day * 86_400 + second for day in range(60) for second in range(12)]
    days = np.array(seconds) / 86_400

    def simulate_rig(name, modes, channel_offsets, count=len(seconds)):
        matrix = 0.3 + 0.3 * modes[:, None] + rng.normal(0, 0.005, (len(seconds), 16))
        matrix += np.repeat(rng.normal(0, 0.002, (60, 16)), 12, axis=0)
        matrix[-3, 7] += 0.5
        for channel, offset in channel_offsets.items():
            matrix[:, channel - 1] += offset
        return [
            (name, timestamp_at(second), *row)
            for second, row in zip(seconds[:count], matrix.tolist())
        ]

    channel_offsets = {
        3: 0.002 * days,
        4: 0.005 * np.maximum(days - 45, 0),
        5: -0.002 * days,
        6: 0.003 * days * (days < 40),
        7: 0.1 * (days >= 30),
        16: np.nan,
    }
    rows = simulate_rig("worn", np.arange(len(seconds)) % 3 == 0, channel_offsets)
    # One rig switches permanently to the higher-amplitude mode; another has only 3 days of data.
    rows += simulate_rig("busier", days >= 25, {}) + simulate_rig(
        "new", days < 0, {}, count=36
    )
    alarm_levels = [
        ("worn", 3, 0.518),
        ("worn", 3, 0.9),
        ("worn", 4, np.nan),
        ("gone", 1, 1.0),
    ]
    tables = {
        "sensor_readings": rows[:100],
        "wear_readings": rows[100:],
        "alarm_levels": alarm_levels,
    }
    dataset_dir = write_dataset(tmp_path, tables)
    actual = {
        row[:2]: row for row in plans.channel_wear_trends(spark, dataset_dir).collect()
    }
    assert len(actual) == 3 * len(CHANNELS) - 1
    assert {key for key, row in actual.items() if row.is_wearing} == {
        ("worn", 3),
        ("worn", 4),
    }
    assert {key[0] for key, row in actual.items() if row.is_wearing is None} == {"new"}
    steady = actual["worn", 3]
    sudden = actual["worn", 4]
    assert (steady.drift_per_day, steady.days_to_alarm) == pytest.approx(
        (0.002, 50), rel=0.1
    )
    assert (steady.alarm_at - steady.last_seen).days == int(steady.days_to_alarm)
    assert not sudden.alarm_level_is_set and sudden.alarm_level == pytest.approx(
        0.45, abs=0.01
    )
    assert (sudden.drift_per_day, sudden.days_to_alarm) == pytest.approx(
        (0.005, 16), rel=0.2
    )

    # As of day 38, channel 4 has not started drifting and channel 6's part has not been replaced.
    as_of_date = timestamp_at(38 * 86_400).date()
    actual = {
        row[:2]: row
        for row in plans.channel_wear_forecast(spark, dataset_dir, as_of_date).collect()
    }
    assert {key for key, row in actual.items() if row.wearing} == {
        ("worn", 3),
        ("worn", 6),
    }
    assert {key for key, row in actual.items() if row.alarm_date} == {("worn", 3)}
    assert abs(actual["worn", 3].alarm_date - as_of_date - timedelta(71)) <= timedelta(
        7
    )
    assert {(row.days_seen, row.wearing is None) for row in actual.values()} == {
        (38, 0),
        (3, 1),
    }


def test_wear_forecast_matches_observed_outcomes(spark, dataset):
    forecasts = {
        row[:2]: row for row in plans.channel_wear_forecast(spark, dataset).collect()
    }
    outcomes = run_reference_sql(
        sql.load_fragment("wear_outcomes"), dataset
    ).to_pylist()
    pairs = [
        (forecasts.pop((outcome["tablename"], outcome["channel"])), outcome)
        for outcome in outcomes
    ]
    assert not forecasts
    for row, outcome in pairs:
        assert (row.days_seen, row.alarm_level) == (
            outcome["days_seen"],
            outcome["alarm_level"],
        )
        assert (row.alarm_date is not None) == bool(
            row.wearing and row.alarm_level is not None
        )
    label_pairs = [
        (row.wearing, outcome["rose"])
        for row, outcome in pairs
        if outcome["rose"] is not None
    ]
    assert label_pairs.count((True, True)) >= 0.9 * max(
        *map(sum, zip(*label_pairs)), 50
    )
    dates = [
        (row.alarm_date, outcome["alarm_day"])
        for row, outcome in pairs
        if outcome["rose"]
    ]
    on_time = [
        bool(predicted) and abs(predicted - actual) <= timedelta(7)
        for predicted, actual in dates
        if actual
    ]
    assert np.mean(on_time) >= 0.8
