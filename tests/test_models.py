"""Test iterative algorithms against brute-force references and trained models on held-out data."""

import math
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from random import Random
from statistics import fmean, median

import numpy as np
import pytest

from gaugefold.functions.kernels import binary_segmentation
from gaugefold.plans.models.anomalies import (
    fit_joint_model,
    joint_anomaly_scores,
    score_joint_anomalies,
)
from gaugefold.plans.models.baselines import compute_sigma_clipped_baselines
from gaugefold.plans.models.forecast import (
    FORECAST_ERRORS,
    FORECAST_MODEL,
    backtest,
    predict,
)
from gaugefold.plans.models.growth import level_shifts
from gaugefold.plans.models.shapes import (
    LOAD_SHAPES,
    cluster_series,
    load_shape_clusters,
)
from gaugefold.schemas import CELL, SAMPLE
from gaugefold.sources.tables import CELLS, SAMPLES, read_table, create_working_store
from tests.builders import INF, NAN, at, cell, make_dataframe, sample
from tests.compare import assert_same_rows, collect_sorted_rows, select

HOLDOUT_START = at("2024-12-31")


@pytest.fixture(params=["odd", "typical"])
def data_dir(request, folders):
    return folders[request.param]


def load_series_histories(data_dir, period):
    """Return each series' finite, bucket-aligned averages as a dict keyed by time."""
    rows = select(
        f"""
        SELECT project_id, instance_id, parameter_id,
               list(time ORDER BY time), list(avg_value ORDER BY time)
        FROM aligned_cells
        WHERE time_period = '{period}' AND isfinite(avg_value)
        GROUP BY ALL
        """,
        data_dir,
    )
    return {row[:3]: dict(zip(*row[3:])) for row in rows}


def compute_hourly_means(history):
    values_by_hour = defaultdict(list)
    for time, value in history.items():
        values_by_hour[time.hour].append(value)
    return {hour: fmean(values) for hour, values in values_by_hour.items()}


def sigma_clip(values):
    """Apply sigma clipping in exact arithmetic by scaling all values to integers."""
    scale = max(value.as_integer_ratio()[1] for value in values)
    retained, iterations = [int(Fraction(value) * scale) for value in values], 0
    while True:
        size, total = len(retained), sum(retained)
        squared_deviations = [(size * value - total) ** 2 for value in retained]
        variance = Fraction(sum(squared_deviations), max(size - 1, 1))
        inliers = [
            value
            for value, sq_dev in zip(retained, squared_deviations)
            if sq_dev <= 9 * variance
        ]
        if iterations == 10 or len(inliers) == size:
            stddev = math.sqrt(variance / (size * scale) ** 2)
            return len(values), size, total / (size * scale), stddev, iterations
        retained, iterations = inliers, iterations + 1


def find_segments(values, offset=0):
    """Run binary segmentation in exact arithmetic, evaluating every candidate split point."""
    prefix_sums = [Fraction(0)]
    prefix_squares = [Fraction(0)]
    for value in map(Fraction, values):
        prefix_sums.append(prefix_sums[-1] + value)
        prefix_squares.append(prefix_squares[-1] + value * value)

    def compute_sse(start, end):
        return (
            prefix_squares[end]
            - prefix_squares[start]
            - (prefix_sums[end] - prefix_sums[start]) ** 2 / (end - start)
        )

    size = len(values)
    candidates = [
        (compute_sse(0, split) + compute_sse(split, size), split)
        for split in range(7, size - 6)
    ]
    if not candidates or min(candidates)[0] >= Fraction(3, 4) * compute_sse(0, size):
        return [(offset, offset + size)]
    split = min(candidates)[1]
    return find_segments(values[:split], offset) + find_segments(
        values[split:], offset + split
    )


def test_clipped_baselines_match_reference(spark, data_dir):
    series = select(
        "SELECT instance_id, parameter_id, list(value) FROM finite_samples GROUP BY ALL",
        data_dir,
    )
    expected = [(*key, *sigma_clip(values)) for *key, values in series]
    assert_same_rows(
        compute_sigma_clipped_baselines(read_table(spark, data_dir, SAMPLES)), expected
    )


def test_clipping_matches_exact_arithmetic_for_edge_cases_and_large_values(spark):
    rng = Random(12)
    series = {
        1: [rng.gauss(50, 1) for _ in range(200)] + [500.0, -40.0, 61.0],
        2: [0.1] * 40,
        3: [7.0],
        4: [0.1] * 40 + [9.0],
        5: [1.0, 2.0] * 20 + [10.0**power for power in range(2, 30, 2)],
        6: [-1.0, 1.0] + [0.0] * 17,
        **{
            n: [1e14 + rng.gauss(0, 9) for _ in range(5000)] + [0.0]
            for n in range(7, 13)
        },
    }
    samples = [
        sample(at("2025-01-01") + timedelta(minutes=n), value, parameter=parameter)
        for parameter, values in series.items()
        for n, value in enumerate([*values, None, NAN, INF])
    ]
    expected = [
        (1, parameter, *sigma_clip(values)) for parameter, values in series.items()
    ]
    assert [row[-1] for row in expected[1:6]] == [0, 0, 1, 10, 0]
    assert_same_rows(
        compute_sigma_clipped_baselines(
            make_dataframe(spark, SAMPLE, samples).repartition(3)
        ),
        expected,
    )


def test_level_shifts_match_reference(spark, data_dir):
    expected = []
    for key, history in load_series_histories(data_dir, "1d").items():
        times, values = list(history), list(history.values())
        expected += [
            (*key, times[start], times[end - 1], end - start, fmean(values[start:end]))
            for start, end in find_segments(values)
        ]
    assert_same_rows(level_shifts(spark, data_dir), expected)


@pytest.mark.parametrize(
    "values",
    [
        [0.1] * 30,
        [1.0] * 7 + [2.0] * 6,
        [1.0] * 7 + [2.0] * 7,
        [0.0] * 7 + [0.5] + [1.0] * 7,
        [0.1] * 9 + [0.7] * 9 + [0.1] * 9,
        [1e14] * 10 + [1e14 + 1] * 10,
        [0.0, 1.0] * 20,
    ],
)
def test_binary_segmentation_handles_ties_and_edge_cases(values):
    assert binary_segmentation(np.array(values), 7, 0.75) == find_segments(values)


def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(spark, data_dir):
    store = create_working_store(spark, data_dir)
    forecasts = {
        row[:4]: row[4:] for row in collect_sorted_rows(backtest(store, HOLDOUT_START))
    }
    errors, baseline_errors = [], []
    for key, history in load_series_histories(data_dir, "1h").items():
        training = {
            time: value for time, value in history.items() if time < HOLDOUT_START
        }
        if len(training) < 72 or len(set(training.values())) == 1:
            continue
        hourly_means = compute_hourly_means(training)
        scale = np.ptp(list(training.values()))
        for time in history.keys() - training.keys():
            training_count, actual, forecast = forecasts.pop((*key, time))
            assert (training_count, actual) == (len(training), history[time])
            errors.append(abs(forecast - actual) / scale)
            baseline = hourly_means.get(time.hour, fmean(training.values()))
            baseline_errors.append(abs(baseline - actual) / scale)
    assert not forecasts
    assert fmean(errors) <= 1.05 * fmean(baseline_errors)
    expected_metrics = (
        HOLDOUT_START,
        len(errors),
        fmean(errors),
        fmean(baseline_errors),
    )
    assert_same_rows(store.read(FORECAST_ERRORS), [expected_metrics])


def make_hourly_cells(values, start="2024-12-09", **series_ids):
    times = (at(start) + timedelta(hours=n) for n in range(len(values)))
    return [
        cell(time, "1h", 0.0, 0.0, value, 0.0, **series_ids)
        for time, value in zip(times, values)
    ]


def test_stored_model_learns_weekend_pattern_without_holdout_leakage(new_store):
    weekly_pattern = [float(hour) for hour in range(24)] * 5 + [1.0] * 48
    store = new_store(
        aggregated_data=make_hourly_cells(
            weekly_pattern * 2 + [1e9] * len(weekly_pattern)
        )
    )
    backtest(store, at("2024-12-23"))
    holdout_df = store.read(CELLS).filter("avg_value = 1e9")
    forecasts_df = predict(store.read(FORECAST_MODEL), holdout_df).select(
        "time", "forecast"
    )
    assert [
        forecast for _, forecast in collect_sorted_rows(forecasts_df)
    ] == weekly_pattern


def test_clustering_is_deterministic_and_no_worse_than_grouping_by_peak(
    spark, data_dir
):
    shapes, hour_counts = {}, {}
    for key, history in load_series_histories(data_dir, "1h").items():
        profile = np.array(
            [value for _, value in sorted(compute_hourly_means(history).items())]
        )
        if len(profile) == 24 and np.ptp(profile) > 1e-6 * np.abs(profile).max():
            shapes[key], hour_counts[key] = (
                profile - profile.mean()
            ) / profile.std(), len(history)

    def compute_squared_distances(assignments):
        centroids = {
            cluster: np.mean(
                [shapes[key] for key in shapes if assignments[key] == cluster], axis=0
            )
            for cluster in set(assignments.values())
        }
        return {
            key: float(np.square(shapes[key] - centroids[assignments[key]]).sum())
            for key in shapes
        }

    actual = collect_sorted_rows(load_shape_clusters(spark, data_dir))
    clusters = {row[:3]: row[4] for row in actual}
    assert set(clusters.values()) <= {0, 1, 2, 3}
    distances = compute_squared_distances(clusters)
    assert_same_rows(
        actual,
        [(*key, hour_counts[key], clusters[key], distances[key]) for key in shapes],
    )
    baseline_distances = compute_squared_distances(
        {key: shape.argmax() // 6 for key, shape in shapes.items()}
    )
    assert sum(distances.values()) <= sum(baseline_distances.values()) + 1e-9
    assert_same_rows(load_shape_clusters(spark, data_dir), actual)


def test_clustering_recovers_peaks_across_six_hour_boundaries(new_store):
    rng, peaks, cells = Random(13), (0, 6, 12, 18), []
    for instance in range(40):
        peak = peaks[instance % 4] + rng.choice([-1, 0, 1, 1])
        load = [
            math.cos((n - peak) * math.pi / 12) + rng.gauss(0, 0.02) for n in range(48)
        ]
        cells += make_hourly_cells(
            [(instance + 1) * value for value in load], instance=instance
        )
    store = new_store(aggregated_data=cells)
    label_pairs = {
        (row.instance_id % 4, row.cluster_id) for row in cluster_series(store).collect()
    }
    assert len(label_pairs) == len({cluster for _, cluster in label_pairs}) == 4
    assert [row.series_count for row in store.read(LOAD_SHAPES).collect()] == [10] * 4


def test_joint_model_detects_high_temperature_at_low_load_in_holdout(spark):
    rng = Random(14)
    load = [
        50 + 40 * math.sin(hour * math.pi / 12) + rng.gauss(0, 4) for hour in range(400)
    ]
    metrics = {
        parameter: [intercept + slope * level + rng.gauss(0, 1) for level in load]
        for parameter, (intercept, slope) in enumerate(
            [(0, 1), (30, 0.5), (200, -2), (5, 0.8)], 1
        )
    }
    # Inject an anomaly at hour 354: the instance is idle, but its temperature is typical of high load.
    metrics[2][354] = median(sorted(metrics[2])[-100:])
    metrics[3][20], metrics[4][370], metrics[5] = NAN, None, [3.0] * 400
    rows = [
        row
        for parameter_id, values in metrics.items()
        for row in make_hourly_cells(values, parameter=parameter_id)
    ]
    cells_df = make_dataframe(spark, CELL, rows)
    holdout_filter = "time >= TIMESTAMP_NTZ '2024-12-21 12:00:00'"
    model = fit_joint_model(cells_df.filter(f"NOT {holdout_filter}"))
    scores_df = score_joint_anomalies(cells_df.filter(holdout_filter), model)
    top, *others = scores_df.sort("score", ascending=False).collect()
    assert (top.time, top.parameter_id) == (at("2024-12-09") + timedelta(hours=354), 2)
    assert top.actual > top.expected + 20
    assert top.score > 3 > others[0].score and len(others) == 99


def test_joint_scores_are_finite_with_median_near_one(spark, data_dir):
    scores = joint_anomaly_scores(spark, data_dir).toArrow().to_pydict()
    keys = list(zip(scores["project_id"], scores["instance_id"], scores["time"]))
    assert len(set(keys)) == len(keys) and min(scores["metric_count"]) >= 2
    assert np.isfinite(scores["score"]).all() and 0.1 < median(scores["score"]) < 1.5
