"""Test the rollup hierarchy against hand-computed examples."""

import pytest

from gaugefold.functions.grains import DAY
from gaugefold.operators.rollup import build_hour_cells, build_coarser_grains, roll_up
from gaugefold.plans.maintenance.backfill import build_hierarchy
from gaugefold.plans.rollups.spread import compute_stddev_by_grain
from gaugefold.plans.rollups.variants import (
    forward_fill_short_gaps,
    compute_local_calendar_cells,
)
from gaugefold.schemas import CELL, PROJECT, SAMPLE
from tests.builders import INF, NAN, at, cell, make_dataframe, sample
from tests.compare import assert_same_rows

# Four minutes of readings on a Sunday, for two instances with two parameters each.
READINGS = {
    (1, 1): [40, 41, 42, 40],
    (1, 2): [400, 411, 429, 405],
    (2, 1): [65, 64, 69, 61],
    (2, 2): [1201, 1214, 1225, 1105],
}


@pytest.fixture(scope="module")
def projects(spark):
    return make_dataframe(
        spark, PROJECT, [(1, "lab", [1, 2]), (8, "second claim", [2])]
    )


def test_minute_samples_roll_up_to_all_five_grains(spark, projects):
    samples = [
        sample(f"2015-04-12 13:{56 + n}", value, *series_key)
        for series_key, values in READINGS.items()
        for n, value in enumerate(values)
    ]
    aggregates = {
        (1, 1): (42, 40, 163),
        (1, 2): (429, 400, 1645),
        (2, 1): (69, 61, 259),
        (2, 2): (1225, 1105, 4745),
    }
    buckets = [
        ("2015-04-12 13:00", "1h", 60),
        ("2015-04-12", "1d", 1440),
        ("2015-04-06", "1w", 10080),
        ("2015-04-01", "1M", 43200),
        ("2015-01-01", "1Y", 518400),
    ]
    expected = [
        cell(
            start,
            period,
            float(max_value),
            float(min_value),
            total / nominal_minutes,
            float(total),
            1,
            *series_key,
        )
        for series_key, (max_value, min_value, total) in aggregates.items()
        for start, period, nominal_minutes in buckets
    ]
    assert_same_rows(
        build_hierarchy(make_dataframe(spark, SAMPLE, samples), projects), expected
    )


def test_daily_average_divides_by_24_despite_missing_hours(spark):
    hourly_cells = [
        cell("2015-04-20 13:00", "1h", 95.0, 2.0, 3135 / 60, 3135.0),
        cell("2015-04-20 14:00", "1h", 94.0, 1.0, 2656 / 60, 2656.0),
        cell("2015-04-20 15:00", "1h", 99.0, 0.0, 2583 / 60, 2583.0),
    ]
    expected = cell("2015-04-20", "1d", 99.0, 0.0, 5.8152777778, 8374.0)
    assert_same_rows(
        roll_up(make_dataframe(spark, CELL, hourly_cells), DAY), [expected]
    )


def test_weeks_span_month_boundaries_and_yearly_average_weights_months_equally(spark):
    daily_cells = [
        cell(day, "1d", 1.0, 1.0, 84.0, 5.0) for day in ("2024-02-29", "2024-03-03")
    ]
    assert_same_rows(
        build_coarser_grains(make_dataframe(spark, CELL, daily_cells), DAY),
        [
            cell("2024-02-26", "1w", 1.0, 1.0, 168 / 7, 10.0),
            cell("2024-02-01", "1M", 1.0, 1.0, 84 / 29, 5.0),
            cell("2024-03-01", "1M", 1.0, 1.0, 84 / 31, 5.0),
            cell("2024-01-01", "1Y", 1.0, 1.0, (84 / 29 + 84 / 31) / 12, 10.0),
        ],
    )


def test_hourly_rollup_handles_special_values_invalid_periods_and_unknown_instances(
    spark, projects
):
    readings_by_parameter = {
        1: [1.0, NAN, 2.0],
        2: [None, None],
        3: [None, 6.0],
        4: [INF, -INF],
        5: [-INF],
    }
    samples = [
        sample(f"2024-05-01 10:0{n}", value, parameter=parameter)
        for parameter, readings in readings_by_parameter.items()
        for n, value in enumerate(readings)
    ]
    samples += [
        sample("2024-05-01 10:30", 9.0, parameter=3, period=period)
        for period in ("1M", "1m ")
    ]
    samples += [sample("2024-05-01 10:30", 9.0, instance=404)]
    samples += [sample("2023-05-02 10:30", 12.0, parameter=3)]
    assert_same_rows(
        build_hour_cells(make_dataframe(spark, SAMPLE, samples), projects),
        [
            cell("2024-05-01 10:00", "1h", NAN, NAN, NAN, NAN, parameter=1),
            cell("2024-05-01 10:00", "1h", 6.0, 6.0, 0.1, 6.0, parameter=3),
            cell("2023-05-02 10:00", "1h", 12.0, 12.0, 0.2, 12.0, parameter=3),
            cell("2024-05-01 10:00", "1h", INF, -INF, NAN, NAN, parameter=4),
            cell("2024-05-01 10:00", "1h", -INF, -INF, -INF, -INF, parameter=5),
        ],
    )


def test_local_days_follow_daylight_saving(spark, projects):
    times = (
        "2024-03-30 22:59",
        "2024-03-30 23:00",
        "2024-03-31 21:59",
        "2024-03-31 22:00",
    )
    samples_df = make_dataframe(spark, SAMPLE, [sample(time, 1.0) for time in times])
    cells_df = compute_local_calendar_cells(samples_df, projects, "Europe/Oslo")
    assert_same_rows(
        cells_df.filter("time_period = '1d'").select("local_date", "time", "sum_value"),
        [
            (at("2024-03-30").date(), at("2024-03-29 23:00"), 1.0),
            (at("2024-03-31").date(), at("2024-03-30 23:00"), 2.0),
            (at("2024-04-01").date(), at("2024-03-31 22:00"), 1.0),
        ],
    )


def test_forward_fill_crosses_midnight_and_skips_gaps_over_ten_minutes(spark):
    readings = {
        "2024-12-31 23:55": 2.0,
        "2025-01-01 00:06": 3.0,
        "2025-01-01 00:18": 5.0,
    }
    assert_same_rows(
        forward_fill_short_gaps(
            make_dataframe(
                spark, SAMPLE, [sample(*reading) for reading in readings.items()]
            )
        ),
        [
            (1, 1, at("2024-12-31 23:00"), 1, 4, 10.0, 10 / 60),
            (1, 1, at("2025-01-01 00:00"), 2, 6, 20.0, 20 / 60),
        ],
    )


def test_stddev_of_large_values_is_numerically_stable_at_every_grain(spark, projects):
    readings = {"2024-05-01 10:00": 1, "2024-05-01 10:01": 1, "2024-05-02 03:00": 4}
    samples = [sample(time, 1e14 + value) for time, value in readings.items()]
    cells_df = compute_stddev_by_grain(make_dataframe(spark, SAMPLE, samples), projects)
    assert_same_rows(
        cells_df.select("time_period", "stddev_value").distinct(),
        [
            ("1h", 0.0),
            ("1d", 0.0),
            *[(period, 2**0.5) for period in ("1w", "1M", "1Y")],
        ],
    )
