"""Edge-case tests for report and validation queries, using small inputs and hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from gaugefold.queries import all_queries
from tests.builders import INF, NAN, at, cell, sample, write_tables
from tests.compare import assert_same_rows

# A Thursday. Its week starts on 30 December.
DAY = date(2025, 1, 2)
MIDNIGHT = at("2025-01-02")
MONDAY = at("2024-12-30")
NEW_YEAR = at("2025-01-01")
HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)

LAB_PROJECTS = [(1, "lab", [1, 2])]
CPU_PARAMETERS = [(1, "cpu", "percent", 0.0, 100.0)]
SMALL_FLEET = {
    "projects": [(1, "lab", [1, 2, 2, None, 9]), (2, None, None)],
    "instances": [(1, "web", [1, 2, 3, 8]), (2, " db", [1, 2, None, 1])],
    "metric_parameters": [
        *CPU_PARAMETERS,
        (2, "ram", "Mb", 0.0, 65536.0),
        (3, None, "degrees", 110.0, 0.0),
    ],
}


def at_time(time_of_day):
    return at(f"2025-01-02 {time_of_day}")


def make_constant_cell(time, period, value, **ids):
    return cell(time, period, value, value, value, value, **ids)


def run(run_id, start_time, lag=1, period="1h", finished=True):
    return (
        run_id,
        period,
        lag,
        at_time(start_time),
        at_time(start_time) if finished else None,
    )


def make_project_change(change_id, project_id, change_type, time_of_day):
    return change_id, project_id, 1, change_type, at_time(time_of_day)


def every(step, start, period, values, **ids):
    return [
        make_constant_cell(start + n * step, period, value, **ids)
        for n, value in enumerate(values)
    ]


def make_constant_samples(minute_offsets, value, parameter_id):
    return [
        sample(at_time("07:45") + timedelta(minutes=n), value, parameter=parameter_id)
        for n in minute_offsets
    ]


RUN_LOG = {
    "projects": LAB_PROJECTS,
    "refresh_runs": [
        run(1, "08:00"),
        run(2, "09:00"),
        run(3, "10:00", lag=9, finished=False),
        run(4, "10:05", period="1d"),
    ],
    "raw_data": [
        sample(at_time("06:30"), 1.0),
        sample(at_time("07:00"), 2.0),
        sample(at_time("07:30"), 6.0),
        sample(at_time("07:40"), 4.0, written=at_time("08:01")),
        sample(at_time("08:00"), 5.0),
        sample(at_time("08:30"), 12.0),
        sample(at_time("09:00"), 18.0),
        sample(at_time("09:30"), 7.0),
        sample(at_time("23:30"), 24.0, written=at_time("07:00")),
    ],
}

# Query name -> (input tables, complete expected result).
CASES = {
    "scheduled_hour_runs": (
        RUN_LOG,
        [
            (*cell(at_time(hour), "1h", value, value, value / 60, value), run_id)
            for hour, value, run_id in [
                ("07", 6.0, 1),
                ("08", 12.0, 2),
                ("09", 18.0, 2),
                ("23", 24.0, 2),
            ]
        ],
    ),
    "missed_samples": (RUN_LOG, [(1, DAY, 5, 1, 3)]),
    "series_catalog": (
        SMALL_FLEET,
        [
            (1, 1, 1, "lab", "web", "cpu", "percent", 0.0, 100.0),
            (1, 1, 2, "lab", "web", "ram", "Mb", 0.0, 65536.0),
            (1, 1, 3, "lab", "web", None, "degrees", 110.0, 0.0),
            (1, 2, 1, "lab", " db", "cpu", "percent", 0.0, 100.0),
            (1, 2, 2, "lab", " db", "ram", "Mb", 0.0, 65536.0),
        ],
    ),
    "instance_owner_lookup": (
        {
            "projects": [(5, "b", [1, 1, 2]), (3, None, [1])],
            "instances": [(1, "", []), (4, "", [])],
        },
        [(1, 3, None, 2, True), (2, 5, "b", 1, False), (4, None, None, 0, True)],
    ),
    "metadata_validation": (
        {
            "projects": [(1, "", [9, 1, 7, 9]), (2, "", [None])],
            "instances": [(1, "", [1, 8]), (2, "", None)],
            "metric_parameters": [
                *CPU_PARAMETERS,
                (2, "", "", 1.0, 1.0),
                (3, "", "", 0.0, INF),
            ],
        },
        [
            ("unknown_instances", 1, [7, 9]),
            ("empty_project", 2, []),
            ("unknown_parameters", 1, [8]),
            ("empty_instance", 2, []),
            ("unowned_instance", 2, []),
            ("unusable_bounds", 2, []),
            ("unusable_bounds", 3, []),
        ],
    ),
    "orphan_samples": (
        {
            "projects": LAB_PROJECTS,
            "instances": [(3, "", [])],
            "raw_data": [
                *[sample(at_time("08:00"), 1.0, instance) for instance in (1, 3, 4)],
                sample(at_time("08:59"), None, 3),
                sample("2025-01-03 08:00", 1.0, 3, period="5m"),
            ],
        },
        [
            (3, 1, 3, 2, at_time("08"), at("2025-01-03 08"), True),
            (4, 1, 1, 1, at_time("08"), at_time("08"), False),
        ],
    ),
    "series_drift": (
        {
            "instances": [(1, "", [1, 2, 2])],
            "raw_data": [
                sample(at_time("08"), NAN),
                sample(at_time("08"), None, parameter=2),
                sample(at_time("08"), 1.0, parameter=2, period="1M"),
                sample(at_time("09"), 1.0, parameter=3),
            ],
        },
        [
            (1, 1, "reporting", 1, at_time("08"), at_time("08")),
            (1, 2, "silent", 0, None, None),
            (1, 3, "undeclared", 1, at_time("09"), at_time("09")),
        ],
    ),
    "membership_history": (
        {
            "projects": [(1, "", [1])],
            "project_changes": [
                make_project_change(1, 1, "add", "01"),
                *[make_project_change(2, 1, "remove", "02")] * 2,
                make_project_change(4, 1, "remove", "03"),
                make_project_change(3, 1, "add", "03"),
                make_project_change(5, 1, "ADD", "04"),
                make_project_change(6, 1, "add", "05"),
                make_project_change(7, 9, "add", "06"),
            ],
        },
        [
            (1, 1, 1, None, at_time("02")),
            (1, 1, 2, at_time("05"), None),
            (9, 1, 1, at_time("06"), None),
        ],
    ),
    "owner_at_time_rollup": (
        {
            "projects": [(5, "", [1])],
            "project_changes": [
                make_project_change(1, 2, "add", "08:20"),
                make_project_change(2, 2, "remove", "08:40"),
                make_project_change(3, 5, "remove", "08:50"),
            ],
            "raw_data": [sample(at_time(f"08:{n}0"), 6.0 * n) for n in range(1, 6)],
        },
        [
            (5, 1, 1, at_time("08"), 2, 24.0, 6.0, 0.5, 30.0),
            (2, 1, 1, at_time("08"), 2, 18.0, 12.0, 0.5, 30.0),
        ],
    ),
    "multi_project_instances": (
        {
            "projects": [(4, "", [1, 2, 2]), (3, "", [1])],
            "aggregated_data": [
                make_constant_cell(MIDNIGHT, period, 1.0, project=4)
                for period in ("1h", "1H")
            ],
        },
        [(1, 3, 2, True, 0), (1, 4, 2, False, 2)],
    ),
    "range_summary": (
        {
            "aggregated_data": [
                make_constant_cell("2024-12-31 22:00", "1h", 1.0),
                make_constant_cell("2024-12-31 23:00", "1h", 2.0),
                make_constant_cell(NEW_YEAR, "1d", 4.0),
                make_constant_cell(NEW_YEAR, "1h", 8.0),
                make_constant_cell(at_time("05"), "1h", 16.0),
                make_constant_cell(NEW_YEAR, "1Y", 32.0),
            ],
            "read_requests": [
                (1, 1, 1, 1, None, at("2024-12-31 22:30"), at("2025-01-03"), 0),
                (2, 1, 1, 1, "1h", None, None, None),
                (3, None, 1, 1, "1h", None, None, None),
            ],
        },
        [(1, 2, 4.0, 2.0, 6.0), (2, 1, 32.0, 32.0, 32.0), (3, 0, None, None, None)],
    ),
    "chart_downsample": (
        {
            "raw_data": [
                sample(at_time(time_of_day), value)
                for time_of_day, value in [
                    ("08", 5.0),
                    ("08:01", 9.0),
                    ("08:02", 7.0),
                    ("08:02:30", 1.0),
                ]
            ]
            + [sample(at_time("08:30"), INF), sample(at_time("09"), 1.0)],
            "read_requests": [
                (1, None, 1, 1, "1m", at_time("08"), at_time("09"), 0),
                (2, 1, 1, 1, "1m", None, at_time("09"), None),
            ],
        },
        [(1, 0, 3, 5.0, 7.0, 5.0, 9.0), (1, 1, 1, 1.0, 1.0, 1.0, 1.0)],
    ),
    "cell_validation": (
        {
            "aggregated_data": [
                cell("2024-02-01", "1M", 2.0, 1.0, 1.0, 29 * 1440.0),
                cell(NEW_YEAR, "1Y", 2.0, 1.0, 7.0, 1.0),
                cell(MIDNIGHT, "1w", 1.0, 2.0, 1.0, 1.0),
                cell(at_time("08:01"), "1H", None, INF, 1.0, 1.0),
            ]
        },
        [
            *[
                (1, 1, 1, "1w", MIDNIGHT, issue)
                for issue in ("off_boundary", "min_above_max")
            ],
            (1, 1, 1, "1w", MIDNIGHT, "average_not_nominal"),
            *[
                (1, 1, 1, "1H", at_time("08:01"), f"{kind}_measure")
                for kind in ("null", "nonfinite")
            ],
            (1, 1, 1, "1H", at_time("08:01"), "unknown_period"),
        ],
    ),
    "hierarchy_audit": (
        {
            "aggregated_data": [
                make_constant_cell(MIDNIGHT, "1d", 5.0),
                make_constant_cell(MONDAY, "1w", 5.000001),
                make_constant_cell(NEW_YEAR, "1M", None),
            ]
        },
        [
            (1, 1, 1, "1d", MIDNIGHT, 0, None, 5.0, "no_children"),
            (1, 1, 1, "1w", MONDAY, 1, 5.0, 5.000001, "equal"),
            (1, 1, 1, "1M", NEW_YEAR, 1, 5.0, None, "stale"),
            (1, 1, 1, "1Y", NEW_YEAR, 1, None, None, "missing"),
        ],
    ),
    "hour_reconcile": (
        {
            "projects": LAB_PROJECTS,
            "raw_data": [
                sample(at_time("07:10"), NAN),
                sample(at_time("08:10"), 6.0),
                sample(at_time("09:10"), 6.0),
            ],
            "aggregated_data": [
                make_constant_cell(at_time("07"), "1h", NAN),
                make_constant_cell(at_time("08"), "1h", 6.0),
                cell(at_time("09:00:05"), "1h", 6.0, 6.0, 0.1, 6.0),
            ],
        },
        [
            (1, 1, 1, at_time("07"), "equal", NAN, NAN),
            (1, 1, 1, at_time("08"), "stale", 6.0, 6.0),
            (1, 1, 1, at_time("09"), "missing", None, 6.0),
            (1, 1, 1, at_time("09:00:05"), "no_samples", 6.0, None),
        ],
    ),
    "strict_bound_loss": (
        {
            "projects": LAB_PROJECTS,
            "raw_data": [
                sample(at_time("00:30"), 1.0),
                sample("2025-01-01 08", 2.0, 2),
            ],
        },
        [
            (1, 1, "1h", MIDNIGHT, 1, 1.0, 0, 0.0),
            (1, 1, "1h", at("2025-01-01 08"), 1, 2.0, 1, 2.0),
            (1, 1, "1d", MIDNIGHT, 1, 1.0, 1, 1.0),
            (1, 1, "1d", NEW_YEAR, 1, 2.0, 0, 0.0),
            (1, 1, "1w", MONDAY, 2, 3.0, 0, 0.0),
            (1, 1, "1M", NEW_YEAR, 2, 3.0, 1, 2.0),
            (1, 1, "1Y", NEW_YEAR, 2, 3.0, 2, 3.0),
        ],
    ),
    "coverage_hour": (
        {
            **SMALL_FLEET,
            "raw_data": [
                *[
                    sample(at_time(f"07:5{n}"), 1.0, i, p)
                    for n in "6789"
                    for i in (1, 2)
                    for p in (1, 2)
                ],
                sample(at_time("07:59:30"), 1.0),
                sample(at_time("10:00"), 1.0),
                sample(at_time("09:00"), NAN, 2, parameter=7),
            ],
        },
        [
            *[(1, i, p, at_time("07"), 4, 4 / 60) for i in (1, 2) for p in (1, 2)],
            (1, 1, 3, at_time("07"), 0, 0.0),
            *[
                (1, 2, p, at_time(hour), 0, 0.0)
                for p in (1, 2)
                for hour in ("08", "09")
            ],
        ],
    ),
    "sample_gaps": (
        {
            "raw_data": [
                sample("2024-12-31 23:57:01", 1.0),
                sample("2024-12-31 23:58:59", NAN),
                sample("2025-01-01 00:00", None),
                sample("2025-01-01 01:00:30", 1.0),
            ]
        },
        [(1, 1, at("2024-12-31 23:59"), at("2025-01-01 01:00"), 61)],
    ),
    "stuck_sensor_runs": (
        {
            "raw_data": [
                *make_constant_samples([*range(29), 33], 0.0, 1),
                *make_constant_samples([30], NAN, 1),
                *make_constant_samples([*range(29), 34], 0.0, 2),
            ]
        },
        [(1, 1, at_time("07:45"), at_time("08:18"), 0.0, 30)],
    ),
    "refresh_lag_coverage": (
        {
            "projects": LAB_PROJECTS,
            "raw_data": [
                sample(at_time(f"08:0{n}"), 1.0, written=at_time(write_time))
                for n, write_time in enumerate(["05:00", "08:01", "09:00", "09:00:01"])
            ],
        },
        [(1, 0, 1, 0.25), (1, 1, 2, 0.75), (1, 2, 1, 1.0)],
    ),
    "wrong_clocks": (
        {
            "raw_data": [
                sample(at_time("08:05"), 1.0, written=at_time("08")),
                sample(at_time("08:05:01"), None, written=at_time("08")),
                sample("2024-12-02 07:00", 1.0, written=at_time("07")),
                sample("2024-12-03 09:00", 1.0, 2, written=at_time("09")),
            ]
        },
        [(1, 3, 1, 1, 301, 31 * 86400, at_time("08"))],
    ),
    "shared_silences": (
        # Three instances stop reporting per 5-minute slot; at 08:30 only two of the remaining ones report.
        {
            "projects": [(1, "", list(range(60)))],
            "raw_data": [
                sample(at_time(f"08:{5 * slot:02}"), 1.0, instance)
                for slot in range(12)
                for instance in range(3 * slot, 3 * slot + (2 if slot == 6 else 20))
            ]
            + [
                sample(at_time("09") + n * timedelta(minutes=5), 1.0, instance)
                for n in range(17)
                for instance in range(40, 53)
            ],
        },
        [(1, at_time("08:30"), 20, 18)],
    ),
    "project_rollup": (
        {
            "aggregated_data": [
                cell(at_time("08"), "1h", 9.0, NAN, 4.0, None),
                cell(at_time("08"), "1h", 5.0, 1.0, None, None, instance=2),
                cell(at_time("08"), "1h", None, 2.0, 2.0, None, instance=3),
                make_constant_cell(at_time("08:00:01"), "1h", 99.0),
                make_constant_cell(MIDNIGHT, "1w", 99.0),
            ]
        },
        [(1, 1, "1h", at_time("08"), 3, 9.0, NAN, 3.0, None)],
    ),
    "subtotal_cube": (
        {
            "projects": [(7, "", [1, 2]), (8, "", [2])],
            "raw_data": [
                *[sample(at_time("08"), float(i), i) for i in (1, 2, 3)],
                sample(at_time("09"), INF),
            ],
        },
        [
            (1, scope, scope_id, period, *measures)
            for period in ("all", "2025", "2025-01", "2025-01-02")
            for scope, scope_id, *measures in [
                ("fleet", 0, 2, 2, 2.0, 1.0, 3.0),
                ("project", 7, 2, 2, 2.0, 1.0, 3.0),
                ("instance", 1, 1, 1, 1.0, 1.0, 1.0),
                ("instance", 2, 1, 1, 2.0, 2.0, 2.0),
            ]
        ],
    ),
    "observed_average_cascade": (
        {
            "projects": LAB_PROJECTS,
            "raw_data": [
                sample(f"2024-02-29 {time_of_day}", value)
                for time_of_day, value in [
                    ("08:00", 1.0),
                    ("08:01", 3.0),
                    ("09:00", 8.0),
                    ("09:01", NAN),
                ]
            ],
        },
        [
            (1, 1, 1, "1h", at("2024-02-29 08"), 2, 2.0, 2 / 60),
            (1, 1, 1, "1h", at("2024-02-29 09"), 1, 8.0, 1 / 60),
            (1, 1, 1, "1d", at("2024-02-29"), 3, 4.0, 3 / 1440),
            (1, 1, 1, "1w", at("2024-02-26"), 3, 4.0, 3 / 1440 / 7),
            (1, 1, 1, "1M", at("2024-02-01"), 3, 4.0, 3 / 1440 / 29),
            (1, 1, 1, "1Y", at("2024-01-01"), 3, 4.0, 3 / 1440 / 366),
        ],
    ),
    "mixed_period_rollup": (
        {
            "projects": LAB_PROJECTS,
            "raw_data": [
                sample(at_time("08"), 36.0, period=period)
                for period in ("10s", "1m", "5m", "1m ")
            ]
            + [sample(at_time("08"), NAN, period="")],
        },
        [
            (1, 1, 1, period, at_time("08"), 1, 36.0, 36.0, average, 36.0)
            for period, average in [
                ("10s", 0.1),
                ("1m", 0.6),
                ("5m", 3.0),
                ("1m ", None),
            ]
        ]
        + [(1, 1, 1, "", at_time("08"), 1, NAN, NAN, None, NAN)],
    ),
    "utilisation_histogram": (
        {
            **SMALL_FLEET,
            "raw_data": [
                sample(at_time(f"08:0{n}"), v)
                for n, v in enumerate([-0.1, 10.0, 100.0, 100.1])
            ]
            + [
                sample(at_time("08"), 90.0, 2),
                sample(at_time("08"), 50.0, parameter=3),
            ],
        },
        [
            (1, 1, -1, 1, 1, 0.2),
            (1, 1, 1, 1, 1, 0.2),
            (1, 1, 9, 2, 2, 0.4),
            (1, 1, 10, 1, 1, 0.2),
        ],
    ),
    "top_instances": (
        {
            **SMALL_FLEET,
            "aggregated_data": [
                make_constant_cell(MIDNIGHT, "1d", value, instance=n)
                for n, value in enumerate([NAN, 5.0, 5.0, 5.0, 6.0], 1)
            ],
        },
        [
            (1, 1, MIDNIGHT, 1, 5, None, 6.0, 6.0),
            (1, 1, MIDNIGHT, 2, 2, " db", 5.0, 5.0),
            (1, 1, MIDNIGHT, 3, 3, None, 5.0, 5.0),
        ],
    ),
    "peak_drilldown": (
        {
            "projects": [(1, "", [1, 2, 3])],
            "raw_data": [
                sample(at_time("09:00"), 9.0),
                *[sample(at_time("08:30"), 9.0, instance) for instance in (3, 2)],
                sample(at_time("08:00"), 3.0, 2),
                sample(at_time("08:01"), INF, 2),
            ],
        },
        [(1, 1, DAY, 2, at_time("08:30"), 9.0, 3, 0.2)],
    ),
    "project_concurrent_peak": (
        {
            "projects": LAB_PROJECTS,
            "raw_data": [
                sample(at_time("08:00"), 4.0),
                sample(at_time("08:00:30"), 5.0),
                sample(at_time("08:00"), 2.0, 2),
                sample(at_time("08:05"), 6.0, 2),
            ],
        },
        [(1, 1, DAY, 7.0, 11.0, 2, 2)],
    ),
    "period_over_period": (
        {
            "aggregated_data": [
                make_constant_cell(f"{month}-01", "1M", value)
                for month, value in [
                    ("2024-01", 0.0),
                    ("2024-11", NAN),
                    ("2024-12", -2.0),
                    ("2025-01", 1.0),
                ]
            ]
        },
        [
            (1, 1, 1, at("2024-01-01"), 0.0, None, None, None, None),
            (1, 1, 1, at("2024-12-01"), -2.0, None, None, None, None),
            (1, 1, 1, NEW_YEAR, 1.0, -2.0, 0.0, 1.5, None),
        ],
    ),
    "rolling_daily_stats": (
        {
            "aggregated_data": [
                make_constant_cell("2024-12-02", "1d", 70.0),
                make_constant_cell("2024-12-26", "1d", 14.0),
                make_constant_cell(NEW_YEAR, "1d", INF),
                make_constant_cell(MIDNIGHT, "1d", 7.0),
            ]
        },
        [
            (1, 1, 1, at("2024-12-02"), 1, 10.0, 70.0, 70.0),
            (1, 1, 1, at("2024-12-26"), 1, 2.0, 70.0, 84.0),
            (1, 1, 1, NEW_YEAR, 2, 2.0, 14.0, None),
            (1, 1, 1, MIDNIGHT, 2, 1.0, 14.0, 7.0),
        ],
    ),
    "year_crosstab": (
        {
            "aggregated_data": [
                *[
                    make_constant_cell("2024-02-01", "1M", 2.0, instance=n)
                    for n in (1, 2)
                ],
                make_constant_cell("2024-03-01", "1M", NAN),
                make_constant_cell("2024-12-01", "1M", 0.0),
                make_constant_cell("2024-01-01", "1Y", 99.0),
            ]
        },
        [(1, 1, 2024, None, 4.0, *[None] * 9, 0.0, 4.0, 2)],
    ),
    "hour_of_week_profile": (
        {
            "aggregated_data": [
                *[
                    make_constant_cell("2024-12-29 23:00", "1h", 1.0, instance=n)
                    for n in (1, 2)
                ],
                make_constant_cell("2024-12-22 23:00", "1h", 7.0),
                cell("2024-12-15 23:00", "1h", INF, 1.0, 1.0, 1.0),
            ]
        },
        [(1, 1, 7, 23, 3, 2, 3.0, 7.0)],
    ),
    "hourly_anomalies": (
        # The first baseline has 25 values and a standard deviation of 1; the others are too short or constant.
        {
            "aggregated_data": [
                *every(HOUR, MIDNIGHT - 169 * HOUR, "1h", [5.0, 5.0] + [4.0, 6.0] * 12),
                make_constant_cell(MIDNIGHT, "1h", 1.0),
                *every(
                    HOUR, NEW_YEAR, "1h", [5.0] + [4.0, 6.0] * 11 + [99.0], parameter=2
                ),
                *every(HOUR, NEW_YEAR, "1h", [0.1] * 30 + [99.0], parameter=3),
            ]
        },
        [(1, 1, 1, MIDNIGHT, 1.0, 25, 5.0, 1.0, -4.0)],
    ),
    "parameter_correlation": (
        {
            "aggregated_data": [
                *every(HOUR, NEW_YEAR, "1h", [NAN] * 24),
                *every(HOUR, NEW_YEAR, "1h", [1.0, 2.0] * 12, parameter=2),
                *every(HOUR, NEW_YEAR, "1h", [9.0, 3.0] * 13, parameter=3),
                *every(HOUR, NEW_YEAR, "1h", [0.1] * 24, parameter=4),
                *every(HOUR, NEW_YEAR + HOUR, "1h", [1.0, 2.0] * 12, parameter=5),
            ]
        },
        [(1, 1, 3, 2, 24, -1.0), (1, 1, 4, 2, 24, None)],
    ),
    "capacity_trend": (
        {
            "metric_parameters": CPU_PARAMETERS,
            "aggregated_data": [
                *every(
                    2 * ONE_DAY,
                    MIDNIGHT - 28 * ONE_DAY,
                    "1d",
                    [2.0 * n for n in range(14)],
                ),
                make_constant_cell(MIDNIGHT, "1d", -99.0),
                *every(ONE_DAY, at("2024-12-01"), "1d", [0.1] * 14, parameter=2),
                *every(ONE_DAY, at("2024-12-01"), "1d", [0.1] * 13, parameter=3),
            ],
        },
        [(1, 1, 1, 14, 1.0, 28.0, 118.0, True), (1, 1, 2, 14, 0.0, 0.1, 0.1, None)],
    ),
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Map each case name to a future for its query result. Queries run concurrently to save time."""
    queries = all_queries()

    def run_case(name, data_dir):
        return queries[name](spark, write_tables(data_dir, **CASES[name][0])).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(worked, name):
    assert_same_rows(worked[name].result(), CASES[name][1])
