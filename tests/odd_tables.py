"""Synthetic test data for a small fleet, covering every data quality issue the jobs must handle."""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.builders import INF, NAN, at

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SWITCH_INSTANCE_ID = 2**33 + 1

PROJECTS = [
    (0, "zero", [1, 1, None, 5]),
    (2, None, [3, 1, 2, SWITCH_INSTANCE_ID]),
    (3, "", None),
    (4, "idle", []),
    (5, ' a,"b"\r\nc\\ ', [3, 6, 999]),
    (-7, "Ünïcödé 監視\n", [6, 8]),
    (2**40, "null", [8, 9]),
]
INSTANCES = [
    (1, "web", [2, 1, 2, None, 3]),
    (2, None, [1, 4, 77]),
    (3, "", None),
    (4, "unowned", [1]),
    (6, "\tpadded ", []),
    (SWITCH_INSTANCE_ID, "#switch", [1, 4, 5, 6]),
]
PARAMETERS = [
    (1, "cpu", "percent", 0.0, 100.0),
    (2, "swapped", "Mb", 100.0, 0.0),
    (3, None, None, None, 5.0),
    (4, "heat", "°C", -20.0, 110.0),
    (5, "broken", "", NAN, 1.0),
    (6, "point", '"', 5.0, 5.0),
    (7, "endless", "\\N", -INF, INF),
]
SERIES = [
    (1, 1),
    (1, 2),
    (1, 9),
    (2, 1),
    (2, 4),
    (3, 1),
    (4, 1),
    (5, 1),
    (7, 2),
    (SWITCH_INSTANCE_ID, 4),
]
STORED_SERIES = [
    (0, 1, 1),
    (0, 1, 2),
    (0, 1, 3),
    (2, 1, 1),
    (2, 2, 1),
    (2, 2, 4),
    (5, 4, 1),
]

# Sessions start shortly before cutoffs, calendar boundaries, DST transitions and the Unix epoch.
SESSION_STARTS = [
    "1969-12-31 23:40",
    "2023-11-29 09:50",
    "2024-02-29 23:40",
    "2024-03-10 01:50",
    "2024-11-03 00:40",
    "2024-12-25 23:20",
    "2024-12-29 20:40",
    "2024-12-31 23:30",
    "2025-01-02 08:45",
    "2025-01-02 09:50",
    "2031-06-01 12:00",
]


def _maybe_corrupt_value(
    rng: Random, value: float, probability: float = 0.02
) -> float | None:
    return rng.choice([None, NAN, INF, -INF]) if rng.random() < probability else value


def _generate_session(rng: Random, start: datetime):
    """Yield (time, value) pairs for one session: noisy, constant or near the upper bound."""
    pattern = rng.choice(["noisy", "noisy", "stuck", "high"])
    time = start
    for _ in range(rng.randint(35, 70)):
        value = {
            "noisy": rng.choice(
                [0.0, 100.0, -30.0, 1e-6, round(rng.uniform(0, 120), 1)]
            ),
            "stuck": rng.choice([0.0, -0.0]),
            "high": rng.choice([90.0, 97.0, 97.0, 99.5, 104.0] * 4 + [89.9]),
        }[pattern]
        yield time, _maybe_corrupt_value(rng, value)
        if rng.random() < 0.05:
            yield time + timedelta(seconds=20, microseconds=1), rng.uniform(0, 100)
        time += MINUTE * rng.choice([1] * 40 + [2, 5, 6, 11, 12])


def _generate_samples(rng: Random) -> list[tuple]:
    rows = {}
    for series in SERIES:
        for start in map(at, rng.sample(SESSION_STARTS, 7)):
            for time, value in _generate_session(rng, start):
                delay = rng.choice(
                    [0] * 4 + [3] * 30 + [-400, 600, 4000, 7200, 200_000]
                )
                written_at = time + timedelta(seconds=delay)
                if time.year not in (2024, 2025):
                    written_at = at("2024-12-30 12:00") + MINUTE * time.minute
                period = rng.choice(["1m"] * 60 + ["5m", "10s", "1M", "1m ", ""])
                rows[*series, time, period] = (*series, time, period, value, written_at)
    null_value_keys = [(1, 1, at("2025-01-01 05:00") + MINUTE * n) for n in range(3)]
    return [*rows.values(), *[(*key, "1m", None, key[2]) for key in null_value_keys]]


def _generate_cells(rng: Random) -> list[tuple]:
    hours = [at("2024-12-21") + HOUR * n for n in range(12 * 24 + 10)]
    period_specs = {
        "1h": (
            [at("2024-12-05 23:00"), at("2024-12-11 23:00"), at("2024-12-12"), *hours],
            60,
        ),
        "1d": (
            [at("2023-12-20") + DAY * n for n in (*range(25), *range(310, 380))],
            1440,
        ),
        "1w": ([at("2024-12-09") + DAY * 7 * n for n in range(4)], 10080),
        "1M": (
            [datetime(2023 + n // 12, n % 12 + 1, 1) for n in range(6, 25)],
            1440 * 31,
        ),
        "1Y": ([datetime(year, 1, 1) for year in (2023, 2024, 2025)], 1440 * 365),
        "1H": (hours[-3:], 60),
        "1m": (hours[-2:], 1),
    }
    rows = {}
    for index, series in enumerate(STORED_SERIES):
        for period, (bucket_starts, nominal_count) in period_specs.items():
            for time in bucket_starts:
                level = 40 + 25 * math.sin((time.hour + 5 * index) * math.pi / 12)
                level += 30 * (time > at("2024-11-20")) + rng.choice([0] * 60 + [300])
                level = (
                    0.1 * (index - 2) if index in (2, 3) else level + rng.gauss(0, 3)
                )
                measures = [level + 9, level - rng.choice([9] * 40 + [-20]), level]
                measures.append(level * rng.choice([nominal_count] * 30 + [17]))
                offsets = rng.choice([[0]] * 40 + [[], [], [0, 31], [31], [12, 31]])
                for seconds in offsets:
                    key = (*series, time + timedelta(seconds=seconds), period)
                    rows[key] = (
                        *key,
                        *[_maybe_corrupt_value(rng, value, 0.01) for value in measures],
                    )
    return list(rows.values())


def _generate_writes(rng: Random, samples: list[tuple]) -> list[tuple]:
    rows = []
    for *key, _, written_at in rng.sample(samples, 60):
        for _ in range(rng.randint(1, 3)):
            version = written_at + HOUR * rng.choice([-1, 0, 0, 1, 1, 90])
            rows.append(
                (*key, _maybe_corrupt_value(rng, rng.uniform(0, 100), 0.2), version)
            )
    for step in range(150):
        time = at("2025-01-02 10:21") + timedelta(seconds=40 * step)
        rows.append((*rng.choice(SERIES), time, "1m", float(step), time))
    nulled_key = (2, 1, at("2024-12-27 07:07"), "1m")
    rows += [
        (*nulled_key, 5.0, at("2024-12-27 07:08")),
        (*nulled_key, None, at("2025-01-02 12:00")),
    ]
    rows += [(*rows[0][:n], None, *rows[0][n + 1 :]) for n in range(4)]
    rows_with_ids = list(zip(rng.sample(range(10_000), len(rows)), *zip(*rows)))
    return rows_with_ids + rng.sample(rows_with_ids, 20) + rows_with_ids[-2:]


def _generate_lines(rng: Random) -> list[tuple]:
    lines = [None, "", "  ", "not json", "[]", "7", '{"instanceId": 1']
    for step in range(80):
        utc_offset = rng.choice(["Z", "+05:30", "-03:00"])
        fields = {
            "instanceId": rng.choice(
                [1, 2, SWITCH_INSTANCE_ID] * 6 + ["1", 1.5, 2**63, None]
            ),
            "parameterId": 1,
            "time": f"2025-01-02T16:{step % 9:02d}:00.000{utc_offset}",
            "timePeriod": rng.choice(["1m"] * 9 + ["1M", "", 5]),
            "value": rng.choice([step, step / 7, None, 1e15] * 3 + ["3", True]),
            "note": {"value": "ignored \n é"},
        }
        if step % 5 == 0:
            del fields[rng.choice(list(fields))]
        lines.append(json.dumps(dict(rng.sample(list(fields.items()), len(fields)))))
    return [
        (n, at("2025-01-02 10:21") + MINUTE * (n % 11), line)
        for n, line in enumerate(lines)
    ]


def _generate_changes(rng: Random) -> list[tuple]:
    times = [
        at(start) + MINUTE * n for start in SESSION_STARTS[5:10] for n in (0, 10, 30)
    ]
    rows = [
        (
            change_id,
            rng.choice([0, 2, 5, 11, -7]),
            rng.choice([1, 2, 3, 4, 5, SWITCH_INSTANCE_ID]),
            rng.choice(["add", "remove"] * 5 + ["ADD", "rename", None]),
            rng.choice(times),
        )
        for change_id in rng.sample(range(-20, 200), 120)
    ]
    return rows + rng.sample(rows, 10)


def _generate_requests(rng: Random) -> list[tuple]:
    bounds = [
        None,
        None,
        *map(at, SESSION_STARTS[1:]),
        *map(at, ["2024-01-01", "2025-01-01"]),
    ]
    bounds += [
        at("2024-12-01"),
        at("2024-12-26 00:00:20.000001"),
        at("2025-01-02 10:00"),
    ]
    return [
        (
            request_id,
            *rng.choice([*STORED_SERIES * 3, (None, 1, 1), (0, None, 1), (0, 1, None)]),
            rng.choice(["1m"] * 6 + ["1h", "1d", "1w", "1M", "1Y", "1H", None]),
            rng.choice(bounds),
            rng.choice(bounds),
            rng.choice([None, None, 1, 5, 64, 65, 0, -3, 2**31 - 1, -(2**31)]),
        )
        for request_id in range(300)
    ]


def _generate_runs(rng: Random) -> list[tuple]:
    rows = []
    for hour in (at("2024-12-19") + HOUR * n for n in range(14 * 24 + 10)):
        if at("2024-12-31 22:00") <= hour <= at("2025-01-01 03:00"):
            continue
        for _ in range(rng.choice([1] * 8 + [0, 2])):
            started_at = hour + MINUTE * rng.choice([0] * 9 + [35])
            finished_at = rng.choice([started_at + MINUTE] * 9 + [None])
            lag = rng.choice([1] * 20 + [0, 3, -1])
            rows.append((rng.choice(["1h"] * 9 + ["1d"]), lag, started_at, finished_at))
    return list(zip(rng.sample(range(10_000), len(rows)), *zip(*rows)))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return shuffled rows for every input table, keyed by table name."""
    rng = Random(seed)
    samples = _generate_samples(rng)
    tables = {
        "raw_data": samples,
        "aggregated_data": _generate_cells(rng),
        "projects": PROJECTS,
        "instances": INSTANCES,
        "metric_parameters": PARAMETERS,
        "raw_writes": _generate_writes(rng, samples),
        "sample_lines": _generate_lines(rng),
        "project_changes": _generate_changes(rng),
        "read_requests": _generate_requests(rng),
        "refresh_runs": _generate_runs(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
