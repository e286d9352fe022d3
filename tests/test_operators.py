"""Test the operators that handle data skew against naive reference implementations."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugefold.operators.components import find_connected_components
from gaugefold.operators.percentiles import exact_percentiles
from gaugefold.operators.ranges import (
    in_range,
    latest_in_range,
    range_join,
    flatten_overlapping_ranges,
)
from gaugefold.operators.running import as_of_join, with_previous, with_running_sum
from gaugefold.operators.spans import merge_spans
from gaugefold.schemas import DOUBLE, INT, LONG, TIME, schema
from tests.builders import at, make_dataframe
from tests.compare import assert_same_rows

POINT_SCHEMA = schema(key=LONG, time=TIME, value=LONG)
RANGE_SCHEMA = schema(id=LONG, key=LONG, from_time=TIME, to_time=TIME, max_rows=INT)


def minute(offset):
    return at("2024-12-31 20:00") + timedelta(minutes=offset)


@pytest.fixture(scope="module")
def points():
    """Return skewed rows: key 1 is a hot key spanning three days, key 2 has one row, key 3 has none."""
    rng = Random(5)
    hot_key_rows = [
        (1, minute(n), rng.randint(-5, 9)) for n in sorted(rng.sample(range(3000), 400))
    ]
    return [*hot_key_rows, (2, minute(60), 4)]


@pytest.fixture(scope="module")
def ranges(points):
    """Return ranges whose bounds often equal a row's timestamp; some are empty or reversed."""
    rng = Random(6)
    bounds = [
        minute(-9999),
        minute(60),
        minute(9999),
        *[row[1] for row in rng.sample(points, 12)],
    ]
    limits = [None, None, -1, 0, 1, 63, 64, 65, 1000]
    return [
        (n, rng.choice([1, 1, 1, 2, 3]), *rng.choices(bounds, k=2), rng.choice(limits))
        for n in range(150)
    ]


def inside(points, key, start, end):
    return [row for row in points if row[0] == key and start <= row[1] < end]


def test_range_join(spark, points, ranges):
    points_df = make_dataframe(spark, POINT_SCHEMA, points)
    joined_df = range_join(
        points_df, make_dataframe(spark, RANGE_SCHEMA, ranges), ["key"], in_range()
    )
    expected = [
        (range_row[0], row[1])
        for range_row in ranges
        for row in inside(points, *range_row[1:4])
    ]
    assert_same_rows(joined_df.select("id", "time"), expected)


def test_latest_in_range(spark, points, ranges):
    expected = [
        (range_id, rank, *row)
        for range_id, *span, limit in ranges
        for rank, row in enumerate(reversed(inside(points, *span)), 1)
        if limit is None or rank <= limit
    ]
    actual_df = latest_in_range(
        make_dataframe(spark, POINT_SCHEMA, points),
        make_dataframe(spark, RANGE_SCHEMA, ranges),
        ["key"],
        "id",
    )
    assert_same_rows(actual_df, expected)


def test_flatten_overlapping_ranges_keeps_smallest_label(spark):
    rng, ranges, expected = Random(7), [], []
    for key, count in ((1, 80), (2, 1)):
        starts = [rng.randrange(500) for _ in range(count)]
        spans = [(minute(n), minute(n + rng.choice([1, 3, 10, 90]))) for n in starts]
        labelled_ranges = [(rng.randrange(-50, 50), key, *span, None) for span in spans]
        ranges += labelled_ranges
        for start, end in pairwise(sorted({bound for span in spans for bound in span})):
            if labels := [
                row[0] for row in labelled_ranges if row[2] <= start < row[3]
            ]:
                expected.append((key, start, end, min(labels)))
    assert_same_rows(
        flatten_overlapping_ranges(
            make_dataframe(spark, RANGE_SCHEMA, ranges), "key", "id"
        ),
        expected,
    )


def test_running_sum_and_previous_value_carry_across_blocks(spark, points):
    *hot_key_rows, single_row = points
    values = [row[2] for row in hot_key_rows]
    expected = [
        (*row, *window_values)
        for row, *window_values in zip(
            hot_key_rows, accumulate(values), [None, *values]
        )
    ]
    running_sum_df = with_running_sum(
        make_dataframe(spark, POINT_SCHEMA, points),
        ["key"],
        ["time"],
        col("value"),
        "sum",
    )
    actual_df = with_previous(running_sum_df, ["key"], "time", "value", "before")
    assert_same_rows(actual_df, [*expected, (*single_row, 4, None)])


def test_as_of_join(spark, points):
    starts = sorted(
        {points[40][1], points[41][1], minute(1500), minute(1501), minute(9999)}
    )
    states = [(1, start, -index) for index, start in enumerate(starts)] + [
        (3, minute(0), None)
    ]
    expected = [
        (*row, *prior_states[-1][1:])
        for row in points
        if (
            prior_states := [
                state for state in states if state[0] == row[0] and state[1] <= row[1]
            ]
        )
    ]
    states_df = make_dataframe(spark, schema(key=LONG, since=TIME, label=LONG), states)
    assert_same_rows(
        as_of_join(
            make_dataframe(spark, POINT_SCHEMA, points), states_df, ["key"], "since"
        ),
        expected,
    )


def test_merge_spans(spark):
    rng, max_gap = Random(8), timedelta(minutes=5)
    starts = sorted(rng.choices(range(3200), k=250))
    spans = [
        (1, minute(n), minute(n + rng.choice([0, 0, 4, 9, 70])), 1) for n in starts
    ]
    spans += [(2, minute(0), minute(3000), 1), (2, minute(1700), minute(1701), 1)]
    expected = []
    for key, start, end, _ in spans:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    spans_df = make_dataframe(
        spark, schema(key=LONG, first_time=TIME, last_time=TIME, pieces=LONG), spans
    )
    assert_same_rows(
        merge_spans(spans_df, ["key"], max_gap, [F.sum("pieces").alias("pieces")]),
        expected,
    )


def test_percentiles_are_exact_for_groups_of_any_size(spark):
    rng = Random(9)
    groups = {
        1: [rng.gauss(0, 1e6) for _ in range(60_000)],
        2: [float(rng.choice([1, 1, 1, 2, 500])) for _ in range(3000)],
        3: [-0.0, 0.0, 1e300, -1e300],
        4: [7.0],
        5: [float(n) for n in range(100)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    expected = []
    for key, group in groups.items():
        percentiles = [
            sorted(group)[math.ceil(p * len(group) / 100) - 1] for p in (50, 95, 99)
        ]
        expected.append((key, len(group), *percentiles))
    values = make_dataframe(spark, schema(key=LONG, value=DOUBLE), rows).repartition(5)
    assert_same_rows(exact_percentiles(values, ["key"]), expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(10)
    chain = rng.sample(range(-60, 60), 120)
    edges = [*pairwise(chain), *[(900, n) for n in range(800, 850)]]
    edges += [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(70)]
    components = defaultdict(set)
    for edge in edges:
        merged = {*edge, *components[edge[0]], *components[edge[1]]}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    edges_df = make_dataframe(
        spark, schema(node=LONG, root=LONG), [(max(edge), min(edge)) for edge in edges]
    )
    assert_same_rows(find_connected_components(edges_df), expected)
