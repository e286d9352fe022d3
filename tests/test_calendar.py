"""Tests for time bucket arithmetic in Python and Spark, independent of the session time zone."""

from calendar import monthrange
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugefold.functions.clock import (
    TimeRange,
    in_any_range,
    ntz_to_timestamp,
    timestamp_to_ntz,
)
from gaugefold.functions.grains import DAY, GRAINS, HOUR, MONTH, WEEK, YEAR
from gaugefold.schemas import TIME, schema
from tests.builders import at, make_dataframe
from tests.compare import assert_same_rows

# Leap days, weeks spanning month and year boundaries, pre-epoch times, and DST gaps and overlaps.
TIMESTAMPS = [
    at(text)
    for text in (
        "1582-10-10 12:00",
        "1900-02-28 23:59:59.999999",
        "1969-12-31 23:59:59.5",
        "2015-03-30",
        "2015-04-05 23:59",
        "2024-02-29 13:07:01",
        "2024-03-10 02:30",
        "2024-11-03 01:30",
        "2025-01-01",
    )
]


@pytest.fixture(scope="module")
def moments(spark_abroad):
    return make_dataframe(
        spark_abroad, schema(time=TIME), [(timestamp,) for timestamp in TIMESTAMPS]
    )


@pytest.mark.parametrize(
    ("grain", "back", "expected"),
    [
        (HOUR, 1, "2025-01-02 09:00"),
        (HOUR, 9600, "2023-11-29 10:00"),
        (DAY, 1, "2025-01-01"),
        (WEEK, 0, "2024-12-30"),
        (WEEK, 1, "2024-12-23"),
        (MONTH, 1, "2024-12-01"),
        (MONTH, 13, "2023-12-01"),
        (YEAR, 1, "2024-01-01"),
    ],
)
def test_cutoffs(grain, back, expected):
    assert grain.floor(at("2025-01-02 10:20"), back) == at(expected)
    assert grain.floor(at("2025-01-02 00:20-10:00"), back) == at(expected)


@settings(database=None, derandomize=True)
@given(st.datetimes(datetime(100, 1, 1), datetime(9900, 1, 1)), st.sampled_from(GRAINS))
def test_buckets_have_no_gaps_or_overlaps(timestamp, grain):
    start = grain.floor(timestamp)
    next_start = grain.floor(timestamp, back=-1)
    last_instant = next_start - timedelta(microseconds=1)
    assert start <= timestamp < next_start
    assert grain.floor(start) == grain.floor(last_instant) == start
    assert grain.days_around(timestamp.date()) == (start.date(), last_instant.date())


@pytest.mark.parametrize("grain", GRAINS, ids=lambda grain: grain.unit)
def test_spark_expressions_match_python(moments, grain):
    start = grain.start("time")
    expected = [
        (
            timestamp,
            grain.floor(timestamp),
            grain.floor(timestamp, back=-1),
            grain.children or monthrange(timestamp.year, timestamp.month)[1],
        )
        for timestamp in TIMESTAMPS
    ]
    columns = [start, grain.end(start), grain.divisor(start)]
    assert_same_rows(moments.select("time", *columns), expected)


def test_ntz_round_trips_through_zoned_timestamp(moments):
    assert_same_rows(
        moments.select(timestamp_to_ntz(ntz_to_timestamp("time"))), moments
    )


def test_ranges_include_start_unless_strict_and_exclude_end(moments):
    first, second, third = TIMESTAMPS[3:6]
    assert_same_rows(
        moments.filter(TimeRange(first, third).holds()), [(first,), (second,)]
    )
    assert_same_rows(
        moments.filter(TimeRange(first, third, strict=True).holds()), [(second,)]
    )
    in_either_range = in_any_range(
        [TimeRange(until=TIMESTAMPS[1]), TimeRange(TIMESTAMPS[-1])]
    )
    assert_same_rows(
        moments.filter(in_either_range), [(TIMESTAMPS[0],), (TIMESTAMPS[-1],)]
    )
    assert TimeRange(first, at("2015-04-02")).days == (
        date(2015, 3, 30),
        date(2015, 4, 1),
    )
