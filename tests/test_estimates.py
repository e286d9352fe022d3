"""Tests comparing sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import pytest

from gaugefold.plans.rollups.sketches import (
    approx_active_series,
    approx_arrival_delay,
    approx_percentile_cascade,
)
from tests.builders import at, sample, write_tables
from tests.compare import collect_sorted_rows, select

RANK_ERROR = 0.005


@pytest.fixture(scope="module", params=["odd", "typical", "crowded"])
def data_dir(request, folders, tmp_path_factory):
    """Return a dataset directory; "crowded" has groups far too large for sketches to be exact."""
    if request.param in folders:
        return folders[request.param]
    rng, samples = Random(11), []
    for step in range(60_000):
        time = at("2024-12-30") + timedelta(seconds=5 * step)
        written_at = time + timedelta(seconds=rng.paretovariate(1))
        value = rng.lognormvariate(step / 20_000, 2)
        samples.append(
            sample(time, value, rng.randrange(9000), step % 2, written=written_at)
        )
    projects = [(1, "most", list(range(8000))), (2, "rest", list(range(7000, 9000)))]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), raw_data=samples, projects=projects
    )


def assert_within_rank_error(sorted_values, estimates):
    assert (
        sorted_values[0]
        <= estimates[0]
        <= estimates[1]
        <= estimates[2]
        <= sorted_values[-1]
    )
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        assert (
            bisect_left(sorted_values, estimate) / len(sorted_values)
            <= quantile + RANK_ERROR
        )
        assert (
            bisect_right(sorted_values, estimate) / len(sorted_values)
            >= quantile - RANK_ERROR
        )


def test_percentiles_at_every_grain(spark, data_dir):
    exact = select(
        """
        SELECT project_id, parameter_id, tag, date_trunc(unit, time), list(value ORDER BY value)
        FROM finite_samples JOIN owners USING (instance_id), grains
        WHERE tag <> '1h'
        GROUP BY ALL
        """,
        data_dir,
    )
    estimated = collect_sorted_rows(approx_percentile_cascade(spark, data_dir))
    for row, (*key, values) in zip(estimated, exact, strict=True):
        assert row[:5] == (*key, len(values))
        assert_within_rank_error(values, row[5:])


def test_arrival_delays(spark, data_dir):
    exact = select(
        """
        SELECT project_id, written_at::DATE,
               list_sort(list((epoch_us(written_at) - epoch_us(time)) / 1e6))
        FROM raw_data JOIN owners USING (instance_id)
        WHERE time_period = '1m'
        GROUP BY ALL
        """,
        data_dir,
    )
    estimated = collect_sorted_rows(approx_arrival_delay(spark, data_dir))
    for row, (*key, delays) in zip(estimated, exact, strict=True):
        assert row[:4] == (*key, len(delays), delays[-1])
        assert_within_rank_error(delays, row[4:])


def test_active_instances_and_series(spark, data_dir):
    exact = select(
        """
        SELECT tag, date_trunc(unit, time), count(*),
               count(DISTINCT instance_id), count(DISTINCT (instance_id, parameter_id))
        FROM raw_data, grains
        GROUP BY ALL
        """,
        data_dir,
    )
    for row, expected in zip(
        collect_sorted_rows(approx_active_series(spark, data_dir)), exact, strict=True
    ):
        assert row[:3] == expected[:3] and min(row[3:]) >= 1
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
