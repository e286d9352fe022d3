"""Test the physical plan properties that determine how jobs scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from gaugefold.defaults import AS_OF
from gaugefold.functions.grains import HOUR
from gaugefold.operators import joins
from gaugefold.operators.rollup import build_hour_cells
from gaugefold.plans.maintenance import run_log
from gaugefold.plans.maintenance.backfill import rollup_cascade
from gaugefold.plans.maintenance.refresh import STRICT_POLICY
from gaugefold.plans.metadata import history
from gaugefold.plans.quality import audits, coverage, outages, sensors
from gaugefold.plans.reports import peaks, usage
from gaugefold.plans.rollups import sketches, spread, variants
from gaugefold.plans.serving import reads, status
from gaugefold.sources.tables import (
    CELLS,
    PROJECTS,
    SAMPLES,
    Store,
    read_tables,
    create_working_store,
)
from tests.builders import at, cell, sample, write_tables
from tests.compare import get_physical_plan


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session whose plans show untruncated scan metadata."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture(scope="module")
def large_fleet(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture
def stages(monkeypatch):
    """Return a function that concatenates the physical plans of all intermediate writes and a result."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(self, df):
        plans.append(get_physical_plan(df))
        original_init(self, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    return lambda result_df: "".join(plans) + get_physical_plan(result_df)


def test_hourly_rollup_pushes_down_filters_and_aggregates_before_join(verbose, folders):
    samples_df, projects_df = read_tables(
        verbose, folders["typical"], SAMPLES, PROJECTS
    )
    plan = get_physical_plan(
        build_hour_cells(
            samples_df.filter(STRICT_POLICY.window(HOUR, AS_OF).holds()), projects_df
        )
    )
    scan = next(line for line in plan.splitlines() if "raw_data" in line)
    assert (
        "GreaterThan(time,2025-01-02T09:00)" in scan
        and "EqualTo(time_period,1m)" in scan
    )
    assert "written_at" not in scan
    assert plan.index("Join") < plan.index("partial_sum") < plan.index("raw_data")


@pytest.mark.parametrize(
    "query",
    [rollup_cascade, variants.observed_average_cascade, sketches.approx_active_series],
)
def test_all_five_grains_use_single_scan(verbose, folders, query):
    cells_df = query(verbose, folders["typical"])
    cells_df.collect()
    assert len(re.findall("FileScan.*raw_data", get_physical_plan(cells_df))) == 1


def test_concurrent_peak_aggregates_per_series_and_hour_before_owner_join(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_with_owner = peaks.with_owner
    monkeypatch.setattr(
        peaks,
        "with_owner",
        lambda df, projects_df: row_counts.append(df.count())
        or original_with_owner(df, projects_df),
    )
    times = [at("2025-01-02") + timedelta(minutes=n) for n in range(120)]
    samples = [
        sample(time, float(time.minute), instance)
        for time in times
        for instance in (1, 2)
    ]
    data_dir = write_tables(tmp_path, raw_data=samples, projects=[(1, "", [1, 2])])
    [daily_peak] = peaks.project_concurrent_peak(spark, data_dir).collect()
    assert daily_peak[3:] == (118.0, 118.0, 2, 120)
    assert max(row_counts) == 4


def test_owner_lookup_is_broadcast_only_below_threshold(spark, large_fleet, folders):
    for session, expect_broadcast in ((spark, True), (large_fleet, False)):
        hourly_df = build_hour_cells(
            *read_tables(session, folders["typical"], SAMPLES, PROJECTS)
        )
        assert ("BroadcastHashJoin" in get_physical_plan(hourly_df)) == expect_broadcast


def test_layered_table_lookup_filters_before_shuffle(spark, folders):
    cells_table = create_working_store(spark, folders["odd"], CELLS).table(CELLS)
    upserted_df = cells_table.upsert(cells_table.read().filter("instance_id = 4")).rows
    plan = get_physical_plan(
        cells_table.read(only=lambda df: df.join(upserted_df, list(CELLS.key), "semi"))
    )
    assert plan.index("Window") < plan.index("Exchange") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "query",
    [
        audits.hierarchy_audit,
        audits.hour_reconcile,
        coverage.coverage_hour,
        coverage.sample_gaps,
        history.owner_at_time_rollup,
        outages.shared_silences,
        peaks.peak_drilldown,
        peaks.project_concurrent_peak,
        reads.chart_downsample,
        reads.range_summary,
        reads.series_range_read,
        sensors.stuck_sensor_runs,
        spread.spread_cascade,
        status.latest_readings,
        usage.sustained_monthly_load,
        variants.gap_filled_hours,
    ],
)
def test_no_stage_relies_on_small_input(
    large_fleet, folders, stages, monkeypatch, query
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    plans = stages(query(large_fleet, folders["odd"]))
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plans)


@pytest.mark.parametrize("query", [rollup_cascade, peaks.project_concurrent_peak])
def test_skewed_instance_is_split_across_partitions(spark, tmp_path, query):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 8,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    samples = [sample("2025-01-02", 1.0, 0, parameter) for parameter in range(9000)]
    samples += [sample("2025-01-02", 1.0, instance) for instance in range(1, 100)]
    data_dir = write_tables(
        tmp_path, raw_data=samples, projects=[(1, "", list(range(100)))]
    )
    result_df = query(session, data_dir)
    result_df.toArrow()
    assert re.search(
        r"Join\(skew=true\) \[_not_instance_id", get_physical_plan(result_df)
    )
    hourly_df = build_hour_cells(*read_tables(session, data_dir, SAMPLES, PROJECTS))
    assignments = hourly_df.selectExpr(
        "instance_id", "parameter_id", "spark_partition_id()"
    ).collect()
    assert (
        len(
            {partition_id for instance, _, partition_id in assignments if instance == 0}
        )
        > 2
    )


@pytest.mark.parametrize("query", [run_log.scheduled_hour_runs, run_log.missed_samples])
def test_run_log_uses_broadcast_join_and_scans_samples_once(
    large_fleet, folders, stages, query
):
    plans = stages(query(large_fleet, folders["odd"]))
    assert len(re.findall("FileScan.*raw_data", plans)) == 1
    assert re.search(r"BroadcastHashJoin \[hour", plans)


@pytest.mark.parametrize(
    "query", [reads.series_range_read, reads.range_summary, reads.chart_downsample]
)
def test_single_day_request_prunes_partitions_and_filters_series_before_shuffle(
    large_fleet, tmp_path, stages, query
):
    times = [f"2025-01-0{day} 08:00" for day in (1, 2, 3)]
    request_params = (at("2025-01-02 06:00"), at("2025-01-03"), None)
    data_dir = write_tables(
        tmp_path,
        raw_data=[sample(time, 1.0) for time in times],
        aggregated_data=[cell(time, "1h", 1.0, 1.0, 1.0, 1.0) for time in times],
        read_requests=[
            (n, 1, 1, 1, period, *request_params)
            for n, period in enumerate(["1m", "1h"])
        ],
    )
    Store(large_fleet, data_dir).adopt(SAMPLES, CELLS)
    result_df = query(large_fleet, data_dir)
    plans = stages(result_df)
    assert not result_df.isEmpty() and set(re.findall(r"/slice=([\d-]+)", plans)) == {
        "2025-01-02"
    }
    filtered_scans = re.findall(
        r"BroadcastHash.*LeftSemi.*\n(?:(?!.*Exchange).*\n)*?.*/slice=", plans
    )
    assert len(filtered_scans) == plans.count("/slice=")
