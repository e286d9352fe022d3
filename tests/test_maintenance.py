"""Maintenance jobs are idempotent, recover from interruptions, and report the records they skip."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from gaugefold.functions.clock import TimeRange
from gaugefold.functions.grains import DAY, HOUR, WEEK
from gaugefold.plans.ingest.writes import REJECTED_WRITES, apply_writes, ingest_minutes
from gaugefold.plans.maintenance.backfill import build_hierarchy, rebuild_all
from gaugefold.plans.maintenance.housekeeping import clean_cells, reassign_cells
from gaugefold.plans.maintenance.refresh import (
    INCLUSIVE_POLICY,
    ORPHAN_HOURS,
    STRICT_POLICY,
    OrphanSamplesError,
    RefreshPolicy,
    refresh_grain,
    run_cycle,
)
from gaugefold.plans.maintenance.repair import (
    backfill_orphans,
    backfill_missed_hours,
    repair_after_writes,
    repair_stale_hours,
)
from gaugefold.plans.maintenance.retention import expire_samples
from gaugefold.plans.maintenance.run_log import find_outages, log_runs
from gaugefold.plans.metadata.catalog import publish_snapshot
from gaugefold.plans.quality.sensors import INVALID_SAMPLES, roll_up_valid_readings
from gaugefold.schemas import SAMPLE
from gaugefold.sources.tables import (
    CELLS,
    PROJECTS,
    RUNS,
    SAMPLE_ARCHIVE,
    SAMPLES,
    WRITES,
)
from tests.builders import NAN, at, cell, sample
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows

NOW = at("2025-01-02 10:20")
LAB_PROJECTS = [(1, "lab", [1, 2])]
# Two instances, sampled every 20 minutes starting at the hourly task's cutoff.
RECENT_SAMPLES = [
    sample(
        at("2025-01-02 09:00") + timedelta(minutes=20 * step),
        float(step + instance),
        instance,
    )
    for step in range(5)
    for instance in (1, 2)
]


def build_hierarchy_from_store(store):
    return build_hierarchy(store.read(SAMPLES), store.read(PROJECTS))


def test_interrupted_cycle_can_be_rerun_idempotently(new_store, stop_at_commit):
    store = new_store(raw_data=RECENT_SAMPLES, projects=LAB_PROJECTS)
    with stop_at_commit(4):
        run_cycle(store, NOW)
    assert_same_rows(
        store.read(CELLS).select("time_period").distinct(), [("1h",), ("1d",)]
    )
    expected = collect_sorted_rows(build_hierarchy_from_store(store))
    for _ in range(2):
        run_cycle(store, NOW)
        assert_same_rows(store.read(CELLS), expected)


@pytest.mark.parametrize(
    ("policy", "total"), [(INCLUSIVE_POLICY, 6.0), (STRICT_POLICY, 5.0)]
)
def test_only_strict_policy_excludes_sample_at_cutoff(new_store, policy, total):
    store = new_store(raw_data=RECENT_SAMPLES, projects=LAB_PROJECTS)
    hourly_df = refresh_grain(store, HOUR, policy.window(HOUR, NOW)).rows
    assert (
        hourly_df.filter("instance_id = 1 AND hour(time) = 9").first().sum_value
        == total
    )


def test_only_inclusive_policy_reprocesses_previous_week():
    assert INCLUSIVE_POLICY.window(WEEK, NOW) == TimeRange(at("2024-12-23"))
    assert STRICT_POLICY.window(WEEK, NOW) == TimeRange(at("2024-12-30"), strict=True)


def test_fail_on_orphans_reports_orphans_and_aborts_cycle(new_store):
    store = new_store(raw_data=RECENT_SAMPLES, projects=[(1, "lab", [1])])
    with pytest.raises(OrphanSamplesError):
        run_cycle(store, NOW, RefreshPolicy(fail_on_orphans=True))
    assert not store.table(CELLS).exists()
    assert_same_rows(
        store.read(ORPHAN_HOURS),
        [(2, 1, at("2025-01-02 09:00"), 3), (2, 1, at("2025-01-02 10:00"), 2)],
    )


def test_refresh_uses_latest_published_snapshot(new_store):
    store = new_store(
        raw_data=RECENT_SAMPLES,
        projects=LAB_PROJECTS,
        project_changes=[(1, 0, 2, "add", NOW)],
    )
    publish_snapshot(store)
    hourly_df = refresh_grain(store, HOUR, INCLUSIVE_POLICY.window(HOUR, NOW)).rows
    assert_same_rows(
        hourly_df.select("instance_id", "project_id").distinct(), [(1, 1), (2, 0)]
    )


def test_incremental_repair_matches_full_rebuild(new_store):
    correction = (1, *sample("2025-01-02 09:40", -5.0, written=NOW))
    late_write = (2, *sample("2024-12-31 23:59", 7.0, written=NOW))
    stale_write = (3, *sample("2025-01-02 10:00", 99.0, written="2025-01-02 09:00"))
    store = new_store(
        raw_data=RECENT_SAMPLES,
        projects=LAB_PROJECTS,
        raw_writes=[correction, late_write, stale_write, late_write],
    )
    store.adopt(SAMPLES)
    rebuild_all(store)
    repaired_df = repair_after_writes(
        store, apply_writes(store, store.read(WRITES)).rows
    ).rows
    assert_same_rows(repaired_df.select("instance_id").distinct(), [(1,)])
    assert_same_rows(store.read(CELLS), build_hierarchy_from_store(store))


def test_late_write_is_merged_with_archived_samples_of_same_hour(new_store):
    archived = [sample("2024-12-20 08:00", 5.0), sample("2024-12-20 08:01", 99.0)]
    correction = (1, *sample("2024-12-20 08:01", 1.0, written=NOW))
    store = new_store(
        raw_data=[*archived, sample(NOW, None)],
        projects=LAB_PROJECTS,
        raw_writes=[correction],
    )
    expire_samples(store, NOW)
    applied = apply_writes(store, store.read(WRITES))
    expected = [cell("2024-12-20 08:00", "1h", 5.0, 1.0, 0.1, 6.0)]
    for write_result in (
        repair_after_writes(store, applied.rows),
        backfill_missed_hours(store, NOW),
        refresh_grain(store, HOUR, TimeRange()),
    ):
        assert_same_rows(write_result.rows.filter("time_period = '1h'"), expected)
    assert "Window" not in get_physical_plan(store.all_samples([TimeRange(NOW).days]))


def test_repair_rewrites_only_stale_hours(new_store):
    store = new_store(raw_data=RECENT_SAMPLES, projects=LAB_PROJECTS)
    rebuild_all(store)
    hour_9_df = store.read(CELLS, HOUR).filter("hour(time) = 9")
    cells_table = store.table(CELLS)
    assert repair_stale_hours(store, NOW).is_empty
    cells_table.upsert(
        hour_9_df.filter("instance_id = 1").withColumn("max_value", lit(NAN)),
        remove=hour_9_df.filter("instance_id = 2"),
    )
    assert_same_rows(
        repair_stale_hours(store, NOW).rows.filter("time_period = '1h'"), hour_9_df
    )
    assert_same_rows(cells_table.read(), build_hierarchy_from_store(store))


def test_orphan_hours_stay_reported_until_backfilled(new_store, stop_at_commit):
    store = new_store(
        raw_data=[*RECENT_SAMPLES, sample(NOW, 1.0, instance=3)],
        projects=[(1, "lab", [1])],
        project_changes=[(1, 4, 2, "add", NOW)],
    )
    rebuild_all(store)
    publish_snapshot(store)
    with stop_at_commit(1):
        backfill_orphans(store)
    assert store.read(ORPHAN_HOURS).count() == 3
    backfill_orphans(store)
    assert_same_rows(store.read(CELLS), build_hierarchy_from_store(store))
    assert_same_rows(store.read(ORPHAN_HOURS), [(3, 1, at("2025-01-02 10:00"), 1)])


def test_ingest_quarantines_each_rejected_write_once_with_reason(new_store):
    time = "2025-01-02 10:00:30"
    rejected_by_reason = {
        "missing_instance_id": sample(time, 1.0, instance=None),
        "not_a_minute_reading": sample(time, 1.0, period="1M"),
        "series_not_catalogued": sample(time, 1.0, parameter=2),
    }
    writes = [
        (n, *row)
        for n, row in enumerate([*rejected_by_reason.values(), sample(time, None)])
    ]
    store = new_store(
        raw_writes=writes * 2,
        projects=LAB_PROJECTS,
        instances=[(1, "web", [1, 2])],
        metric_parameters=[(1, "cpu", "percent", 0.0, 100.0)],
    )
    for _ in range(2):
        ingest_minutes(store, store.read(WRITES))
    assert_same_rows(
        store.read(REJECTED_WRITES).select("write_id", "reason"),
        enumerate(rejected_by_reason),
    )
    accepted = sample("2025-01-02 10:00", None, written=time)
    assert_same_rows(store.read(SAMPLES).select(SAMPLE.names), [accepted])


def test_invalid_readings_are_quarantined_with_reason(new_store):
    values = [0.0, 100.0, -0.5, 100.5, NAN, None]
    store = new_store(
        raw_data=[
            sample(f"2025-01-02 10:0{n}", value) for n, value in enumerate(values)
        ],
        metric_parameters=[(1, "cpu", "percent", 0.0, 100.0)],
    )
    roll_up_valid_readings(store)
    assert_same_rows(
        store.read(INVALID_SAMPLES).select("reason", "value"),
        [("low", -0.5), ("high", 100.5), ("unreadable", NAN), ("unreadable", None)],
    )


@pytest.mark.parametrize(
    ("commit", "adopted"), [(1, True), (2, True), (3, True), (3, False)]
)
def test_interrupted_retention_loses_no_samples(
    new_store, stop_at_commit, commit, adopted
):
    expired = [
        sample("2024-12-25 23:59", 6.0),
        sample("2024-12-20 08:00", None, period="5m"),
    ]
    retained = [sample("2024-12-26 00:00", 1.0)]
    store = new_store(raw_data=expired + retained, projects=LAB_PROJECTS)
    if adopted:
        store.adopt(SAMPLES)
    with stop_at_commit(commit):
        expire_samples(store, NOW)
    assert_same_rows(store.read(SAMPLES).select(SAMPLE.names), expired + retained)
    expire_samples(store, NOW)
    assert_same_rows(store.read(SAMPLES).select(SAMPLE.names), retained)
    assert_same_rows(store.read(SAMPLE_ARCHIVE).select(SAMPLE.names), expired)
    assert_same_rows(
        store.read(CELLS), [cell("2024-12-25 23:00", "1h", 6.0, 6.0, 0.1, 6.0)]
    )


def test_housekeeping_is_idempotent(new_store):
    existing_cells = [
        cell("2025-01-01 10:00", "1h", 9.0, 1.0, 5.0, 30.0, project=7),
        cell("2025-01-01 10:00:20", "1h", 8.0, 1.0, 1.0, 60.0, project=1),
        cell("2025-01-01 11:00:20", "1h", 7.0, 1.0, 1.0, 60.0, project=1),
    ]
    store = new_store(aggregated_data=existing_cells, projects=LAB_PROJECTS)
    store.adopt(CELLS)
    assert reassign_cells(store).count() == 1
    clean_cells(store)
    assert_same_rows(
        store.read(CELLS),
        [
            cell("2025-01-01 10:00", "1h", 9.0, 1.0, 0.5, 30.0),
            cell("2025-01-01 11:00", "1h", 7.0, 1.0, 1.0, 60.0),
        ],
    )
    assert reassign_cells(store).isEmpty() and clean_cells(store).is_empty


def test_logged_runs_cover_hours_within_their_lag(new_store):
    store = new_store()
    for start_time, lag in (("03:00", 1), ("08:10", 3), ("08:10", 3)):
        log_runs(store, {HOUR: lag, DAY: 1}, at(f"2025-01-02 {start_time}"), NOW)
    assert store.read(RUNS).count() == 4
    outages = find_outages(
        store.read(RUNS), TimeRange(at("2025-01-02"), at("2025-01-02 10:00"))
    )
    assert [(outage.since.hour, outage.until.hour) for outage in outages] == [
        (0, 2),
        (3, 5),
        (8, 10),
    ]
