"""Tests that repairs never overwrite a cell with an aggregate of incomplete source data."""

from datetime import timedelta

from gaugefold.plans.maintenance.backfill import build_hierarchy, rebuild_all
from gaugefold.plans.maintenance.history import HELD_CELLS
from gaugefold.plans.maintenance.housekeeping import reassign_cells
from gaugefold.plans.maintenance.refresh import run_cycle
from gaugefold.plans.maintenance.repair import (
    repair_stale_hours,
    stale_hour_repair,
    write_and_repair,
)
from gaugefold.plans.maintenance.retention import expire_hours, expire_samples
from gaugefold.plans.metadata.catalog import publish_snapshot
from gaugefold.schemas import CELL, CELL_KEY, SAMPLE, WRITE
from gaugefold.sources.tables import CELLS, PROJECTS, read_table
from gaugefold.streaming.hours import CASCADE
from tests.builders import at, cell, make_dataframe, sample, write_file
from tests.compare import assert_same_rows

NOW = at("2025-01-02 10:20")
LAB_PROJECTS = [(1, "lab", [1])]


def write(store, *samples):
    write_and_repair(
        store,
        make_dataframe(
            store.spark, WRITE, [(n, *row) for n, row in enumerate(samples)]
        ),
    )


def collect_parent_sums(cells_df):
    return dict(
        cells_df.filter("time_period <> '1h'")
        .select("time_period", "sum_value")
        .collect()
    )


def everywhere(total):
    return dict.fromkeys(["1d", "1w", "1M", "1Y"], total)


def test_late_writes_and_corrections_restore_expired_hours_from_archive(new_store):
    samples = [
        sample(at("2024-12-02") + timedelta(minutes=30 * n), 10.0) for n in range(24)
    ]
    store = new_store(raw_data=samples, projects=LAB_PROJECTS)
    rebuild_all(store)
    for time, value, total in [
        ("2024-12-02 08:01", 1.0, 241.0),
        ("2024-12-02 09:00", 4.0, 235.0),
    ]:
        expire_samples(store, NOW)
        expire_hours(store, NOW)
        write(store, sample(time, value, written=NOW))
        assert collect_parent_sums(store.read(CELLS)) == everywhere(total)
    assert_same_rows(
        store.read(CELLS), build_hierarchy(store.all_samples(), store.read(PROJECTS))
    )
    assert store.read(HELD_CELLS).isEmpty()


def test_cells_with_missing_source_data_are_preserved_and_reported(spark, new_store):
    historical_cells = [
        cell("2024-11-05 08:00", "1h", 10.0, 10.0, 10.0, 600.0),
        cell("2024-10-01", "1d", 10.0, 10.0, 1 / 6, 240.0),
        cell("2024-01-01", "1Y", 10.0, 10.0, 0.1, 50_000.0),
    ]
    store = new_store(aggregated_data=historical_cells, projects=LAB_PROJECTS)
    store.adopt(CELLS)
    for _ in range(2):
        write(
            store,
            *[sample(f"2024-{day} 08:30", 1.0) for day in ("11-05", "10-01", "12-27")],
        )
    recomputed_df = store.read(CELLS).subtract(
        make_dataframe(spark, CELL, historical_cells)
    )
    assert collect_parent_sums(recomputed_df) == dict.fromkeys(["1d", "1w", "1M"], 1.0)
    assert store.read(CELLS).count() == recomputed_df.count() + len(historical_cells)
    held_df = store.read(HELD_CELLS).select("time", "time_period", "sum_value")
    assert_same_rows(held_df, [(*row[3:5], 1.0) for row in historical_cells])

    # Once the missing month is imported, the next repair recomputes the year and clears its hold.
    store.table(CELLS).upsert(
        make_dataframe(
            spark, CELL, [cell("2024-01-01", "1M", *historical_cells[2][5:])]
        )
    )
    write(store, sample("2024-12-27 08:31", 1.0))
    assert collect_parent_sums(store.read(CELLS))["1Y"] == 50_002.0
    assert store.read(HELD_CELLS).count() == 2


def test_stale_parent_cell_is_recomputed(new_store):
    stale_cells = [cell("2025-01-02", "1d", 6.0, 6.0, 1 / 240, 6.0)]
    samples = [sample(f"2025-01-02 0{hour}:00", 6.0) for hour in (7, 8)]
    store = new_store(
        raw_data=samples, aggregated_data=stale_cells, projects=LAB_PROJECTS
    )
    store.adopt(CELLS)
    assert collect_parent_sums(repair_stale_hours(store, NOW).rows) == everywhere(12.0)


def test_repair_does_not_replace_cells_with_partial_aggregates(spark, folders):
    stored_df = read_table(spark, folders["typical"], CELLS).withColumnRenamed(
        "sum_value", "was"
    )
    parents_df = stale_hour_repair(spark, folders["typical"]).filter(
        "time_period <> '1h'"
    )
    # Mixed-sign sums may cancel as hours are added, so only same-sign cells reveal data loss.
    joined_df = parents_df.filter("min_value >= 0 OR max_value <= 0").join(
        stored_df, list(CELL_KEY)
    )
    assert (
        not joined_df.isEmpty()
        and joined_df.filter("abs(sum_value) < nanvl(abs(was), 0) / 2").isEmpty()
    )


def test_streamed_sample_is_aggregated_with_stored_samples_of_same_hour(
    new_store, tmp_path
):
    stored_samples = [
        sample(f"2025-01-02 09:{minute:02}", 10.0) for minute in range(59)
    ]
    store = new_store(raw_data=stored_samples, projects=LAB_PROJECTS)
    rebuild_all(store)
    write_file(tmp_path / "0.parquet", SAMPLE, [sample("2025-01-02 09:59", 1.0)])
    store.adopt(*CASCADE.continues)
    CASCADE.start(store, tmp_path).awaitTermination()
    assert_same_rows(store.read(CELLS).select("sum_value"), [(591.0,)] * 5)


def test_reassignment_merges_parent_cells_of_both_projects(spark, new_store):
    samples = [sample(f"2025-01-02 0{hour}:30", 10.0) for hour in range(10)]
    store = new_store(
        raw_data=samples, projects=LAB_PROJECTS, project_changes=[(1, 0, 1, "add", NOW)]
    )
    rebuild_all(store)
    publish_snapshot(store)
    run_cycle(store, NOW)
    # Both projects also have a yearly cell with no monthly cells; the more complete must be kept.
    yearly_cells = [
        cell("2023-01-01", "1Y", 1.0, 1.0, 1.0, total, n)
        for n, total in enumerate([2.0, 90.0])
    ]
    store.table(CELLS).upsert(make_dataframe(spark, CELL, yearly_cells))
    reassign_cells(store)
    recent_df = store.read(CELLS).filter("year(time) > 2023")
    assert collect_parent_sums(recent_df) == everywhere(100.0)
    assert_same_rows(
        recent_df, build_hierarchy(store.all_samples(), store.read(PROJECTS))
    )
    assert_same_rows(
        store.read(CELLS).filter("year(time) = 2023"), [(0, *yearly_cells[1][1:])]
    )
