"""Targeted repairs: recompute selected hours and only their ancestor cells.

The hours and their ancestors are committed atomically, so a reader never sees a repaired hour
with a stale day, and an interrupted run can safely be retried.

Repairs preserve history: the expired hours of an affected day are rebuilt from its samples, and a
cell whose source data is permanently lost is left unchanged (``held``; see ``history``). With
``keep_history`` disabled, every affected cell is recomputed from its remaining source data.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from gaugefold.defaults import AS_OF, LOOKBACK_DAYS
from gaugefold.functions.clock import (
    ONE_DAY,
    ONE_HOUR,
    TimeRange,
    in_any_range,
    tumbling_window_start,
)
from gaugefold.functions.grains import (
    DAY,
    ENCLOSING_GRAIN,
    HOUR,
    MONTH,
    WEEK,
    YEAR,
    Grain,
    by_grain,
)
from gaugefold.functions.measures import exceeds_source_measures
from gaugefold.operators.joins import split_by_keys
from gaugefold.operators.latest import latest_of_few, latest_per_key
from gaugefold.operators.membership import with_owner
from gaugefold.operators.rollup import (
    as_cells,
    build_hour_cells,
    aggregate_hourly,
    propagate_changes,
)
from gaugefold.operators.selection import (
    collect_distinct_days,
    filter_minute_rows,
    filter_minute_samples,
)
from gaugefold.plans.ingest.writes import accept_writes
from gaugefold.plans.maintenance.history import HELD_CELLS, report_held_cells
from gaugefold.plans.maintenance.refresh import ORPHAN_HOURS, report_orphans
from gaugefold.plans.maintenance.retention import SAMPLE_RETENTION_DAYS
from gaugefold.plans.maintenance.run_log import find_outages
from gaugefold.plans.metadata.catalog import publish_snapshot
from gaugefold.plans.quality.audits import find_missing_or_stale_cells
from gaugefold.schemas import CELL, CELL_KEY, MEASURES, PROJECT_SERIES_KEY, SERIES_KEY
from gaugefold.sources.keyed_table import BatchId, KeyedTable, WriteResult
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import (
    CELLS,
    PROJECTS,
    RUNS,
    SAMPLES,
    WRITES,
    Store,
    create_working_store,
)


class AffectedHours(NamedTuple):
    """Hours affected by a batch of writes: their dates, existing samples and updated totals."""

    days: list[date]
    samples: DataFrame
    totals: DataFrame


def _read_ancestors_and_children(
    cell_table: KeyedTable, hours: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Read the stored ancestors of ``hours``, which fall on ``days``, and all their children."""
    # Look up stored cells by enclosing bucket: the hours of an affected day, the days of the one
    # or two months that its week overlaps, and the months of its year.
    week_start = WEEK.first_day("time")
    enclosing_grain = {WEEK: WEEK, YEAR: YEAR, **ENCLOSING_GRAIN}
    lookups = [
        (DAY, week_start),
        (DAY, week_start + 6),
        *[(g, "time") for g in (HOUR, WEEK, MONTH, YEAR)],
    ]
    buckets = [
        struct(
            lit(grain.tag).alias("time_period"),
            enclosing_grain[grain].start(day).alias("around"),
        )
        for grain, day in lookups
    ]
    affected_days = hours.select(
        *PROJECT_SERIES_KEY, DAY.start("time").alias("time")
    ).distinct()
    affected_buckets = affected_days.select(*PROJECT_SERIES_KEY, inline(array(buckets)))
    bucket_start = by_grain(lambda grain: enclosing_grain[grain].start("time"))

    def filter_affected_buckets(df: DataFrame) -> DataFrame:
        matched = df.withColumn("around", bucket_start).join(
            affected_buckets, affected_buckets.columns, "semi"
        )
        return matched.drop("around")

    days_by_grain = {
        grain: enclosing_grain[grain].covering(days) for grain in enclosing_grain
    }
    days_by_grain[DAY] += days_by_grain[WEEK]
    return cell_table.read_grains(days_by_grain, only=filter_affected_buckets)


def upsert_with_parents(
    cell_table: KeyedTable,
    hours: DataFrame,
    days: Sequence[date],
    batch: BatchId | None = None,
) -> WriteResult:
    """Upsert hour cells for ``days`` together with their day, week, month and year rollups.

    Parents are recomputed from their existing children, so use this only on a store in which no
    children have expired. ``hours`` is evaluated several times.
    """
    parents = propagate_changes(
        hours, _read_ancestors_and_children(cell_table, hours, days), keep_history=False
    )
    return cell_table.upsert(hours.unionByName(parents.drop("held")), batch=batch)


def _recompute_expired_hours(
    store: Store, hours: DataFrame, stored_cells: DataFrame
) -> DataFrame:
    """Rebuild hour cells from samples for affected days that have a day cell but no hour cells."""

    def select_series_days(cells: DataFrame, grain: Grain) -> DataFrame:
        grain_cells = cells.filter(col("time_period") == grain.tag)
        return grain_cells.select(*PROJECT_SERIES_KEY, DAY.start("time").alias("time"))

    days_without_hours = (
        select_series_days(hours, HOUR)
        .intersect(select_series_days(stored_cells, DAY))
        .subtract(select_series_days(stored_cells, HOUR))
    )
    if not (days := collect_distinct_days(days_without_hours)):
        return stored_cells.limit(0)
    samples = read_affected_samples(store, days_without_hours, days, ONE_DAY)
    return materialize(build_hour_cells(samples, store.read(PROJECTS)))


def repair_hours(
    store: Store, hours: DataFrame, *, keep_history: bool = True
) -> WriteResult:
    """Upsert the given hour cells, except those flagged ``held``, and refresh their ancestors."""
    cell_table = store.cells()
    if "held" not in hours.columns:
        hours = hours.withColumn("held", lit(False))
    hours = materialize(hours)
    updated_hours = hours.filter("NOT held").select(*CELL.names)
    days = collect_distinct_days(hours)
    if not keep_history:
        return upsert_with_parents(cell_table, updated_hours, days)
    stored_cells = materialize(
        _read_ancestors_and_children(cell_table, updated_hours, days)
    )
    restored_hours = _recompute_expired_hours(store, updated_hours, stored_cells)
    parents = materialize(
        propagate_changes(
            updated_hours, stored_cells.unionByName(restored_hours), keep_history=True
        )
    )
    updated_cells = report_held_cells(store, hours.unionByName(parents))
    return cell_table.upsert(
        updated_cells.unionByName(restored_hours.join(hours, list(CELL_KEY), "anti"))
    )


def read_affected_samples(
    store: Store,
    series_times: DataFrame,
    days: Sequence[date],
    window_size: timedelta = ONE_HOUR,
) -> DataFrame:
    """Read the minute rows on ``days`` that match ``series_times`` by series and tumbling window."""
    window_start = tumbling_window_start("time", window_size).alias("start")
    affected_windows = series_times.select(*SERIES_KEY, window_start).distinct()

    def filter_affected_windows(df: DataFrame) -> DataFrame:
        matched = (
            filter_minute_rows(df)
            .select("*", window_start)
            .join(affected_windows, affected_windows.columns, "semi")
        )
        return matched.drop("start")

    return store.all_samples(DAY.covering(days), only=filter_affected_windows)


def recompute_upserted_hours(store: Store, upsert_result: WriteResult) -> DataFrame:
    """Recompute the cell and ``sample_count`` of each hour affected by an upsert of samples."""
    hourly_totals = aggregate_hourly(
        read_affected_samples(
            store, filter_minute_rows(upsert_result.rows), upsert_result.days
        )
    )
    return as_cells(
        with_owner(hourly_totals, store.read(PROJECTS)), HOUR, "sample_count"
    )


def _flag_hours_with_expired_samples(
    hours: DataFrame, previous_totals: DataFrame, stored_hours: DataFrame
) -> DataFrame:
    """Flag an hour as ``held`` if its stored cell was built from samples that no longer exist."""
    measures = struct(*MEASURES)
    is_incomplete = col("sample_count") < HOUR.children
    is_held = is_incomplete & exceeds_source_measures(
        col("own"), col("before"), measures
    )
    return (
        hours.join(
            stored_hours.select(*CELL_KEY, measures.alias("own")),
            list(CELL_KEY),
            "left",
        )
        .join(
            previous_totals.select(*SERIES_KEY, "time", measures.alias("before")),
            [*SERIES_KEY, "time"],
            "left",
        )
        .select(*CELL.names, is_held.alias("held"))
    )


def repair_after_writes(
    store: Store, writes: DataFrame, *, keep_history: bool = True
) -> WriteResult:
    """Update the cells to reflect accepted writes, which may be late data or corrections.

    An hour whose readings were all retracted gets null measures. The writes may already be in the
    sample table, but they then mask the readings they retracted, so an hour whose samples have
    expired is preserved only if it is already recorded as held.
    """
    latest_writes = materialize(
        latest_per_key(filter_minute_rows(writes), SAMPLES.key, SAMPLES.version)
    )
    return repair_after_deduplicated_writes(
        store, latest_writes, keep_history=keep_history
    )


def merge_hourly_totals(
    new_samples: DataFrame,
    stored_samples: DataFrame,
    stored_count: int,
    version: Sequence[str] = SAMPLES.version,
) -> DataFrame:
    """Aggregate new and stored samples by hour, using the latest version of each key.

    Only new samples that may match a stored key are shuffled; the rest are aggregated directly.
    """
    possible_updates, inserts = split_by_keys(
        new_samples, stored_samples, SAMPLES.key, stored_count
    )
    deduplicated = latest_of_few(
        stored_samples.unionByName(possible_updates), SAMPLES.key, version
    )
    return aggregate_hourly(deduplicated.unionByName(inserts))


def _compute_affected_hours(store: Store, writes: DataFrame) -> AffectedHours:
    days = collect_distinct_days(writes)
    new_samples = filter_minute_rows(writes).to(SAMPLES.schema)
    stored_samples = materialize(read_affected_samples(store, new_samples, days))
    return AffectedHours(
        days,
        stored_samples,
        merge_hourly_totals(new_samples, stored_samples, stored_samples.count()),
    )


def repair_after_deduplicated_writes(
    store: Store,
    writes: DataFrame,
    *,
    keep_history: bool = True,
    touched: AffectedHours | None = None,
) -> WriteResult:
    """Like ``repair_after_writes``, for writes already materialized and deduplicated by key.

    Pass ``touched`` to reuse affected hours that have already been aggregated.
    """
    days, stored_samples, hourly_totals = touched or _compute_affected_hours(
        store, writes
    )
    hours = as_cells(
        with_owner(hourly_totals, store.read(PROJECTS)), HOUR, "sample_count"
    )
    if not keep_history:
        return repair_hours(store, hours.drop("sample_count"), keep_history=False)
    hours, cell_key, hour_key = (
        materialize(hours),
        list(CELL_KEY),
        [*SERIES_KEY, "time"],
    )
    stored_hours = store.cells().read(
        HOUR, DAY.covering(days), lambda df: df.join(hours, cell_key, "semi")
    )
    held_hours = store.table(HELD_CELLS).read().filter(col("time_period") == HOUR.tag)
    new_samples = filter_minute_rows(writes).to(SAMPLES.schema)[stored_samples.columns]
    applied_hours = stored_samples.intersect(new_samples).select(
        *SERIES_KEY, HOUR.start("time").alias("time")
    )
    hours_to_check = stored_hours.join(
        applied_hours.join(held_hours, hour_key, "anti"), hour_key, "anti"
    )
    return repair_hours(
        store,
        _flag_hours_with_expired_samples(
            hours, aggregate_hourly(stored_samples), hours_to_check
        ),
    )


def write_and_repair(store: Store, writes: DataFrame) -> None:
    """Apply accepted writes to the cells of all five grains, and then to the samples."""
    writes = materialize(latest_per_key(writes, SAMPLES.key, SAMPLES.version))
    repair_after_deduplicated_writes(store, writes)
    store.table(SAMPLES).upsert(writes)


def backfill_missed_hours(
    store: Store,
    run_at: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    *,
    keep_history: bool = True,
) -> WriteResult:
    """Backfill past hours that no finished run finalized, and refresh their ancestors."""
    window = TimeRange(DAY.floor(run_at, back=lookback_days), HOUR.floor(run_at))
    outages = find_outages(store.read(RUNS), window)
    raw_samples = store.all_samples([outage.days for outage in outages]).filter(
        in_any_range(outages)
    )
    return repair_hours(
        store,
        build_hour_cells(raw_samples, store.read(PROJECTS)),
        keep_history=keep_history,
    )


def repair_stale_hours(
    store: Store, run_at: datetime, days: int = SAMPLE_RETENTION_DAYS
) -> WriteResult:
    """Rewrite the missing or stale cells of completed hours in the last ``days`` days.

    Nothing is written if the cells match the samples. Look back only as far as the stored or
    archived samples are complete: they take precedence over hour cells, but not coarser grains.
    """
    window = TimeRange(DAY.floor(run_at, back=days), HOUR.floor(run_at))
    raw_samples = store.all_samples([window.days]).filter(window.holds())
    stored_hours = store.read(CELLS, HOUR, [window.days]).filter(window.holds())
    return repair_hours(
        store,
        find_missing_or_stale_cells(
            build_hour_cells(raw_samples, store.read(PROJECTS)), stored_hours
        ),
    )


def backfill_orphans(store: Store) -> WriteResult:
    """Backfill the hours in ``orphan_hours`` whose instance has since been assigned a project.

    They are deleted from that table only after their cells are written.
    """
    orphan_table = store.table(ORPHAN_HOURS)
    projects = store.read(PROJECTS)
    resolved_orphans = with_owner(orphan_table.read(), projects)
    samples = read_affected_samples(
        store, resolved_orphans, collect_distinct_days(resolved_orphans)
    )
    write_result = repair_hours(store, build_hour_cells(samples, projects))
    orphan_table.remove(resolved_orphans)
    return write_result


def late_write_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all grains affected by pending writes, rebuilt from existing children."""
    store = create_working_store(spark, data_dir, CELLS)
    accepted_writes = accept_writes(store, store.read(WRITES))
    return repair_after_writes(store, accepted_writes, keep_history=False).rows


def catch_up_after_stop(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Backfill run log outages at all grains from existing children; return the written cells."""
    return backfill_missed_hours(
        create_working_store(spark, data_dir, CELLS), run_at, keep_history=False
    ).rows


def stale_hour_repair(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Reconcile the past week's hours with their samples; return the cells written at all grains."""
    return repair_stale_hours(create_working_store(spark, data_dir, CELLS), run_at).rows


def orphan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all grains for instances that get their first owner from pending edits."""
    store = create_working_store(spark, data_dir, CELLS)
    hourly_totals = aggregate_hourly(filter_minute_samples(store.read(SAMPLES)))
    report_orphans(store, with_owner(hourly_totals, store.read(PROJECTS), "left"))
    publish_snapshot(store)
    return backfill_orphans(store).rows
