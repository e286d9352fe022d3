"""Backfill history from all samples, or from stored cells once the samples have expired."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugefold.defaults import AS_OF
from gaugefold.functions.clock import TimeRange
from gaugefold.functions.grains import DAY, HOUR
from gaugefold.operators.rollup import cascade, build_hour_cells, build_coarser_grains
from gaugefold.plans.maintenance.refresh import build_owned_hour_cells, refresh_grain
from gaugefold.sources.keyed_table import WriteResult
from gaugefold.sources.tables import (
    CELLS,
    PROJECTS,
    SAMPLES,
    Store,
    read_tables,
    create_working_store,
)

# 400 days: a full year of history plus a margin.
BACKFILL_HOURS = 9600


def build_hierarchy(samples: DataFrame, projects: DataFrame) -> DataFrame:
    """Build the cells of all five grains in a single scan of the samples."""
    return cascade(build_hour_cells(samples, projects), HOUR)


def rebuild_all(store: Store) -> WriteResult:
    """Rebuild the cell table from all samples, replacing it only once the new table is complete.

    Cells whose samples are neither stored nor archived are lost; a backfill preserves them.
    """
    return store.cells().replace(
        cascade(build_owned_hour_cells(store, store.all_samples()), HOUR)
    )


def rebuild_calendar(store: Store) -> WriteResult:
    """Recompute all weeks, months and years from the stored days, and upsert them together."""
    cell_table = store.cells()
    return cell_table.upsert(build_coarser_grains(cell_table.read(DAY), DAY))


def rollup_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rollup hierarchy of the samples without writing it."""
    return build_hierarchy(*read_tables(spark, data_dir, SAMPLES, PROJECTS))


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new cell table from all samples and return its rows."""
    return rebuild_all(create_working_store(spark, data_dir)).rows


def hour_backfill(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = AS_OF,
    lookback_hours: int = BACKFILL_HOURS,
) -> DataFrame:
    """Recompute the last ``lookback_hours`` hours before ``run_at`` and return all cells."""
    store = create_working_store(spark, data_dir, CELLS)
    refresh_grain(
        store, HOUR, TimeRange(HOUR.floor(run_at, back=lookback_hours), until=run_at)
    )
    return store.read(CELLS)


def day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all stored hours and return the day cells written. Run after an hour backfill."""
    return refresh_grain(
        create_working_store(spark, data_dir, CELLS), DAY, TimeRange()
    ).rows


def calendar_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all stored days and return the week, month and year cells written."""
    return rebuild_calendar(create_working_store(spark, data_dir, CELLS)).rows
