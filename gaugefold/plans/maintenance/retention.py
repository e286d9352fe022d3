"""Retention: expire old fine-grained data only after it is rolled up to the next coarser grain."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from gaugefold.defaults import AS_OF
from gaugefold.functions.clock import TimeRange
from gaugefold.functions.grains import DAY, HOUR, Grain
from gaugefold.operators.rollup import build_hour_cells, roll_up, union_all
from gaugefold.schemas import CELL_KEY, SERIES_KEY
from gaugefold.sources.keyed_table import KeyedTable, WriteResult
from gaugefold.sources.tables import (
    CELLS,
    PROJECTS,
    SAMPLE_ARCHIVE,
    SAMPLES,
    Store,
    create_working_store,
)

SAMPLE_RETENTION_DAYS = 7
HOUR_RETENTION_DAYS = 21


def _insert_missing_cells(
    cell_table: KeyedTable,
    expected_cells: DataFrame,
    grain: Grain,
    time_range: TimeRange,
) -> WriteResult:
    return cell_table.upsert(
        expected_cells.join(
            cell_table.read(grain, [time_range.days]), list(CELL_KEY), "anti"
        )
    )


def archive_samples(store: Store, cutoff_date: date) -> WriteResult:
    """Move samples before ``cutoff_date`` to the archive, and return the archive's write result.

    Samples are deleted only after the archive is written, so an interruption loses no data. If
    the store has no sample table yet, one is created from just the retained source samples.
    """
    expired_range = TimeRange(until=datetime.combine(cutoff_date, time()))
    sample_table = store.table(SAMPLES)
    expired_samples = store.read(SAMPLES, days=[expired_range.days]).filter(
        expired_range.holds()
    )
    archive_result = store.table(SAMPLE_ARCHIVE).upsert(expired_samples)
    if sample_table.exists():
        sample_table.drop_before(cutoff_date)
    else:
        sample_table.replace(
            store.delivered(SAMPLES).filter(~expired_range.holds()), clustered=False
        )
    return archive_result


def expire_samples(
    store: Store, run_at: datetime, retention_days: int = SAMPLE_RETENTION_DAYS
) -> DataFrame:
    """Archive samples older than ``retention_days`` whole days, and return a per-series summary.

    Missing hour cells are inserted first, so an interruption at any point loses no data.
    """
    expired_range = TimeRange(until=DAY.floor(run_at, back=retention_days))
    sample_table = store.table(SAMPLES)
    cell_table = store.cells()
    expired_samples = store.read(SAMPLES, days=[expired_range.days]).filter(
        expired_range.holds()
    )

    insert_result = _insert_missing_cells(
        cell_table,
        build_hour_cells(expired_samples, store.read(PROJECTS)),
        HOUR,
        expired_range,
    )
    archive_result = archive_samples(store, expired_range.until.date())
    return _summarise_retention(
        archive_result.rows, sample_table.read(), insert_result.rows
    )


def _summarise_retention(
    archived_samples: DataFrame, retained_samples: DataFrame, inserted_cells: DataFrame
) -> DataFrame:
    null_sum = lit(None).cast("double").alias("sum_value")
    dfs_by_kind = {
        "archived_rows": archived_samples.select(*SERIES_KEY, null_sum),
        "kept_rows": retained_samples.select(*SERIES_KEY, null_sum),
        "cells_added": inserted_cells.select(*SERIES_KEY, "sum_value"),
    }
    tagged_rows = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()
    )
    return tagged_rows.groupBy(*SERIES_KEY).agg(
        *[count_if(col("kind") == kind).alias(kind) for kind in dfs_by_kind],
        F.sum("sum_value").alias("added_sum"),
    )


def expire_hours(
    store: Store, run_at: datetime, retention_days: int = HOUR_RETENTION_DAYS
) -> WriteResult:
    """Drop hour cells older than ``retention_days`` whole days, after inserting missing day cells.

    Hours make up most of the cell table. If a late write affects an expired day, the repair
    rebuilds its hours from the stored and archived samples.
    """
    expired_range = TimeRange(until=DAY.floor(run_at, back=retention_days))
    cell_table = store.cells()
    insert_result = _insert_missing_cells(
        cell_table,
        roll_up(cell_table.read(HOUR, [expired_range.days]), DAY),
        DAY,
        expired_range,
    )
    cell_table.drop_before(expired_range.until.date(), HOUR)
    return insert_result


def raw_retention(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Expire samples and report archived rows, retained rows and added hour cells per series."""
    return expire_samples(create_working_store(spark, data_dir, CELLS), run_at)


def hour_retention(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Expire hours older than three weeks, keeping their daily rollups, and return all cells."""
    store = create_working_store(spark, data_dir, CELLS)
    expire_hours(store, run_at)
    return store.read(CELLS)
