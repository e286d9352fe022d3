"""Streaming rollups to hourly and coarser cells, assuming each sample arrives exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugefold.functions.measures import merge_measure_aggs
from gaugefold.operators.rollup import build_hour_cells
from gaugefold.plans.maintenance.repair import upsert_with_parents, write_and_repair
from gaugefold.schemas import CELL, CELL_KEY, LONG
from gaugefold.sources.keyed_table import BatchId, WriteResult
from gaugefold.sources.landing import SAMPLE_FEED
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import (
    CELLS,
    PROJECTS,
    SAMPLES,
    Store,
    create_working_store,
)
from gaugefold.streaming.job import StreamJob
from gaugefold.streaming.replay import replay
from gaugefold.streaming.state import accumulate

LIVE_HOURS = TableSpec("live_hours", CELL, CELL_KEY, time="time")
# Replayed hours overwrite stored cells instead of adding to them, so they accumulate separately.
CASCADE_HOURS = TableSpec("cascade_hours", CELL, CELL_KEY, time="time")


def _accumulate_hours(
    store: Store, spec: TableSpec, samples: DataFrame, batch: BatchId
) -> WriteResult:
    return accumulate(
        store.table(spec),
        build_hour_cells(samples, store.read(PROJECTS)),
        lambda partial_aggs: partial_aggs.groupBy(*CELL_KEY).agg(*merge_measure_aggs()),
        batch,
    )


def update_hours(store: Store, samples: DataFrame, batch: BatchId) -> None:
    """Merge a batch into its hourly cells. The open hour is stored as a running aggregate."""
    _accumulate_hours(store, LIVE_HOURS, samples, batch)


def update_hierarchy(store: Store, samples: DataFrame, _: BatchId) -> None:
    """Upsert a batch of samples, then recompute the affected hourly cells and their ancestors."""
    write_and_repair(store, samples.withColumn("write_id", lit(None).cast(LONG)))


def rebuild_hierarchy(store: Store, samples: DataFrame, batch: BatchId) -> None:
    """Rebuild the affected hourly cells from streamed samples only, and recompute their ancestors.

    This needs no sample table, but is correct only if the feed replays all samples.
    """
    result = _accumulate_hours(store, CASCADE_HOURS, samples, batch)
    upsert_with_parents(store.table(CELLS), result.rows, result.days, batch)


HOUR_ROLLUP = StreamJob("hour_rollup", (SAMPLE_FEED,), update_hours)
CASCADE = StreamJob(
    "cascade", (SAMPLE_FEED,), update_hierarchy, continues=(SAMPLES, CELLS)
)
CASCADE_REPLAY = StreamJob(
    "cascade_replay", (SAMPLE_FEED,), rebuild_hierarchy, continues=(CELLS,)
)


def stream_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all samples into an empty store and return the hourly cells."""
    store = create_working_store(spark, data_dir)
    replay(HOUR_ROLLUP, store, min_batches=3)
    return store.table(LIVE_HOURS).read()


def stream_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all samples into a copy of the existing cells and return all five grains."""
    store = create_working_store(spark, data_dir, CELLS)
    replay(CASCADE_REPLAY, store)
    return store.read(CELLS)
