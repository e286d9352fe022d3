"""Streaming ingestion of typed writes and agent JSON lines, which may be resent or corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugefold.plans.ingest.lines import lines_to_writes, parse_lines, quarantine_lines
from gaugefold.plans.ingest.writes import (
    accept_writes,
    apply_writes,
    ingest_minutes,
    upsert_samples,
)
from gaugefold.plans.maintenance.repair import (
    recompute_upserted_hours,
    write_and_repair,
)
from gaugefold.schemas import CELL, CELL_KEY, SAMPLE
from gaugefold.sources.keyed_table import BatchId
from gaugefold.sources.landing import LINE_FEED, WRITE_FEED
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import cached
from gaugefold.sources.tables import CELLS, SAMPLES, Store, create_working_store
from gaugefold.streaming.job import StreamJob
from gaugefold.streaming.replay import replay

CORRECTED_HOURS = TableSpec("corrected_hours", CELL, CELL_KEY, time="time")


def ingest_catalogued(store: Store, writes: DataFrame, _: BatchId) -> None:
    """Upsert readings at minute grain, validating each batch against the latest catalogue."""
    ingest_minutes(store, writes)


def apply_and_repair(store: Store, writes: DataFrame, _: BatchId) -> None:
    """Apply a batch of writes and recompute the affected cells at all five grains."""
    write_and_repair(store, accept_writes(store, writes))


def correct_hours(store: Store, writes: DataFrame, batch: BatchId) -> None:
    """Apply a batch of writes and recompute the affected hourly cells.

    A maximum cannot be retracted incrementally, so these hours are recomputed from the latest
    version of each sample. Cells for hours with no remaining values are deleted.
    """
    is_empty = col("sample_count") == 0
    with cached(
        recompute_upserted_hours(store, apply_writes(store, writes))
    ) as hour_cells:
        store.table(CORRECTED_HOURS).upsert(
            hour_cells.filter(~is_empty),
            remove=hour_cells.filter(is_empty),
            batch=batch,
        )


def ingest_lines(store: Store, lines: DataFrame, _: BatchId) -> None:
    """Quarantine a batch's invalid lines and upsert the rest, keeping the last received per key."""
    with cached(parse_lines(lines)) as parsed_df:
        upsert_samples(store, lines_to_writes(quarantine_lines(store, parsed_df)))


MINUTE_INGEST = StreamJob(
    "minute_ingest", (WRITE_FEED,), ingest_catalogued, continues=(SAMPLES,)
)
WRITE_REPAIR = StreamJob(
    "write_repair", (WRITE_FEED,), apply_and_repair, continues=(SAMPLES, CELLS)
)
CORRECTIONS = StreamJob(
    "corrected_hours", (WRITE_FEED,), correct_hours, continues=(SAMPLES,)
)
LINES_INGEST = StreamJob(
    "lines_ingest", (LINE_FEED,), ingest_lines, continues=(SAMPLES,)
)


def stream_minute_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job as a stream and return the minute samples of catalogued series."""
    store = create_working_store(spark, data_dir)
    replay(MINUTE_INGEST, store)
    return store.table(SAMPLES).read().select(*SAMPLE.names)


def stream_write_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream late and corrected writes into a copy of the existing store and return all cells."""
    store = create_working_store(spark, data_dir, *WRITE_REPAIR.continues)
    replay(WRITE_REPAIR, store)
    return store.read(CELLS)


def stream_corrected_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all writes and return the hourly cells, with newer versions superseding older ones."""
    store = create_working_store(spark, data_dir)
    replay(CORRECTIONS, store)
    return store.table(CORRECTED_HOURS).read()


def stream_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all agent lines into an empty sample table and return its rows."""
    store = create_working_store(spark, data_dir)
    replay(LINES_INGEST, store, min_batches=3)
    return store.table(SAMPLES).read().select(*SAMPLE.names)
