"""Streaming jobs that close an hour once the hourly task's lag has elapsed.

A sample is *late* if its hour was already closed when it was written. Lateness depends only on the
row itself, so micro-batch boundaries never affect how a sample is classified.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when, window

from gaugefold.functions.clock import (
    ONE_HOUR,
    ONE_SECOND,
    ntz_to_timestamp,
    timestamp_to_ntz,
)
from gaugefold.functions.grains import HOUR, MONTH
from gaugefold.functions.measures import (
    merge_measure_aggs,
    sample_measure_aggs,
    sum_columns,
)
from gaugefold.operators.membership import with_owner
from gaugefold.operators.rollup import as_cells, by_hour
from gaugefold.operators.selection import filter_minute_samples
from gaugefold.plans.maintenance.repair import write_and_repair
from gaugefold.schemas import (
    CELL,
    CELL_KEY,
    CELL_MEASURES,
    LONG,
    SAMPLE,
    SAMPLE_KEY,
    SERIES_KEY,
    SERIES_TIME,
    schema,
)
from gaugefold.sources.keyed_table import BatchId
from gaugefold.sources.landing import SAMPLE_FEED
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import cached
from gaugefold.sources.tables import PROJECTS, SAMPLES, Store, create_working_store
from gaugefold.streaming.job import StreamJob
from gaugefold.streaming.replay import replay
from gaugefold.streaming.state import accumulate

# Allowed lateness: how long an hour stays open after it ends.
LAG = ONE_HOUR
# Maximum clock skew: how far event time may exceed write time and still advance the watermark.
CLOCK_TOLERANCE = timedelta(minutes=5)

LATE_SAMPLES = TableSpec(
    "late_samples", SAMPLE, SAMPLE_KEY, time="time", slice_by=MONTH
)
ROUTED_HOURS = TableSpec(
    "routed_hours",
    schema(SERIES_TIME, schema(timely_count=LONG, late_count=LONG), CELL_MEASURES),
    (*SERIES_KEY, "time"),
    time="time",
)
ON_TIME_HOURS = TableSpec("timely_hours", CELL, CELL_KEY, time="time")


def _is_late() -> Column:
    return col("time") < HOUR.start("written_at") - lit(LAG)


def route_samples(store: Store, rows: DataFrame, batch: BatchId) -> None:
    """Aggregate a batch's on-time samples by hour and stage the late ones for backfill."""
    samples = filter_minute_samples(rows).withColumn("late", _is_late())
    is_late = col("late")
    store.table(LATE_SAMPLES).upsert(
        samples.filter(is_late).hint("rebalance"), batch=batch
    )
    partials = by_hour(samples).agg(
        count_if(~is_late).alias("timely_count"),
        count_if(is_late).alias("late_count"),
        *sample_measure_aggs(when(~is_late, col("value"))),
    )
    merge_aggs = [*sum_columns("timely_count", "late_count"), *merge_measure_aggs()]
    accumulate(
        store.table(ROUTED_HOURS),
        partials,
        lambda df: df.groupBy(*ROUTED_HOURS.key).agg(*merge_aggs),
        batch,
    )


def backfill_late_samples(store: Store) -> None:
    """Move the staged late samples into the sample table and repair the affected cells."""
    late_table = store.table(LATE_SAMPLES)
    if not (late_samples := late_table.read()).isEmpty():
        store.adopt(SAMPLES)
        write_and_repair(
            store, late_samples.withColumn("write_id", lit(None).cast(LONG))
        )
        late_table.remove(late_samples)


def open_hour_totals(rows: DataFrame) -> DataFrame:
    """Aggregate a stream's on-time samples by hour, keeping state only for open hours.

    Samples timestamped too far in the future are filtered out, because one skewed clock would
    otherwise close every hour. As long as files arrive in ``written_at`` order, the watermark drops
    no other rows. Each batch reports its late and future row counts in the observed metrics
    ``left_out``.
    """
    is_future = col("time") > col("written_at") + lit(CLOCK_TOLERANCE)
    return (
        filter_minute_samples(rows)
        .observe(
            "left_out",
            count_if(_is_late()).alias("late"),
            count_if(is_future).alias("ahead"),
        )
        .filter(~_is_late() & ~is_future)
        .withColumn("event_time", ntz_to_timestamp("time"))
        .withWatermark("event_time", f"{(LAG + CLOCK_TOLERANCE) // ONE_SECOND} seconds")
        .groupBy(*SERIES_KEY, window("event_time", "1 hour"))
        .agg(*sample_measure_aggs())
        .withColumn("time", timestamp_to_ntz("window.start"))
    )


def publish_open_hours(store: Store, totals: DataFrame, _: BatchId) -> None:
    """Join the hourly totals updated by a batch to their current owners and upsert them."""
    with cached(totals):
        # count() consumes every partition, which Spark requires to commit the batch's state.
        if totals.count():
            cells = as_cells(with_owner(totals, store.read(PROJECTS)), HOUR)
            store.table(ON_TIME_HOURS).upsert(cells)


LATE_ROUTING = StreamJob("late_routing", (SAMPLE_FEED,), route_samples)
OPEN_HOURS = StreamJob(
    "open_hours", (SAMPLE_FEED,), publish_open_hours, prepare=open_hour_totals
)


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time sample measures and the late sample count per series and hour."""
    store = create_working_store(spark, data_dir)
    replay(LATE_ROUTING, store)
    return store.table(ROUTED_HOURS).read()


def stream_open_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly cells for a live dashboard from the stream alone, ignoring late samples."""
    store = create_working_store(spark, data_dir)
    replay(OPEN_HOURS, store, in_order=[SAMPLE_FEED])
    return store.table(ON_TIME_HOURS).read()
