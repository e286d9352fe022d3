"""Run log analysis: which hours the hourly runs finalized, and which samples they processed.

A finished run reads the samples written by its start whose event time is strictly after its
cutoff. Of all runs whose window covers a sample, the latest has the most complete data, so the log
reduces to one run per clock hour and the samples are scanned once, regardless of the run count.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from gaugefold.functions.clock import (
    EPOCH,
    ONE_HOUR,
    ONE_MICROSECOND,
    TimeRange,
    to_calendar_date,
    to_naive_utc,
    units_since_epoch,
    tumbling_window_start,
)
from gaugefold.functions.grains import GRAINS, HOUR, Grain
from gaugefold.operators.joins import broadcast_if_small
from gaugefold.operators.latest import latest_per_key
from gaugefold.operators.membership import with_owner
from gaugefold.operators.rollup import as_cells, aggregate_hourly
from gaugefold.operators.selection import filter_minute_samples
from gaugefold.schemas import CELL, CELL_KEY, LONG, SERIES_KEY, schema
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import (
    PROJECTS,
    RUNS,
    SAMPLES,
    Store,
    read_tables,
    create_working_store,
)

REPLAYED_HOURS = TableSpec(
    "replayed_hours", schema(CELL, run_id=LONG), CELL_KEY, time="time"
)

# Sentinel epoch hour that sorts before any real hour.
_HOUR_SENTINEL = -(2**62)


def log_runs(
    store: Store, lags: Mapping[Grain, int], started_at: datetime, finished_at: datetime
) -> None:
    """Log one finished run per grain. Ids derive from the start time, so retries add no rows."""
    started_at, finished_at = to_naive_utc(started_at), to_naive_utc(finished_at)
    base_run_id = (started_at - EPOCH) // ONE_MICROSECOND * len(GRAINS)
    runs = [
        (base_run_id + GRAINS.index(grain), grain.tag, lag, started_at, finished_at)
        for grain, lag in lags.items()
    ]
    store.table(RUNS).upsert(store.spark.createDataFrame(runs, RUNS.schema))


def _finished_hour_runs(runs: DataFrame) -> DataFrame:
    """Return finished hour runs with their start ``hour`` and ``cutoff`` as epoch hours."""
    finished_runs = runs.filter(
        (col("time_period") == HOUR.tag) & col("finished_at").isNotNull()
    )
    start_hour = units_since_epoch(HOUR.start("started_at"), ONE_HOUR)
    return finished_runs.withColumns(
        {"hour": start_hour, "cutoff": start_hour - col("lag_periods")}
    )


def find_outages(runs: DataFrame, window: TimeRange) -> list[TimeRange]:
    """Find ranges of whole hours in ``window`` that no finished run recomputed after they ended.

    Collects at most one value per hour of the window to the driver, regardless of log size.
    """
    start_hour, end_hour = (
        (bound - EPOCH) // ONE_HOUR for bound in (window.since, window.until)
    )
    lower_bound = greatest("cutoff", lit(start_hour))
    upper_bound = least("hour", lit(end_hour)) - 1
    overlapping_runs = _finished_hour_runs(runs).filter(lower_bound <= upper_bound)
    finalized_hours = overlapping_runs.select(
        explode(sequence(lower_bound, upper_bound)).alias("hour")
    ).distinct()
    boundaries = [
        start_hour - 1,
        *sorted(row.hour for row in finalized_hours.collect()),
        end_hour,
    ]
    return [
        TimeRange(EPOCH + (prev_hour + 1) * ONE_HOUR, EPOCH + next_hour * ONE_HOUR)
        for prev_hour, next_hour in zip(boundaries, boundaries[1:])
        if next_hour - prev_hour > 1
    ]


def _build_last_run_intervals(runs: DataFrame) -> DataFrame:
    """Build ``[since, until)`` intervals that map epoch hour n to the latest run with cutoff <= n.

    The intervals are contiguous. Each is exploded to one row per ``hour`` of the log that it
    covers; hours outside the log's range are clamped to its first or last hour.
    """
    sentinel_run = runs.sparkSession.range(1).select(
        lit(_HOUR_SENTINEL).alias("cutoff")
    )
    # Unpartitioned windows are safe: the fleet shares one schedule, with one row per clock hour.
    running_window = Window.orderBy("cutoff")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = (
        _finished_hour_runs(runs)
        .unionByName(sentinel_run, allowMissingColumns=True)
        .groupBy("cutoff")
        .agg(
            F.max(struct("started_at", "run_id")).alias("run"),
            F.max("hour").alias("hour"),
        )
        .select(
            col("cutoff").alias("since"),
            lead("cutoff", default=-_HOUR_SENTINEL).over(running_window).alias("until"),
            F.max("run").over(running_window).alias("run"),
            F.max("run.started_at").over(full_window).alias("last_started_at"),
            zeroifnull(F.min("hour").over(full_window)).alias("first"),
            zeroifnull(F.max("hour").over(full_window)).alias("last"),
        )
    )
    bounds = (
        _clamp(bound, "first", "last") for bound in (col("since"), col("until") - 1)
    )
    hours = explode(sequence(*bounds)).alias("hour")
    return intervals.select(hours, "since", "until", "run.*", "last_started_at")


def _clamp(
    hour: Column, lower_bound: Column | str, upper_bound: Column | str
) -> Column:
    return least(greatest(hour, lower_bound), upper_bound)


def with_last_run(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the latest run whose cutoff precedes each sample, and the latest run start overall.

    Adds ``run_id``, ``started_at`` and ``last_started_at``, each null if there is no such run. The
    lookup is built from the log alone, so the samples are scanned once and not shuffled.
    """
    intervals = materialize(_build_last_run_intervals(runs))
    row_count, min_hour, max_hour = intervals.agg(
        count("*"), F.min("hour"), F.max("hour")
    ).first()
    # Cutoffs are exclusive, so a sample exactly on the hour needs a cutoff one hour earlier.
    required_cutoff_time = tumbling_window_start(
        col("time") - lit(ONE_MICROSECOND), ONE_HOUR
    )
    required_cutoff = col("needed")
    return (
        samples.withColumn("needed", units_since_epoch(required_cutoff_time, ONE_HOUR))
        .withColumn("hour", _clamp(required_cutoff, lit(min_hour), lit(max_hour)))
        .join(broadcast_if_small(intervals, row_count), "hour")
        .filter((required_cutoff >= col("since")) & (required_cutoff < col("until")))
        .drop("needed", "hour", "since", "until")
    )


def replay_hour_runs(
    raw_samples: DataFrame, projects: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the hour cells the logged runs write to an empty store, each with its last writer."""
    processed_samples = with_last_run(filter_minute_samples(raw_samples), runs).filter(
        col("written_at") <= col("started_at")
    )
    totals_by_run = aggregate_hourly(
        processed_samples, [*SERIES_KEY, "started_at", "run_id"]
    )
    latest_totals = latest_per_key(
        totals_by_run, [*SERIES_KEY, "time"], ["started_at", "run_id"]
    )
    return as_cells(with_owner(latest_totals, projects), HOUR, "run_id")


def count_missed_samples(raw_samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the processed (``seen``), pending and missed samples per instance and day."""
    status = (
        when(col("written_at") <= col("started_at"), "seen")
        .when(col("written_at") <= col("last_started_at"), "missed")
        .otherwise("pending")
    )
    status_counts = [
        count_if(col("fate") == name).alias(f"{name}_count")
        for name in ("seen", "pending", "missed")
    ]
    classified_samples = with_last_run(
        filter_minute_samples(raw_samples), runs
    ).withColumn("fate", status)
    return classified_samples.groupBy(
        "instance_id", to_calendar_date("time").alias("day")
    ).agg(*status_counts)


def scheduled_hour_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the background service's full run log, then upsert and return the hour cells."""
    cells = replay_hour_runs(*read_tables(spark, data_dir, SAMPLES, PROJECTS, RUNS))
    return (
        create_working_store(spark, data_dir).table(REPLAYED_HOURS).upsert(cells).rows
    )


def missed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples missing from hour cells because they arrived late or during an outage."""
    return count_missed_samples(*read_tables(spark, data_dir, SAMPLES, RUNS))
