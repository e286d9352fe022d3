"""Streaming monitors for operators: sliding-window load, threshold alerts and uptime sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from gaugefold.functions.clock import (
    ONE_MINUTE,
    ONE_SECOND,
    time_diff,
    tumbling_window_start,
)
from gaugefold.functions.grains import MONTH
from gaugefold.functions.measures import sum_columns
from gaugefold.operators.membership import with_owner
from gaugefold.operators.selection import finite_samples, get_valid_bounds
from gaugefold.schemas import (
    DOUBLE,
    LONG,
    PROJECT_PARAMETER_KEY,
    SERIES_KEY,
    TIME,
    schema,
)
from gaugefold.sources.keyed_table import BatchId
from gaugefold.sources.landing import SAMPLE_FEED
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import PARAMETERS, PROJECTS, Store, create_working_store
from gaugefold.streaming.job import StreamJob
from gaugefold.streaming.replay import replay
from gaugefold.streaming.state import merge_and_upsert_spans, accumulate

LOAD_WINDOW_DURATION = timedelta(minutes=15)
LOAD_SLIDE_DURATION = timedelta(minutes=5)

# A reading is high once it reaches this fraction of the range between its parameter's bounds.
ALERT_THRESHOLD_RATIO = 0.9
ALERT_MINUTES = 5

# Maximum gap between heartbeats for which an instance still counts as up.
HEARTBEAT_TIMEOUT = timedelta(minutes=5)

LOAD_SPANS = TableSpec(
    "load_spans",
    schema(
        project_id=LONG,
        parameter_id=LONG,
        span_start=TIME,
        sample_count=LONG,
        mean_value=DOUBLE,
        max_value=DOUBLE,
        sum_value=DOUBLE,
    ),
    (*PROJECT_PARAMETER_KEY, "span_start"),
    time="span_start",
)
# Stores runs of any length, since a late sample may merge two short runs into an alert.
HIGH_RUNS = TableSpec(
    "high_runs",
    schema(
        instance_id=LONG,
        parameter_id=LONG,
        first_time=TIME,
        last_time=TIME,
        peak_value=DOUBLE,
    ),
    (*SERIES_KEY, "last_time"),
    time="last_time",
    slice_by=MONTH,
)
# Keyed by end time like the runs, so upserts and deletes of a run carry over to its alert.
ALERTS = TableSpec(
    "alerts",
    schema(
        instance_id=LONG,
        parameter_id=LONG,
        first_minute=TIME,
        last_minute=TIME,
        minute_count=LONG,
        peak_value=DOUBLE,
    ),
    (*SERIES_KEY, "last_minute"),
    time="last_minute",
    slice_by=MONTH,
)
SESSIONS = TableSpec(
    "uptime_sessions",
    schema(instance_id=LONG, first_time=TIME, last_time=TIME, row_count=LONG),
    ("instance_id", "last_time"),
    time="last_time",
    slice_by=MONTH,
)


def update_load(store: Store, rows: DataFrame, batch: BatchId) -> None:
    """Merge a batch into the per-project sliding-window aggregates.

    Samples are pre-aggregated per slide interval, so only the aggregates are replicated across the
    three overlapping windows.
    """
    merge_aggs = [
        *sum_columns("sample_count", "sum_value"),
        F.max("max_value").alias("max_value"),
    ]
    slide_totals = (
        finite_samples(rows)
        .groupBy(
            *SERIES_KEY,
            tumbling_window_start("time", LOAD_SLIDE_DURATION).alias("time"),
        )
        .agg(
            count("*").alias("sample_count"),
            F.sum("value").alias("sum_value"),
            F.max("value").alias("max_value"),
        )
    )
    window = F.window(
        "time",
        *[
            f"{duration // ONE_SECOND} seconds"
            for duration in (LOAD_WINDOW_DURATION, LOAD_SLIDE_DURATION)
        ],
    )
    partials = (
        with_owner(slide_totals, store.read(PROJECTS))
        .groupBy(*PROJECT_PARAMETER_KEY, window["start"].alias("span_start"))
        .agg(*merge_aggs)
    )

    def merge_partials(df: DataFrame) -> DataFrame:
        window_totals = df.groupBy(*LOAD_SPANS.key).agg(*merge_aggs)
        return window_totals.withColumn(
            "mean_value", col("sum_value") / col("sample_count")
        )

    accumulate(store.table(LOAD_SPANS), partials, merge_partials, batch)


def _runs_to_alerts(runs: DataFrame) -> DataFrame:
    return (
        runs.withColumn(
            "minute_count", time_diff("first_time", "last_time", ONE_MINUTE) + 1
        )
        .filter(col("minute_count") >= ALERT_MINUTES)
        .withColumnsRenamed({"first_time": "first_minute", "last_time": "last_minute"})
    )


def update_alerts(store: Store, rows: DataFrame, batch: BatchId) -> None:
    """Merge a batch's high-reading minutes into runs, then create, extend or merge their alerts."""
    ratio = try_divide(col("value") - col("lower"), col("upper") - col("lower"))
    high_minutes = (
        finite_samples(rows)
        .join(get_valid_bounds(store.read(PARAMETERS)), "parameter_id")
        .filter(ratio >= ALERT_THRESHOLD_RATIO)
        .groupBy(
            *SERIES_KEY, tumbling_window_start("time", ONE_MINUTE).alias("first_time")
        )
        .agg(F.max("value").alias("peak_value"))
        .withColumn("last_time", col("first_time"))
    )
    peak_agg = F.max("peak_value").alias("peak_value")
    run_changes = merge_and_upsert_spans(
        store.table(HIGH_RUNS), high_minutes, ONE_MINUTE, [peak_agg], batch
    )
    store.table(ALERTS).upsert(
        _runs_to_alerts(run_changes.rows),
        remove=_runs_to_alerts(run_changes.removed),
        batch=batch,
    )


def update_sessions(store: Store, rows: DataFrame, batch: BatchId) -> None:
    """Merge a batch into the uptime sessions, treating each row as a heartbeat of its instance.

    Heartbeats in the same timeout-sized tumbling window always belong to one session. They are
    pre-aggregated per window before the shuffle, so an instance with thousands of parameters does
    not cause skew.
    """
    heartbeat_spans = rows.groupBy(
        "instance_id", tumbling_window_start("time", HEARTBEAT_TIMEOUT).alias("slot")
    ).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        count("*").alias("row_count"),
    )
    sessions_table = store.table(SESSIONS)
    merge_and_upsert_spans(
        sessions_table,
        heartbeat_spans.drop("slot"),
        HEARTBEAT_TIMEOUT,
        sum_columns("row_count"),
        batch,
    )


SLIDING_LOAD = StreamJob("sliding_load", (SAMPLE_FEED,), update_load)
THRESHOLD_ALERTS = StreamJob("threshold_alerts", (SAMPLE_FEED,), update_alerts)
UPTIME_SESSIONS = StreamJob("uptime_sessions", (SAMPLE_FEED,), update_sessions)


def stream_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's load over 15-minute windows that slide every five minutes."""
    store = create_working_store(spark, data_dir)
    replay(SLIDING_LOAD, store)
    return store.table(LOAD_SPANS).read().drop("sum_value")


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals of at least five minutes in which a series stayed near its upper bound."""
    store = create_working_store(spark, data_dir)
    replay(THRESHOLD_ALERTS, store)
    return store.table(ALERTS).read()


def stream_uptime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's uptime sessions, treating every row it sent as a heartbeat."""
    store = create_working_store(spark, data_dir)
    replay(UPTIME_SESSIONS, store)
    return store.table(SESSIONS).read()
