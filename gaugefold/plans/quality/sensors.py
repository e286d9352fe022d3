"""Data quality checks for out-of-bounds readings and stuck sensors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lag, lead, lit, when

from gaugefold.functions.clock import ONE_HOUR, tumbling_window_start
from gaugefold.functions.grains import MONTH
from gaugefold.functions.measures import is_finite, sample_measure_aggs, sum_columns
from gaugefold.operators.rollup import by_hour
from gaugefold.operators.selection import (
    finite_samples,
    filter_minute_rows,
    get_valid_bounds,
)
from gaugefold.operators.spans import run_number
from gaugefold.schemas import SAMPLE, SAMPLE_KEY, SERIES_KEY, TEXT, schema
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import (
    PARAMETERS,
    SAMPLES,
    Store,
    read_table,
    create_working_store,
)

INVALID_SAMPLES = TableSpec(
    "unsound_samples",
    schema(SAMPLE, reason=TEXT),
    SAMPLE_KEY,
    time="time",
    slice_by=MONTH,
)


def validate_readings(raw_samples: DataFrame, parameters: DataFrame) -> DataFrame:
    """Label minute rows with a ``reason``: ``unreadable``, ``low``, ``high``, or null if valid.

    Any finite value is valid if its parameter has no usable bounds.
    """
    reason = (
        when(~is_finite("value").eqNullSafe(True), "unreadable")
        .when(col("value") < col("lower"), "low")
        .when(col("value") > col("upper"), "high")
    )
    samples_with_bounds = filter_minute_rows(raw_samples).join(
        get_valid_bounds(parameters), "parameter_id", "left"
    )
    return samples_with_bounds.withColumn("reason", reason).drop("lower", "upper")


def roll_up_valid_readings(store: Store) -> DataFrame:
    """Quarantine invalid readings; return hourly counts by status and measures of valid ones."""
    validated_samples = validate_readings(store.read(SAMPLES), store.read(PARAMETERS))
    is_valid = isnull("reason")
    store.table(INVALID_SAMPLES).upsert(
        validated_samples.filter(~is_valid).hint("rebalance")
    )
    return by_hour(validated_samples).agg(
        count_if(is_valid).alias("sound_count"),
        *[
            count_if(col("reason") == reason).alias(f"{reason}_count")
            for reason in ("unreadable", "low", "high")
        ],
        *sample_measure_aggs(when(is_valid, col("value"))),
    )


def find_stuck_runs(
    raw_samples: DataFrame,
    min_samples: int = 30,
    max_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find runs of at least ``min_samples`` equal readings, spaced at most ``max_gap`` apart.

    Run segments are first detected within each series-hour. Only an hour's first and last segments
    can continue into another hour, so only those and segments that already reach ``min_samples``
    are passed to the per-series merge.
    """
    if min_samples < 2:
        raise ValueError("It takes at least two samples to repeat a value.")

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        gap = col(start_col) - lag(end_col).over(window)
        return (col("value") == lag("value").over(window)) & (gap <= lit(max_gap))

    hour_window = Window.partitionBy(*SERIES_KEY, "hour").orderBy("time")
    is_first_segment = col("piece") == 1
    has_min_samples = col("sample_count") >= min_samples
    value = col("value")
    prev_value = col("before")
    next_value = col("after")
    segments = (
        finite_samples(raw_samples)
        .select(
            *SERIES_KEY,
            "time",
            "value",
            tumbling_window_start("time", ONE_HOUR).alias("hour"),
        )
        .select(
            "*",
            continues_run(hour_window, "time", "time").alias("repeats"),
            lag(value).over(hour_window).alias("before"),
            lead(value).over(hour_window).alias("after"),
        )
        # Most readings differ from both neighbours and cannot be in a run, so drop them early.
        .filter(
            prev_value.isNull()
            | next_value.isNull()
            | (value == prev_value)
            | (value == next_value)
        )
        .withColumn("piece", run_number(col("repeats"), hour_window))
        .groupBy(*SERIES_KEY, "hour", "piece", "value")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("sample_count"),
            F.max(next_value.isNull()).alias("closes_hour"),
        )
        .filter(is_first_segment | col("closes_hour") | has_min_samples)
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("first_time")
    return (
        segments.withColumn(
            "repeats",
            is_first_segment & continues_run(series_window, "first_time", "last_time"),
        )
        .withColumn("run", run_number(col("repeats"), series_window))
        .groupBy(*SERIES_KEY, "run", "value")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *sum_columns("sample_count"),
        )
        .filter(has_min_samples)
        .select(*SERIES_KEY, "first_time", "last_time", "value", "sample_count")
    )


def bounds_checked_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly measures over in-bounds readings and quarantine the rest."""
    return roll_up_valid_readings(create_working_store(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report long runs of a constant value, which usually indicate a stuck sensor or agent."""
    return find_stuck_runs(read_table(spark, data_dir, SAMPLES))
