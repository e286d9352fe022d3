"""Minute-level sample coverage and gap detection.

The minutes present in each series-hour are encoded as a 60-bit bitmap. This aggregates and
deduplicates them before the shuffle, so downstream steps process one row per series and hour.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lag,
    length,
    lit,
    sequence,
    shiftleft,
    when,
    zeroifnull,
)

from gaugefold.defaults import AS_OF, LOOKBACK_DAYS
from gaugefold.functions.clock import (
    MINUTES_PER_HOUR,
    ONE_HOUR,
    ONE_MINUTE,
    TimeRange,
    time_diff,
    add_interval,
)
from gaugefold.functions.grains import DAY, HOUR
from gaugefold.operators.membership import get_expected_series
from gaugefold.operators.rollup import by_hour
from gaugefold.operators.selection import filter_minute_samples
from gaugefold.schemas import PROJECT_SERIES_KEY, SERIES_KEY
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import (
    INSTANCES,
    PARAMETERS,
    PROJECTS,
    SAMPLES,
    read_table,
    read_tables,
)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _highest_bit(bitmap: Column) -> Column:
    return length(F.bin(bitmap)) - 1


def _build_minute_bitmaps(raw_samples: DataFrame) -> DataFrame:
    """Build a ``minutes`` bitmap per non-empty series-hour; bit m marks a sample in minute m."""
    return by_hour(filter_minute_samples(raw_samples)).agg(
        bit_or(_bit_mask(F.minute("time"))).alias("minutes")
    )


def measure_coverage(
    raw_samples: DataFrame, expected_series: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Compute minute coverage per expected series and hour, including empty hours.

    A series is expected from the first to the last hour of ``time_range`` in which its instance
    reported any parameter.
    """
    bitmaps = materialize(_build_minute_bitmaps(raw_samples.filter(time_range.holds())))
    active_ranges = bitmaps.groupBy("instance_id").agg(
        F.min("time").alias("first_hour"), F.max("time").alias("last_hour")
    )
    hour_offsets = sequence(lit(0), time_diff("first_hour", "last_hour", ONE_HOUR))
    present_minutes = zeroifnull(bit_count("minutes"))
    return (
        expected_series.join(active_ranges, "instance_id")
        # One instance row can yield thousands of series, so repartition before the explode.
        .repartition(*PROJECT_SERIES_KEY)
        .withColumn("step", explode(hour_offsets))
        .select(
            *PROJECT_SERIES_KEY,
            add_interval("first_hour", col("step"), ONE_HOUR).alias("time"),
        )
        .join(bitmaps, [*SERIES_KEY, "time"], "left")
        .select(
            *PROJECT_SERIES_KEY,
            "time",
            present_minutes.alias("present_minutes"),
            (present_minutes / MINUTES_PER_HOUR).alias("coverage"),
        )
    )


def find_gaps(raw_samples: DataFrame) -> DataFrame:
    """Find every run of missing minutes between two samples of a series."""
    minute_bitmap = col("minutes")
    minute = col("minute")

    def last_minute_timestamp(bitmap: Column) -> Column:
        return when(bitmap != 0, add_interval("time", _highest_bit(bitmap), ONE_MINUTE))

    # A gap can only end where a run of consecutive present minutes starts within an hour.
    run_starts = minute_bitmap.bitwiseAND(bitwise_not(shiftleft(minute_bitmap, 1)))
    gap_end_candidates = F.filter(
        sequence(lit(0), _highest_bit(run_starts)), lambda m: getbit(run_starts, m) == 1
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("time")
    previous_time = coalesce(
        last_minute_timestamp(minute_bitmap.bitwiseAND(_bit_mask(minute) - 1)),
        "before_this_hour",
    )
    return (
        _build_minute_bitmaps(raw_samples)
        .withColumn(
            "before_this_hour",
            lag(last_minute_timestamp(minute_bitmap)).over(series_window),
        )
        .withColumn("minute", explode(gap_end_candidates))
        .select(
            *SERIES_KEY,
            (previous_time + lit(ONE_MINUTE)).alias("gap_start"),
            add_interval("time", minute, ONE_MINUTE).alias("gap_end"),
        )
        .filter(col("gap_start") < col("gap_end"))
        .withColumn("missing_minutes", time_diff("gap_start", "gap_end", ONE_MINUTE))
    )


def coverage_hour(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report coverage per completed hour of the last ``days``, showing how gaps lower averages."""
    time_range = TimeRange(DAY.floor(run_at, back=days), HOUR.floor(run_at))
    expected_series = get_expected_series(
        *read_tables(spark, data_dir, PROJECTS, INSTANCES, PARAMETERS)
    )
    raw_samples = read_table(spark, data_dir, SAMPLES, days=[time_range.days])
    return measure_coverage(raw_samples, expected_series, time_range)


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every gap in each series' minute samples, regardless of length."""
    return find_gaps(read_table(spark, data_dir, SAMPLES))
