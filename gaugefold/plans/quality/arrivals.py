"""Late-arrival and clock skew checks that compare ingestion time with event time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit, when

from gaugefold.functions.clock import (
    ONE_HOUR,
    ONE_MICROSECOND,
    ONE_SECOND,
    time_diff,
    tumbling_window_start,
)
from gaugefold.operators.membership import with_owner
from gaugefold.operators.selection import filter_minute_samples
from gaugefold.sources.tables import PROJECTS, SAMPLES, read_table, read_tables

# How far event time may be ahead of or behind ingestion time before it counts as clock skew.
MAX_AHEAD = timedelta(minutes=5)
MAX_BEHIND = timedelta(days=30)


def count_by_required_lag(raw: DataFrame, projects: DataFrame) -> DataFrame:
    """Count samples by project and required ``lag_hours``, with the cumulative fraction covered.

    Assumes the hourly task runs on the hour. A sample's required lag is the lookback needed for the
    first run at or after its arrival to include its hour.
    """
    rounded_up = col("written_at") + lit(ONE_HOUR - ONE_MICROSECOND)
    required_lag = greatest(time_diff("hour", rounded_up, ONE_HOUR), lit(0))
    counts_by_instance = (
        filter_minute_samples(raw)
        .withColumn("hour", tumbling_window_start("time", ONE_HOUR))
        .groupBy("instance_id", required_lag.alias("lag_hours"))
        .count()
    )
    project_window = Window.partitionBy("project_id")
    cumulative_count = F.sum("sample_count").over(project_window.orderBy("lag_hours"))
    return (
        with_owner(counts_by_instance, projects)
        .groupBy("project_id", "lag_hours")
        .agg(F.sum("count").alias("sample_count"))
        .withColumn(
            "covered_share",
            cumulative_count / F.sum("sample_count").over(project_window),
        )
    )


def find_clock_skew(
    raw: DataFrame, max_ahead: timedelta = MAX_AHEAD, max_behind: timedelta = MAX_BEHIND
) -> DataFrame:
    """Return instances with clock skew, with row counts, maximum skew and latest occurrence."""
    is_ahead = col("time") > col("written_at") + lit(max_ahead)
    is_behind = col("time") < col("written_at") - lit(max_behind)
    skew_seconds = F.abs(time_diff("written_at", "time", ONE_SECOND))
    return (
        raw.groupBy("instance_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_ahead).alias("ahead_count"),
            count_if(is_behind).alias("behind_count"),
            F.max(when(is_ahead, skew_seconds)).alias("max_seconds_ahead"),
            F.max(when(is_behind, skew_seconds)).alias("max_seconds_behind"),
            F.max(when(is_ahead | is_behind, col("written_at"))).alias("last_wrong_at"),
        )
        .filter(isnotnull("last_wrong_at"))
    )


def refresh_lag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact fraction of each project's samples covered by each hourly refresh lag."""
    return count_by_required_lag(*read_tables(spark, data_dir, SAMPLES, PROJECTS))


def wrong_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report instances with clock skew, whose samples are aggregated into the wrong buckets."""
    return find_clock_skew(read_table(spark, data_dir, SAMPLES))
