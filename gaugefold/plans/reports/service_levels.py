"""User-facing service levels: latency and error rate, weighted by requests per minute.

These cannot be derived from cells, which aggregate each series independently. An instance's three
series are pivoted in one per-minute aggregation, so samples are scanned once with no self-join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, trunc, try_divide, when

from gaugefold.functions.clock import ONE_MINUTE, tumbling_window_start
from gaugefold.functions.measures import sum_columns
from gaugefold.operators.membership import with_owner
from gaugefold.operators.selection import finite_samples
from gaugefold.sources.tables import PROJECTS, SAMPLES, read_tables

_TOTAL_COLUMNS = (
    "requests",
    "latency_sum",
    "latency_weight",
    "error_sum",
    "error_weight",
)


def _last_reading(condition: Column) -> Column:
    return max_by("value", when(condition, col("time")))


def _request_weighted_sums(metric: str) -> list[Column]:
    return [
        F.sum(col(metric) * col("requests")).alias(f"{metric}_sum"),
        F.sum(when(isnotnull(metric), col("requests"))).alias(f"{metric}_weight"),
    ]


def compute_minute_service_metrics(
    raw_samples: DataFrame, rate_id: int, latency_id: int, error_id: int
) -> DataFrame:
    """Compute ``requests``, ``latency`` and the ``error`` ratio per instance and minute.

    Uses each series' latest valid sample in the minute. Valid samples are finite and non-negative,
    and an error ratio must not exceed 1. Minutes without a request rate are dropped.
    """
    parameter_id = col("parameter_id")
    value = col("value")
    return (
        finite_samples(raw_samples)
        .filter(parameter_id.isin(rate_id, latency_id, error_id) & (value >= 0))
        .groupBy(
            "instance_id", tumbling_window_start("time", ONE_MINUTE).alias("minute")
        )
        .agg(
            (_last_reading(parameter_id == rate_id) * ONE_MINUTE.seconds).alias(
                "requests"
            ),
            _last_reading(parameter_id == latency_id).alias("latency"),
            _last_reading((parameter_id == error_id) & (value <= 1)).alias("error"),
        )
        .filter(isnotnull("requests"))
    )


def compute_daily_service_levels(
    minute_metrics: DataFrame, projects: DataFrame
) -> DataFrame:
    """Compute requests and weighted means per project and day; a mean with no weight is null."""
    instance_totals = minute_metrics.groupBy(
        "instance_id", col("minute").cast("date").alias("day")
    ).agg(
        *sum_columns("requests"),
        *_request_weighted_sums("latency"),
        *_request_weighted_sums("error"),
    )
    project_totals = (
        with_owner(instance_totals, projects)
        .groupBy("project_id", "day")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
    )
    mtd_window = Window.partitionBy("project_id", trunc("day", "month")).orderBy("day")
    mtd_error_totals = [
        F.sum(name).over(mtd_window) for name in ("error_sum", "error_weight")
    ]
    return project_totals.select(
        "project_id",
        "day",
        "requests",
        try_divide("latency_sum", "latency_weight").alias("mean_latency"),
        try_divide("error_sum", "error_weight").alias("error_share"),
        try_divide(*mtd_error_totals).alias("month_error_share"),
    )


def service_level_report(
    spark: SparkSession,
    data_dir: str,
    rate_id: int = 106,
    latency_id: int = 107,
    error_id: int = 108,
) -> DataFrame:
    """Report each project's daily requests, mean latency, and daily and month-to-date error rates.

    The ids identify the parameters for requests per second, latency and error ratio.
    """
    raw_samples, projects = read_tables(spark, data_dir, SAMPLES, PROJECTS)
    return compute_daily_service_levels(
        compute_minute_service_metrics(raw_samples, rate_id, latency_id, error_id),
        projects,
    )
