"""Percentiles and histograms, which cannot be derived from the four stored measures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, when

from gaugefold.functions.clock import to_calendar_date
from gaugefold.operators.membership import with_owner
from gaugefold.operators.percentiles import exact_percentiles
from gaugefold.operators.selection import finite_samples, get_valid_bounds
from gaugefold.schemas import PROJECT_PARAMETER_KEY, SERIES_KEY
from gaugefold.sources.tables import (
    PARAMETERS,
    PROJECTS,
    SAMPLES,
    read_table,
    read_tables,
)


def compute_daily_percentiles(raw_samples: DataFrame) -> DataFrame:
    """Compute the exact median, 95th and 99th percentiles per series and day."""
    samples = finite_samples(raw_samples).withColumn("day", to_calendar_date("time"))
    return exact_percentiles(samples, [*SERIES_KEY, "day"])


def count_by_band(
    raw_samples: DataFrame,
    projects: DataFrame,
    parameters: DataFrame,
    num_bins: int = 10,
) -> DataFrame:
    """Count samples and instances per project, parameter and histogram bin (``band``).

    Each parameter's range is split into ``num_bins`` equal-width bins, indexed from 0. Bin -1 holds
    readings below the lower bound and bin ``num_bins`` holds those above the upper bound.
    """
    value = col("value")
    lower = col("lower")
    upper = col("upper")
    in_range_bin = least(
        floor(num_bins * (value - lower) / (upper - lower)), lit(num_bins - 1)
    )
    bin_index = (
        when(value < lower, -1).when(value > upper, num_bins).otherwise(in_range_bin)
    )
    series_counts = (
        finite_samples(raw_samples)
        .join(get_valid_bounds(parameters), "parameter_id")
        .groupBy(*SERIES_KEY, bin_index.cast("int").alias("band"))
        .count()
    )
    total_count = F.sum("sample_count").over(Window.partitionBy(*PROJECT_PARAMETER_KEY))
    return (
        with_owner(series_counts, projects)
        .groupBy(*PROJECT_PARAMETER_KEY, "band")
        .agg(F.sum("count").alias("sample_count"), count("*").alias("instance_count"))
        .withColumn("share", col("sample_count") / total_count)
    )


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily percentiles per series for service-level reporting."""
    return compute_daily_percentiles(read_table(spark, data_dir, SAMPLES))


def utilisation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build project histograms over each parameter's range to show idle and saturated capacity."""
    return count_by_band(*read_tables(spark, data_dir, SAMPLES, PROJECTS, PARAMETERS))
