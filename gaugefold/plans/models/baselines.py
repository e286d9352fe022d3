"""Per-series baselines, with outliers removed by iterative sigma clipping.

The retained values always form an interval, so the state is one row per series, and each iteration
is one partial aggregation over the unconverged series. No task holds an entire series in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile_approx,
    stddev_samp,
    when,
)

from gaugefold.functions.measures import has_multiple_values
from gaugefold.operators.joins import skew_aware_join
from gaugefold.operators.rollup import union_all
from gaugefold.operators.selection import finite_samples
from gaugefold.schemas import SERIES_KEY
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import SAMPLES, read_table

# Relative tolerance, so that rounding error does not clip a value exactly at the threshold.
_TIE_TOLERANCE = 1e-12


def compute_sigma_clipped_baselines(
    raw: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each series' mean and standard deviation after sigma clipping at ``num_stddevs``.

    Clipping stops when an iteration drops no values, or after ``max_iterations``. Values are
    centred on the series' approximate median (``origin``) to preserve precision for large readings.
    """
    if num_stddevs < 1:
        raise ValueError("Fewer than one deviation could drop every value of a series.")
    value, origin = col("value"), col("origin")
    stats_aggs = [
        count("*").alias("kept_count"),
        avg(value - origin).alias("offset"),
        when(has_multiple_values(value), stddev_samp(value - origin))
        .otherwise(0.0)
        .alias("stddev_value"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    ]

    def in_bounds(column: str) -> Column:
        distance = F.abs(col(column) - origin - col("offset"))
        return distance <= num_stddevs * (1 + _TIE_TOLERANCE) * col("stddev_value")

    is_constant = col("lowest") == col("highest")
    mean = (
        when(is_constant, col("lowest"))
        .otherwise(origin + col("offset"))
        .alias("mean_value")
    )
    approx_median = percentile_approx(value, 0.5, 100).alias("origin")
    samples = finite_samples(raw).select(*SERIES_KEY, "value")
    sample_count = count("*").alias("sample_count")
    unconverged = materialize(
        samples.groupBy(*SERIES_KEY).agg(sample_count, approx_median)
    )
    is_inlier, results = lit(True), []
    for iteration in range(max_iterations + 1):
        inliers = skew_aware_join(samples, unconverged, SERIES_KEY).filter(is_inlier)
        state = materialize(
            inliers.groupBy(*SERIES_KEY, "sample_count", "origin").agg(*stats_aggs)
        )
        is_done = (
            is_constant
            | (in_bounds("lowest") & in_bounds("highest"))
            | lit(iteration == max_iterations)
        )
        count_cols = ("sample_count", "kept_count")
        rounds = lit(iteration).alias("rounds")
        results.append(
            state.filter(is_done).select(
                *SERIES_KEY, *count_cols, mean, "stddev_value", rounds
            )
        )
        unconverged = state.filter(~is_done)
        is_inlier = value.between(col("lowest"), col("highest")) & in_bounds("value")
        if unconverged.isEmpty():
            break
    return union_all(results)


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline mean and standard deviation for setting alert thresholds."""
    return compute_sigma_clipped_baselines(read_table(spark, data_dir, SAMPLES))
