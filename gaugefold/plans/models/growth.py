"""Level shift detection and linear trends for each series' daily averages."""

from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    pandas_udf,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    when,
)

from gaugefold.defaults import AS_OF
from gaugefold.functions.clock import ONE_DAY, time_diff, timestamp_lit
from gaugefold.functions.grains import DAY
from gaugefold.functions.kernels import binary_segmentation
from gaugefold.functions.measures import has_multiple_values
from gaugefold.operators.selection import aligned_cells, get_valid_bounds
from gaugefold.schemas import PROJECT_SERIES_KEY
from gaugefold.sources.tables import CELLS, PARAMETERS, read_table

HORIZON_DAYS = 90


def segment_levels(
    cells: DataFrame, min_days: int = 7, max_ratio: float = 0.75
) -> DataFrame:
    """Split each series' day cells into constant-mean segments using binary segmentation.

    A segment is split at its best change point, with at least ``min_days`` on each side, if that
    leaves less than ``max_ratio`` of its squared error. Each series is collected into one array,
    which has at most one element per day (3,653 for ten years).
    """

    @pandas_udf("array<struct<start: int, stop: int, mean: double>>")
    def find_segments(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: [
                {"start": start, "stop": stop, "mean": values[start:stop].mean()}
                for start, stop in binary_segmentation(values, min_days, max_ratio)
            ]
        )

    times = col("days.time")
    start = col("start")
    stop = col("stop")
    return (
        aligned_cells(cells, DAY, "avg_value")
        .groupBy(*PROJECT_SERIES_KEY)
        .agg(sort_array(collect_list(struct("time", "avg_value"))).alias("days"))
        .select("*", inline(find_segments("days.avg_value")))
        .select(
            *PROJECT_SERIES_KEY,
            times[start].alias("first_time"),
            times[stop - 1].alias("last_time"),
            (stop - start).cast("long").alias("day_count"),
            col("mean").alias("mean_value"),
        )
    )


def fit_growth(
    cells: DataFrame, parameters: DataFrame, run_at: datetime, min_days: int = 14
) -> DataFrame:
    """Fit a least-squares trend to each series' completed days and extrapolate it.

    ``at_risk`` is true if the projected value at the horizon exceeds the parameter's upper bound,
    and null if the parameter has no valid bounds.
    """
    today = timestamp_lit(DAY.floor(run_at))
    value = col("avg_value")
    day_offset = time_diff(today, "time", ONE_DAY)
    trends = (
        aligned_cells(cells, DAY, "avg_value")
        .where(col("time") < today)
        .groupBy(*PROJECT_SERIES_KEY)
        .agg(
            count("*").alias("day_count"),
            when(has_multiple_values(value), regr_slope(value, day_offset))
            .otherwise(0.0)
            .alias("slope_per_day"),
            when(has_multiple_values(value), regr_intercept(value, day_offset))
            .otherwise(F.min(value))
            .alias("level_now"),
        )
        .where(col("day_count") >= min_days)
    )
    projected = col("level_now") + HORIZON_DAYS * col("slope_per_day")
    return trends.join(get_valid_bounds(parameters), "parameter_id", "left").select(
        *trends.columns,
        projected.alias(f"level_in_{HORIZON_DAYS}_days"),
        (projected > col("upper")).alias("at_risk"),
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' segments of stable daily load, whose boundaries mark level shifts."""
    return segment_levels(read_table(spark, data_dir, CELLS, DAY))


def capacity_trend(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Return each series' trend, flagged if projected to exceed its upper bound in 90 days."""
    days = read_table(spark, data_dir, CELLS, DAY)
    return fit_growth(days, read_table(spark, data_dir, PARAMETERS), run_at)
