"""Trend and seasonality reports over stored cells.

Windows use range frames over days and months rather than row frames, so a missing cell does not
shift the frame. They hold one row per day or month of a series, regardless of fleet size.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hour,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from gaugefold.functions.clock import to_calendar_date
from gaugefold.functions.grains import DAY, HOUR, MONTH, YEAR
from gaugefold.functions.measures import is_finite, sum_columns
from gaugefold.operators.running import with_block_overlap
from gaugefold.operators.selection import aligned_cells
from gaugefold.schemas import PROJECT_PARAMETER_KEY, PROJECT_SERIES_KEY
from gaugefold.sources.tables import CELLS, read_table

_MONTHS = range(1, 13)


def compare_months(cells: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year relative changes in each monthly average."""
    series_window = Window.partitionBy(*PROJECT_SERIES_KEY).orderBy("month_number")

    def lagged_avg(months: int) -> Column:
        return F.max("avg_value").over(series_window.rangeBetween(-months, -months))

    def relative_change(baseline_col: str) -> Column:
        return try_divide(col("avg_value") - col(baseline_col), F.abs(baseline_col))

    return (
        aligned_cells(cells, MONTH, "avg_value")
        .withColumn("month_number", year("time") * 12 + F.month("time"))
        .select(
            *PROJECT_SERIES_KEY,
            "time",
            "avg_value",
            lagged_avg(1).alias("previous_avg"),
            lagged_avg(12).alias("year_ago_avg"),
        )
        .withColumn("month_change", relative_change("previous_avg"))
        .withColumn("year_change", relative_change("year_ago_avg"))
    )


def compute_trailing_stats(cells: DataFrame) -> DataFrame:
    """Compute the rolling 7-day average, 30-day peak and year-to-date sum for each daily cell.

    The average always divides by 7, even when days are missing.
    """
    block_window = Window.partitionBy(*PROJECT_SERIES_KEY, "block").orderBy(
        "day_number"
    )
    window_7d = block_window.rangeBetween(-6, 0)
    window_30d = block_window.rangeBetween(-29, 0)

    def finite_or_null(measure: str) -> Column:
        return when(is_finite(measure), col(measure))

    return (
        with_block_overlap(aligned_cells(cells, DAY), YEAR, timedelta(days=29))
        .withColumn("day_number", unix_date(to_calendar_date("time")))
        .select(
            *PROJECT_SERIES_KEY,
            "time",
            "lead_in",
            count("*").over(window_7d).cast("int").alias("days_7d"),
            (F.sum(finite_or_null("avg_value")).over(window_7d) / 7).alias("avg_7d"),
            F.max(finite_or_null("max_value")).over(window_30d).alias("max_30d"),
            F.sum(when(~col("lead_in"), finite_or_null("sum_value")))
            .over(block_window)
            .alias("sum_ytd"),
        )
        .filter(~col("lead_in"))
        .drop("lead_in")
    )


def pivot_months(cells: DataFrame) -> DataFrame:
    """Pivot monthly sums into columns ``m01`` to ``m12`` per project, parameter and year."""
    monthly_totals = (
        aligned_cells(cells, MONTH, "sum_value")
        .groupBy(*PROJECT_PARAMETER_KEY, "time")
        .agg(*sum_columns("sum_value"))
    )
    month_aggs = [
        F.sum(when(F.month("time") == month, col("sum_value"))).alias(f"m{month:02d}")
        for month in _MONTHS
    ]
    return monthly_totals.groupBy(
        *PROJECT_PARAMETER_KEY, year("time").alias("calendar_year")
    ).agg(
        *month_aggs,
        F.sum("sum_value").alias("year_total"),
        count("*").cast("int").alias("month_count"),
    )


def compute_weekly_profile(cells: DataFrame) -> DataFrame:
    """Compute the mean and peak per project, parameter, weekday (1 is Monday) and hour of day."""
    # Pre-aggregate to one row per hourly timestamp, so a row count gives the distinct dates.
    hourly_stats = (
        aligned_cells(cells, HOUR, "avg_value", "max_value")
        .groupBy(*PROJECT_PARAMETER_KEY, "time")
        .agg(
            count("*").alias("cells"),
            F.max("max_value").alias("peak"),
            *sum_columns("avg_value"),
        )
    )
    return hourly_stats.groupBy(
        *PROJECT_PARAMETER_KEY,
        (weekday("time") + 1).alias("iso_weekday"),
        hour("time").alias("hour_of_day"),
    ).agg(
        F.sum("cells").alias("cell_count"),
        count("*").alias("day_count"),
        (F.sum("avg_value") / F.sum("cells")).alias("mean_avg"),
        F.max("peak").alias("peak_value"),
    )


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year changes in each series' monthly average."""
    return compare_months(read_table(spark, data_dir, CELLS, MONTH))


def rolling_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling averages, peaks and totals that smooth each series' daily cells."""
    return compute_trailing_stats(read_table(spark, data_dir, CELLS, DAY))


def year_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pivot table of each project's monthly totals."""
    return pivot_months(read_table(spark, data_dir, CELLS, MONTH))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each project's weekly seasonality, for heat maps and maintenance planning."""
    return compute_weekly_profile(read_table(spark, data_dir, CELLS, HOUR))
