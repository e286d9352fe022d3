"""Rollup variants for incomplete hours, other sampling periods and non-UTC time zones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lag, lead, lit, max_by, when

from gaugefold.functions.clock import (
    MINUTES_PER_HOUR,
    ONE_HOUR,
    ONE_MINUTE,
    Zone,
    to_calendar_date,
    units_since_epoch,
    tumbling_window_start,
)
from gaugefold.functions.grains import DAY, HOUR, MINUTE_TAG, by_grain
from gaugefold.functions.measures import sample_measure_aggs, sum_columns
from gaugefold.operators.membership import with_owner
from gaugefold.operators.rollup import as_cells, by_hour, cascade, aggregate_by_grain
from gaugefold.operators.selection import finite_samples, filter_minute_samples
from gaugefold.schemas import CELL_KEY, MEASURES, PROJECT_SERIES_KEY, SERIES_KEY
from gaugefold.sources.tables import PROJECTS, SAMPLES, read_table, read_tables

# Expected sample count for a complete hour, by sampling period.
SAMPLES_PER_HOUR = {"10s": 360, MINUTE_TAG: 60, "5m": 12}


def compute_observed_averages(raw_samples: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute the sample count, observed mean and fill ratio at all five grains."""
    hourly_totals = by_hour(finite_samples(raw_samples)).agg(
        F.count("*").alias("sample_count"), F.sum("value").alias("sum_value")
    )
    sum_aggs = sum_columns("sample_count", "sum_value")
    rollups = cascade(
        with_owner(hourly_totals, projects).withColumn("time_period", lit(HOUR.tag)),
        HOUR,
        lambda df, grain: aggregate_by_grain(df, grain, PROJECT_SERIES_KEY, sum_aggs),
    )
    count = col("sample_count")
    return rollups.select(
        *CELL_KEY,
        count,
        (col("sum_value") / count).alias("mean_value"),
        (count / by_grain(lambda grain: grain.minutes("time"))).alias("fill_ratio"),
    )


def aggregate_hours_by_sampling_period(
    raw_samples: DataFrame,
    projects: DataFrame,
    samples_per_hour: Mapping[str, int] = SAMPLES_PER_HOUR,
) -> DataFrame:
    """Aggregate hourly by ``source_period``. The average is null if the nominal count is unknown."""
    nominal_count = coalesce(
        *[
            when(col("source_period") == tag, count)
            for tag, count in samples_per_hour.items()
        ]
    )
    samples = raw_samples.filter(isnotnull("value")).withColumnRenamed(
        "time_period", "source_period"
    )
    hourly_totals = by_hour(samples, [*SERIES_KEY, "source_period"]).agg(
        F.count("*").alias("sample_count"), *sample_measure_aggs(nominal=nominal_count)
    )
    return with_owner(hourly_totals, projects).select(
        *PROJECT_SERIES_KEY, "source_period", "time", "sample_count", *MEASURES
    )


def compute_local_calendar_cells(
    raw_samples: DataFrame, projects: DataFrame, zone: str
) -> DataFrame:
    """Compute day to year cells in ``zone``, a UTC offset or a name such as Europe/Oslo.

    ``local_date`` is the bucket's local start date and ``time`` is its start in UTC. A day always
    has a nominal count of 1,440 samples, even across DST transitions.
    """
    daily_totals = (
        filter_minute_samples(raw_samples)
        .groupBy(*SERIES_KEY, to_calendar_date(Zone(zone).local("time")).alias("time"))
        .agg(*sample_measure_aggs(nominal=HOUR.children * DAY.children))
        .withColumn("time", DAY.start("time"))
    )
    cells = cascade(as_cells(with_owner(daily_totals, projects), DAY), DAY)
    return cells.withColumns(
        {"time": Zone(zone).utc("time"), "local_date": to_calendar_date("time")}
    )


def forward_fill_short_gaps(raw_samples: DataFrame, max_gap: int = 10) -> DataFrame:
    """Compute hourly sums after forward-filling gaps of up to ``max_gap`` minutes.

    Each minute is deduplicated to its latest reading. Gaps are filled by weighting the preceding
    reading instead of generating rows. Gaps within an hour are handled before aggregation, and gaps
    that cross an hour boundary are handled on the hourly aggregates.
    """
    if not 0 <= max_gap < MINUTES_PER_HOUR:
        raise ValueError(f"max_gap must be from 0 to 59 minutes, not {max_gap}")

    def count_filled_minutes(before: Column, after: Column, minutes: Column) -> Column:
        return when(after - before - 1 <= max_gap, minutes).otherwise(0)

    minute = col("minute")
    next_minute = col("following")
    hour_window = Window.partitionBy(*SERIES_KEY, "hour").orderBy("time")
    hourly_totals = (
        finite_samples(raw_samples)
        .select(
            *SERIES_KEY,
            "time",
            "value",
            tumbling_window_start("time", ONE_HOUR).alias("hour"),
        )
        .withColumn("minute", F.minute("time"))
        .withColumn("following", lead(minute).over(hour_window))
        .filter(~minute.eqNullSafe(next_minute))
        .withColumn(
            "fill", count_filled_minutes(minute, next_minute, next_minute - minute - 1)
        )
        .groupBy(*SERIES_KEY, col("hour").alias("time"))
        .agg(
            F.count("*").alias("observed"),
            F.sum("fill").alias("fill"),
            F.sum(col("value") * (col("fill") + 1)).alias("total"),
            F.min(minute).alias("first"),
            F.max(minute).alias("last"),
            max_by("value", minute).alias("last_value"),
        )
    )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("time")
    first, last = (
        units_since_epoch("time", ONE_MINUTE) + col(name) for name in ("first", "last")
    )
    leading_fill = count_filled_minutes(
        lag(last).over(series_window), first, col("first")
    )
    trailing_fill = count_filled_minutes(
        last, lead(first).over(series_window), MINUTES_PER_HOUR - 1 - col("last")
    )
    prev_value = lag("last_value", default=0.0).over(series_window)
    return hourly_totals.select(
        *SERIES_KEY,
        "time",
        col("observed").cast("int").alias("observed_minutes"),
        (leading_fill + col("fill") + trailing_fill)
        .cast("int")
        .alias("filled_minutes"),
        (
            leading_fill * prev_value + col("total") + trailing_fill * col("last_value")
        ).alias("sum_value"),
    ).withColumn("avg_value", col("sum_value") / MINUTES_PER_HOUR)


def observed_average_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average over observed samples only, so that gaps do not lower the result."""
    return compute_observed_averages(*read_tables(spark, data_dir, SAMPLES, PROJECTS))


def mixed_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate hourly cells for ten-second, one-minute and five-minute feeds."""
    return aggregate_hours_by_sampling_period(
        *read_tables(spark, data_dir, SAMPLES, PROJECTS)
    )


def local_calendar_rollup(
    spark: SparkSession, data_dir: str, zone: str = "+03:00"
) -> DataFrame:
    """Compute day, week, month and year cells in the operator's time zone instead of UTC."""
    return compute_local_calendar_cells(
        *read_tables(spark, data_dir, SAMPLES, PROJECTS), zone
    )


def gap_filled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sums and averages, forward-filling short gaps to avoid understating load."""
    return forward_fill_short_gaps(read_table(spark, data_dir, SAMPLES))
