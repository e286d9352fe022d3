"""Peak load reports: top instances, daily peaks and concurrent demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    desc,
    expr,
    greatest,
    size,
    struct,
)

from gaugefold.functions.clock import (
    MINUTES_PER_HOUR,
    ONE_HOUR,
    ONE_MINUTE,
    to_calendar_date,
    time_diff,
    tumbling_window_start,
)
from gaugefold.functions.grains import DAY
from gaugefold.functions.measures import highest, sum_columns
from gaugefold.operators.latest import top_n_per_key
from gaugefold.operators.membership import with_owner
from gaugefold.operators.selection import aligned_cells, finite_samples
from gaugefold.schemas import PROJECT_PARAMETER_KEY, SERIES_KEY
from gaugefold.sources.tables import (
    CELLS,
    INSTANCES,
    PROJECTS,
    SAMPLES,
    read_table,
    read_tables,
)

_PROJECT_DAY_KEY = [*PROJECT_PARAMETER_KEY, "day"]
_MINUTE_COLUMNS = [f"minute_{n}" for n in range(MINUTES_PER_HOUR)]


def rank_instances(cells: DataFrame, instances: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top instances by average per project, parameter and day; lower ids win ties."""
    group_cols = [*PROJECT_PARAMETER_KEY, "time"]
    order_by = [desc("avg_value"), asc("instance_id")]
    instance_names = instances.select("instance_id", col("name").alias("instance_name"))
    return (
        top_n_per_key(
            aligned_cells(cells, DAY, "avg_value"), group_cols, order_by, top_n
        )
        .join(instance_names, "instance_id", "left")
        .select(
            *group_cols,
            "place",
            "instance_id",
            "instance_name",
            "avg_value",
            "max_value",
        )
    )


def find_daily_peaks(raw_samples: DataFrame, projects: DataFrame) -> DataFrame:
    """Find the peak sample per project, parameter and day, with its tie count and hourly average.

    Ties are broken by earliest time, then lowest instance id. Each series-hour is reduced to its
    peak and sum before the shuffle, so no single task receives all of a large project's samples.
    """
    series_hour_key = [*SERIES_KEY, "hour"]
    samples = finite_samples(raw_samples).withColumn(
        "hour", tumbling_window_start("time", ONE_HOUR)
    )
    hourly_averages = samples.groupBy(series_hour_key).agg(
        (F.sum("value") / MINUTES_PER_HOUR).alias("hour_avg_value")
    )
    rank = F.rank().over(Window.partitionBy(series_hour_key).orderBy(desc("value")))
    hourly_peaks = (
        samples.withColumn("rank", rank)
        .filter(col("rank") == 1)
        .groupBy(*series_hour_key, col("value").alias("peak_value"))
        .agg(F.min("time").alias("peak_time"), count("*").alias("tied_samples"))
        .join(hourly_averages, series_hour_key)
    )
    earliest_peak = F.min(struct("peak_time", "instance_id", "hour_avg_value"))
    peak_candidates = (
        with_owner(hourly_peaks, projects)
        .groupBy(
            *PROJECT_PARAMETER_KEY, to_calendar_date("hour").alias("day"), "peak_value"
        )
        .agg(earliest_peak.alias("first"), *sum_columns("tied_samples"))
    )
    return top_n_per_key(
        peak_candidates, _PROJECT_DAY_KEY, [desc("peak_value")], 1
    ).select(
        *_PROJECT_DAY_KEY,
        "first.instance_id",
        "first.peak_time",
        "peak_value",
        "tied_samples",
        "first.hour_avg_value",
    )


def _pivot_minute_maxima(samples: DataFrame) -> DataFrame:
    """Pivot samples to one row per series and hour, with a column for each minute's maximum.

    A series has about one sample a minute, so grouping by minute would shuffle a key per sample.
    """
    with_hour = samples.withColumn("hour", tumbling_window_start("time", ONE_HOUR))
    with_minute = with_hour.withColumn("minute", time_diff("hour", "time", ONE_MINUTE))
    max_exprs = [
        f"max(if(minute = {n}, value, NULL)) AS {name}"
        for n, name in enumerate(_MINUTE_COLUMNS)
    ]
    return with_minute.groupBy(*SERIES_KEY, "hour").agg(*map(expr, max_exprs))


def compute_concurrent_peaks(raw_samples: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute the peak minute total and sum of instance peaks per project, parameter and day."""
    samples = finite_samples(raw_samples)
    peak_agg = F.max("value").alias("level")
    minute_totals = [F.sum(name) for name in _MINUTE_COLUMNS]
    instance_counts = [count(name) for name in _MINUTE_COLUMNS]
    concurrent_peaks = (
        with_owner(_pivot_minute_maxima(samples), projects)
        .groupBy(*PROJECT_PARAMETER_KEY, "hour")
        .agg(
            greatest(*minute_totals).alias("peak_total"),
            greatest(*instance_counts).alias("max_reporting"),
            size(array_compact(array(minute_totals))).alias("minute_count"),
        )
        .groupBy(*PROJECT_PARAMETER_KEY, to_calendar_date("hour").alias("day"))
        .agg(*highest("peak_total", "max_reporting"), *sum_columns("minute_count"))
    )
    series_peaks = samples.groupBy(
        *SERIES_KEY, to_calendar_date("time").alias("day")
    ).agg(peak_agg)
    summed_peaks = (
        with_owner(series_peaks, projects)
        .groupBy(_PROJECT_DAY_KEY)
        .agg(F.sum("level").alias("sum_of_peaks"))
    )
    return concurrent_peaks.join(summed_peaks, _PROJECT_DAY_KEY).select(
        *_PROJECT_DAY_KEY, "peak_total", "sum_of_peaks", "max_reporting", "minute_count"
    )


def top_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three instances with the highest average load per project, parameter and day."""
    daily_cells = read_table(spark, data_dir, CELLS, DAY)
    return rank_instances(daily_cells, read_table(spark, data_dir, INSTANCES))


def peak_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the instance, hour and sample that produced each project's daily maximum."""
    return find_daily_peaks(*read_tables(spark, data_dir, SAMPLES, PROJECTS))


def project_concurrent_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each project's peak concurrent demand per day, for sizing shared capacity."""
    return compute_concurrent_peaks(*read_tables(spark, data_dir, SAMPLES, PROJECTS))
