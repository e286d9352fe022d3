"""Project usage reports: billable load and reclaimable capacity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gaugefold.defaults import AS_OF
from gaugefold.functions.clock import TimeRange, tumbling_window_start
from gaugefold.functions.grains import DAY, MONTH
from gaugefold.operators.membership import with_owner
from gaugefold.operators.percentiles import exact_percentiles
from gaugefold.operators.selection import (
    aligned_cells,
    finite_samples,
    get_valid_bounds,
)
from gaugefold.schemas import PROJECT_PARAMETER_KEY, PROJECT_SERIES_KEY, SERIES_KEY
from gaugefold.sources.tables import (
    CELLS,
    PARAMETERS,
    PROJECTS,
    SAMPLES,
    read_table,
    read_tables,
)

BILLING_SLOT = timedelta(minutes=5)


def sustained_load(
    raw_samples: DataFrame, projects: DataFrame, percentile: int = 95
) -> DataFrame:
    """Compute the given percentile and the peak of slot load per project, parameter and month.

    The load of a five-minute slot is the sum of its instances' mean readings; slots without
    samples are excluded. A month has at most 8,928 slots, regardless of project size.
    """
    slot_means = (
        finite_samples(raw_samples)
        .groupBy(*SERIES_KEY, tumbling_window_start("time", BILLING_SLOT).alias("slot"))
        .agg(avg("value").alias("mean"))
    )
    slot_loads = (
        with_owner(slot_means, projects)
        .groupBy(*PROJECT_PARAMETER_KEY, "slot")
        .agg(F.sum("mean").alias("value"))
        .withColumn("month", MONTH.first_day("slot"))
    )
    return exact_percentiles(
        slot_loads, [*PROJECT_PARAMETER_KEY, "month"], sorted({percentile, 100})
    ).select(
        *PROJECT_PARAMETER_KEY,
        "month",
        col("sample_count").alias("slot_count"),
        col(f"p{percentile}").alias("sustained_load"),
        col("p100").alias("peak_load"),
    )


def find_underused(
    cells: DataFrame,
    parameters: DataFrame,
    time_range: TimeRange,
    max_utilisation: float = 0.5,
    min_days: int = 14,
) -> DataFrame:
    """Find series whose peak in ``time_range`` is below ``max_utilisation`` of their value range.

    A series must have usable bounds and at least ``min_days`` daily cells with a finite maximum.
    """
    peaks = (
        aligned_cells(cells, DAY, "max_value")
        .filter(time_range.holds())
        .groupBy(*PROJECT_SERIES_KEY)
        .agg(count("*").alias("day_count"), F.max("max_value").alias("peak_value"))
        .filter(col("day_count") >= min_days)
    )
    utilisation = (col("peak_value") - col("lower")) / (col("upper") - col("lower"))
    return (
        peaks.join(get_valid_bounds(parameters), "parameter_id")
        .select(*peaks.columns, utilisation.alias("peak_share"))
        .filter(col("peak_share") < max_utilisation)
    )


def sustained_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each project's monthly 95th percentile load, commonly used for burstable billing."""
    return sustained_load(*read_tables(spark, data_dir, SAMPLES, PROJECTS))


def underused_series(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Report series whose peak utilisation stayed below 50% over the last ``days`` days."""
    time_range = TimeRange(DAY.floor(run_at, back=days), DAY.floor(run_at))
    cells = read_table(spark, data_dir, CELLS, DAY, [time_range.days])
    return find_underused(cells, read_table(spark, data_dir, PARAMETERS), time_range)
