"""Input filters shared by jobs: valid samples, bucket-aligned cells and valid bounds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugefold.functions.clock import to_clamped_date
from gaugefold.functions.grains import MINUTE_TAG, Grain
from gaugefold.functions.measures import is_finite


def filter_minute_rows(df: DataFrame) -> DataFrame:
    """Return rows tagged as one-minute readings, regardless of their value."""
    return df.filter(col("time_period") == MINUTE_TAG)


def filter_minute_samples(df: DataFrame) -> DataFrame:
    """Return one-minute readings with a non-null value, including NaN and infinities."""
    return filter_minute_rows(df).filter(col("value").isNotNull())


def finite_samples(df: DataFrame) -> DataFrame:
    """Return one-minute readings whose value is not null, NaN or infinite."""
    return filter_minute_rows(df).filter(is_finite("value"))


def aligned_cells(cells: DataFrame, grain: Grain, *finite_measures: str) -> DataFrame:
    """Return cells of ``grain`` that are aligned to a bucket start and finite in these measures.

    A series has at most one such cell per bucket, so its row count is bounded by the calendar.
    """
    condition = (col("time_period") == grain.tag) & grain.is_start("time")
    for measure in finite_measures:
        condition &= is_finite(measure)
    return cells.filter(condition)


def get_valid_bounds(parameters: DataFrame) -> DataFrame:
    """Return each parameter's ``lower`` and ``upper`` if both are finite and ``lower < upper``."""
    return parameters.select(
        "parameter_id", col("min_value").alias("lower"), col("max_value").alias("upper")
    ).filter(is_finite("lower") & is_finite("upper") & (col("lower") < col("upper")))


def collect_distinct_days(df: DataFrame, time_col: str = "time") -> list[date]:
    """Collect the sorted distinct dates in ``df``, for pruning another table's partitions."""
    return sorted(
        day for (day,) in df.select(to_clamped_date(time_col)).distinct().collect()
    )
