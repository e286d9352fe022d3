"""The current state of every series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from gaugefold.defaults import AS_OF
from gaugefold.functions.clock import ONE_SECOND, time_diff, timestamp_lit
from gaugefold.operators.latest import top_n_per_key
from gaugefold.operators.selection import filter_minute_samples
from gaugefold.schemas import SERIES_KEY
from gaugefold.sources.tables import SAMPLES, read_table


def get_latest_two_samples(raw_samples: DataFrame, as_of: datetime) -> DataFrame:
    """Return each series' latest two samples up to ``as_of``, and the age of the latest."""
    samples = filter_minute_samples(raw_samples).filter(
        col("time") <= timestamp_lit(as_of)
    )
    pivot_aggs = [
        F.max(when(col("place") == rank, col(name))).alias(prefix + name)
        for rank, prefix in ((1, ""), (2, "previous_"))
        for name in ("time", "value")
    ]
    return (
        top_n_per_key(samples, SERIES_KEY, [desc("time")], 2)
        .groupBy(*SERIES_KEY)
        .agg(*pivot_aggs)
        .withColumn("age_seconds", time_diff("time", timestamp_lit(as_of), ONE_SECOND))
    )


def latest_readings(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Report the latest reading of every series and its age."""
    return get_latest_two_samples(read_table(spark, data_dir, SAMPLES), run_at)
