"""Standard deviation per time bucket, rolled up across grains like the four stored measures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, var_pop, when

from gaugefold.functions.grains import HOUR, Grain
from gaugefold.functions.measures import sum_columns, has_multiple_values
from gaugefold.operators.membership import with_owner
from gaugefold.operators.rollup import by_hour, cascade
from gaugefold.operators.selection import finite_samples
from gaugefold.schemas import CELL_KEY, PROJECT_SERIES_KEY
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import PROJECTS, SAMPLES, read_tables


def _combine_variances(children: DataFrame, grain: Grain) -> DataFrame:
    """Merge child cells into ``grain`` by summing within- and between-group squared deviations.

    Unlike a sum of squared values, this is numerically stable for large readings with low variance.
    Each window partition holds the children of one cell, at most 31 rows.
    """
    count = col("sample_count")
    mean = col("mean_value")
    parent_window = Window.partitionBy(*CELL_KEY)
    weighted_mean = F.sum(count * mean).over(parent_window) / F.sum(count).over(
        parent_window
    )
    means_differ = F.min(mean).over(parent_window) < F.max(mean).over(parent_window)
    return (
        children.select(
            *PROJECT_SERIES_KEY, *grain.bucket("time"), count, mean, "squares"
        )
        .withColumn("centre", when(means_differ, weighted_mean).otherwise(mean))
        .withColumn("squares", col("squares") + count * (mean - col("centre")) ** 2)
        .groupBy(*CELL_KEY)
        .agg(
            *sum_columns("sample_count", "squares"), F.max("centre").alias("mean_value")
        )
    )


def compute_stddev_by_grain(raw_samples: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute the sample count, mean and population standard deviation at all five grains."""
    count = F.count("*")
    hourly_stats = by_hour(finite_samples(raw_samples)).agg(
        count.alias("sample_count"),
        when(has_multiple_values("value"), avg("value"))
        .otherwise(F.min("value"))
        .alias("mean_value"),
        when(has_multiple_values("value"), var_pop("value") * count)
        .otherwise(0.0)
        .alias("squares"),
    )
    hourly_cells = materialize(with_owner(hourly_stats, projects)).withColumn(
        "time_period", lit(HOUR.tag)
    )
    stddev = sqrt(col("squares") / col("sample_count")).alias("stddev_value")
    return cascade(hourly_cells, HOUR, _combine_variances).select(
        *CELL_KEY, "sample_count", "mean_value", stddev
    )


def spread_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report standard deviations from hour to year grain, to tell stable from volatile series."""
    return compute_stddev_by_grain(*read_tables(spark, data_dir, SAMPLES, PROJECTS))
