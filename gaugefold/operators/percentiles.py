"""Exact nearest-rank percentiles, and mergeable sketches for approximate percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    row_number,
    when,
)

from gaugefold.functions.measures import integer_divide

PERCENTS = (50, 95, 99)

# A KLL sketch of this size takes at most about 50 KB and is exact up to 2,048 values. Above that,
# its rank error stays below 0.14% with 99% confidence, regardless of the number of merges.
SKETCH_SIZE = 2048


def sketch_agg(value_col: Column | str) -> Column:
    """Aggregate a group's values into a KLL ``sketch``."""
    return kll_sketch_agg_double(value_col, SKETCH_SIZE).alias("sketch")


def merge_sketches_agg() -> Column:
    """Merge a group's KLL sketches into one ``sketch``."""
    return kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")


def with_percentile_estimates(
    sketches: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Replace ``sketch`` with one column per percentile, such as ``p95``."""
    fractions = lit([percent / 100 for percent in percents])
    estimates = {
        f"p{percent}": col("sketch")[index] for index, percent in enumerate(percents)
    }
    quantiles = sketches.withColumn(
        "sketch", kll_sketch_get_quantile_double("sketch", fractions)
    )
    return quantiles.withColumns(estimates).drop("sketch")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return each group's ``sample_count`` and, for each P, the ``value`` at rank ceil(P * n / 100).

    Uses one scan and one sort, which can spill, so no group has to fit in memory. Each group is
    sorted by one task, so ``keys`` should include a day or month to spread a hot series over tasks.
    """
    window = Window.partitionBy(*keys)
    ranked = df.select(
        *keys,
        "value",
        row_number().over(window.orderBy("value")).alias("position"),
        count("*").over(window).alias("sample_count"),
    )

    def percentile_agg(percent: int) -> Column:
        rank = greatest(integer_divide(col("sample_count") * percent + 99, 100), lit(1))
        return F.max(when(col("position") == rank, col("value"))).alias(f"p{percent}")

    return ranked.groupBy(*keys, "sample_count").agg(*map(percentile_agg, percents))
