"""Mergeable quantile sketches stored as plain tables (Masson et al., "DDSketch", 2019).

A sketch counts values in logarithmically spaced buckets, so it has a few hundred rows regardless of
input size. Merging sums the bucket counts. Quantiles are unaffected by row order and task retries,
and sketches from separate runs can be stored and merged later.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, ln, percentile, when

RELATIVE_ERROR = 0.01
_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch per key as ``(*keys, bucket, count)`` rows. Values must be non-negative.

    Each bucket is identified by its representative value. Nulls are skipped.
    """
    upper_bound = F.pow(lit(_GROWTH), ceil(ln(value) / math.log(_GROWTH)))
    bucket = when(value > 0, upper_bound * (1 - RELATIVE_ERROR)).otherwise(0.0)
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. This is equivalent to sketching all their underlying values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the value ``count`` and ``quantiles`` per key, accurate to ``RELATIVE_ERROR``."""
    estimates = percentile("bucket", list(probabilities), col("count")).alias(
        "quantiles"
    )
    return (
        merge(sketches, keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), estimates)
    )
