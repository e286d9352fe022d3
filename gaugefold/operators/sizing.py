"""Partition sizing that keeps per-task sorts from spilling or growing with the table."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Sorting this many samples or cells takes less than 100 MB.
ROWS_PER_TASK = 500_000

# Samples take about twenty times as much space in a sort as they do on disk.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_BYTES = 16 << 20


def spread(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate ``row_count``.

    Spark sizes tasks by compressed bytes, which underestimates highly compressible rows like these.
    """
    if row_count <= ROWS_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(ceil(row_count / ROWS_PER_TASK), parallelism), *keys)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap input splits so they sort in memory, unless the session sets a split size."""
    if spark.conf.get(_SPLIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SPLIT_SETTING, _SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_SPLIT_SETTING)
