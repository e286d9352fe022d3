"""Helpers for materializing intermediate tables and reducing shuffle size and disk usage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from gaugefold.sources.files import Folder
from gaugefold.sources.scratch import materialize

# By default, Spark keeps shuffle files on disk until their query plan is garbage collected.
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# The prefilter bitmap holds at most 2**_SCREEN_POWER longs, regardless of the number of keys.
_SCREEN_POWER = 20


@contextmanager
def frugal_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression and shuffle file cleanup after each write."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_DISK_CONF}
    try:
        for key, value in _LOW_DISK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the cluster's shared folder, so they survive executor loss.

    A staged table has a known size and no output partitioning, so Spark broadcasts it only if it
    is small and is free to apply skew join optimization.
    """
    with frugal_writes(rows.sparkSession):
        return materialize(rows)


def stored(
    spark: SparkSession, path: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the persistent table ``name`` from ``path``, computing and writing it first if missing.

    The table is renamed into place once complete, so a partial write is never read as the result.
    """
    folder = Folder(spark, path)
    if not folder.exists(name):
        rows = compute()
        temp_name = f"_draft-{uuid4().hex}"
        with frugal_writes(spark):
            rows.write.parquet(folder / temp_name)
        folder.publish(temp_name, name)
    return spark.read.parquet(folder / name)


def prefilter_by_keys(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``lookup_keys``, plus false positives, without shuffling them.

    Use this before a join in which most rows are unmatched. Only a fixed-size bitmap (a single-hash
    Bloom filter) is broadcast. Tens of millions of keys saturate it, and then all rows simply pass.
    """
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 64 - _SCREEN_POWER)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap), is_set, "semi")
