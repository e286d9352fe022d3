"""Top-N selection and latest-version deduplication per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lag, lit


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``place``.

    Spark applies the limit before and after the shuffle, so each input partition sends at most
    ``n`` rows per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``version`` columns, treating nulls as oldest."""
    return top_n_per_key(rows, key, _version_desc_order(version), 1).drop("place")


def latest_of_few(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Like ``latest_per_key``, but skip the pre-shuffle sort, which is wasted on small groups."""
    window = Window.partitionBy(*key).orderBy(*_version_desc_order(version))
    flagged = rows.withColumn("_outdated", lag(lit(True), default=False).over(window))
    return flagged.filter(~col("_outdated")).drop("_outdated")


def _version_desc_order(version: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(name) for name in version]
