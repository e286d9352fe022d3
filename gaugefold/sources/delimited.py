"""CSV reader and writer with lossless round trips.

Files have a header and follow RFC 4180 quoting. Nulls are empty fields and empty strings are ``""``.
Leading and trailing whitespace, line breaks, microseconds, NaN and infinities are all preserved.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_replace, substring, xxhash64
from pyspark.sql.types import StructType

from gaugefold.schemas import TEXT, schema

# Multiline CSV files are not splittable, so cap their size.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def folder_label(text: Column) -> Column:
    """Build a readable partition value that stays distinct on case-insensitive file systems."""
    slug = substring(regexp_replace(text, "[^A-Za-z0-9]", "_"), 1, 32)
    return concat(slug, lit("_"), F.hex(xxhash64(text)))


def write_csv(
    df: DataFrame,
    path: str,
    partition_col: str,
    partition_value: Column,
    sort_cols: Sequence[Column | str],
    *,
    by_range: bool = True,
) -> None:
    """Write sorted CSV to the new directory ``path``, under ``<partition_col>=<partition_value>/``.

    ``sort_cols`` must start with the column that ``partition_value`` is derived from. Large
    partitions are written by multiple tasks. ``_SUCCESS`` is created once all files are written.

    By default, ``df`` is range-partitioned on ``sort_cols``, which evaluates it an extra time to
    sample the bounds. Set ``by_range=False`` to skip this if the data is already evenly partitioned.
    """
    timestamp_cols = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    partitioned = df.repartitionByRange(*sort_cols) if by_range else df
    (
        partitioned.withColumn(partition_col, partition_value)
        .sortWithinPartitions(partition_col, *sort_cols)
        # The writer's default timestamp format truncates to milliseconds.
        .withColumns({name: col(name).cast("string") for name in timestamp_cols})
        .write.partitionBy(partition_col)
        .options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE)
        .csv(str(path))
    )


def read_csv(
    spark: SparkSession, path: str, data_schema: StructType, partition_col: str
) -> DataFrame:
    """Read CSV files with their partition column, failing on a bad header or malformed field."""
    reader = spark.read.schema(schema(data_schema, **{partition_col: TEXT})).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # The reader replaces empty fields with this sentinel, then parses any matching string as
        # null. The default is the empty string, which would also turn a quoted "" into null.
        nullValue=uuid4().hex,
    )
    return reader.csv(str(path))
