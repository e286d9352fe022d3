"""Time range joins that avoid a per-key Cartesian product of ranges and rows.

A range is the half-open interval ``[from_time, to_time)``; neither bound is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    transform,
    when,
)

from gaugefold.functions.clock import to_calendar_date
from gaugefold.functions.measures import integer_divide
from gaugefold.operators.running import with_running_sum
from gaugefold.sources.scratch import materialize

# Rows are fetched by position in pages of this size, which limits the extra rows read per range.
_PAGE_ROWS = 64


def in_range(time: str = "time") -> Column:
    """Return whether the ``time`` column falls within ``[from_time, to_time)``."""
    return (col(time) >= col("from_time")) & (col(time) < col("to_time"))


def range_join(
    rows: DataFrame, ranges: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Join rows to ranges on ``keys`` and calendar day, then filter by ``condition``.

    Each range is expanded only to the days on which its key has rows, so open-ended ranges add no
    cost, and is joined to just those days' rows. ``rows`` is scanned twice.
    """
    dated_rows = rows.withColumn("_day", to_calendar_date("time"))
    range_days = ranges.join(
        dated_rows.select(*keys, "_day").distinct(), list(keys)
    ).filter(
        col("_day").between(to_calendar_date("from_time"), to_calendar_date("to_time"))
    )
    return dated_rows.join(range_days, [*keys, "_day"]).filter(condition).drop("_day")


def latest_in_range(
    rows: DataFrame, ranges: DataFrame, keys: Sequence[str], range_id_col: str
) -> DataFrame:
    """Return each range's latest ``max_rows`` rows (all rows if null), ranked in ``row_rank``.

    A running count over rows and range bounds in time order maps each range to a span of row
    positions. The limit is applied to that span before any row is fetched, so the cost scales with
    the output size, even when many ranges query one long series. Each key must have at most one
    row per timestamp.
    """
    bounds = ranges.select(
        *keys,
        range_id_col,
        "max_rows",
        posexplode(array("from_time", "to_time")).alias("_side", "time"),
        lit(0).alias("_weight"),
    )
    events = rows.withColumn("_weight", lit(1)).unionByName(
        bounds, allowMissingColumns=True
    )
    events = materialize(events)
    # A bound sorts before a row with the same timestamp, so its position counts only earlier rows.
    order_by = ["time", "_weight"]
    indexed_events = materialize(
        with_running_sum(
            events, keys, order_by, col("_weight"), "_position", events.count()
        )
    )

    position = col("_position")
    first = col("_first")
    last = col("_last")
    pages = (
        indexed_events.filter(col("_weight") == 0)
        .groupBy(*keys, range_id_col, "max_rows")
        .agg(
            min_by(position, "_side").alias("_first"),
            max_by(position, "_side").alias("_last"),
        )
        .withColumn("_first", greatest(first, last - col("max_rows")) + 1)
        .filter(first <= last)
        .withColumn(
            "_page",
            explode(
                sequence(
                    integer_divide(first, _PAGE_ROWS), integer_divide(last, _PAGE_ROWS)
                )
            ),
        )
    )
    # Pages are the smaller side, so build the hash table on them and stream the rows unsorted.
    return (
        indexed_events.filter(col("_weight") == 1)
        .select(
            *rows.columns, position, integer_divide(position, _PAGE_ROWS).alias("_page")
        )
        .join(pages.hint("shuffle_hash"), [*keys, "_page"])
        .filter(position.between(first, last))
        .select(
            range_id_col,
            (last - position + 1).cast("int").alias("row_rank"),
            *rows.columns,
        )
    )


def flatten_overlapping_ranges(ranges: DataFrame, key: str, label: str) -> DataFrame:
    """Flatten a key's overlapping ranges into disjoint ones, each with its smallest ``label``.

    The key's distinct bounds split time into numbered intervals. As in a segment tree, each range
    is decomposed into a few aligned blocks of 1, 2, 4, ... intervals, and each interval is joined
    to the blocks that contain it. This produces O(n log n) rows instead of O(n^2) for all pairs.
    """
    bounds = ranges.select(
        key, explode(array("from_time", "to_time")).alias("edge")
    ).distinct()
    bounds = materialize(with_running_sum(bounds, [key], ["edge"], lit(1), "number"))
    starts = bounds.withColumnsRenamed({"edge": "from_time", "number": "first"})
    ends = bounds.withColumnsRenamed({"edge": "to_time", "number": "past"})

    def explode_block_sizes(max_size: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(max_size)) - 1)
        return explode(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("long"))
        )

    start_index = col("first")
    end_index = col("past")
    size = col("size")
    left = integer_divide(start_index + size - 1, size)
    right = integer_divide(end_index, size)
    # Within a range, only the outermost blocks can lack a sibling to merge into a parent block.
    unpaired = array(when(left % 2 == 1, left), when(right % 2 == 1, right - 1))
    blocks = (
        ranges.join(starts, [key, "from_time"])
        .join(ends, [key, "to_time"])
        .withColumn("size", explode_block_sizes(end_index - start_index))
        .filter(left < right)
        .select(key, "size", explode(array_compact(unpaired)).alias("block"), label)
        .groupBy(key, "size", "block")
        .agg(F.min(label).alias(label))
    )
    return (
        starts.withColumn("past", start_index + 1)
        .join(ends, [key, "past"])
        .withColumn("size", explode_block_sizes(start_index))
        .withColumn("block", integer_divide(start_index, size))
        .join(blocks, [key, "size", "block"])
        .groupBy(key, "from_time", "to_time")
        .agg(F.min(label).alias(label))
    )
