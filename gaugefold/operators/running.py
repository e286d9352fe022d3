"""Skew-resistant window operations.

A window partitioned only by key puts all rows of a key into one task. These operators also
partition by time block, and give each block only the state it needs from earlier blocks.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from gaugefold.functions.clock import ONE_HOUR, tumbling_window_start
from gaugefold.functions.grains import Grain
from gaugefold.operators.sizing import spread


def _with_carry(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_fn: Callable[[Column | str], Column],
    value: Column,
    row_count: int = 0,
) -> DataFrame:
    """Add ``_block`` (the row's hour) and ``_carry`` (the aggregate of the key's earlier hours)."""
    with_blocks = df.withColumn("_block", tumbling_window_start(time_col, ONE_HOUR))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_carries = (
        with_blocks.groupBy(*keys, "_block")
        .agg(agg_fn(value).alias("_carry"))
        .withColumn("_carry", agg_fn("_carry").over(preceding_window))
    )
    return spread(with_blocks, row_count, *keys, "_block").join(
        block_carries, [*keys, "_block"]
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    row_count: int = 0,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row and its ties.

    ``order_cols`` must start with a time column. Keys, time and value must not be null. If
    ``row_count`` is given, partitions are sized so that each task sorts a fixed number of rows.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_cols)
    running_sum = coalesce("_carry", lit(0)) + F.sum(value).over(block_window)
    carry_df = _with_carry(df, keys, order_cols[0], F.sum, value, row_count)
    return carry_df.withColumn(output_col, running_sum).drop("_block", "_carry")


def as_of_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], valid_from_col: str
) -> DataFrame:
    """Join each row to its key's latest state with ``valid_from_col`` at or before its ``time``.

    Rows before the first state are dropped. No row is paired with any other state, so the join
    scales to keys with many rows and many states.
    """
    state_cols = [
        valid_from_col,
        *[name for name in states.columns if name not in (*keys, valid_from_col)],
    ]
    state_events = states.select(
        *keys, col(valid_from_col).alias("time"), struct(*state_cols).alias("_state")
    )
    events = df.unionByName(state_events, allowMissingColumns=True)
    block_window = Window.partitionBy(*keys, "_block").orderBy("time")
    return (
        _with_carry(events, keys, "time", F.max, col("_state"))
        .withColumn("_last", coalesce(F.max("_state").over(block_window), "_carry"))
        .filter("_state IS NULL AND _last IS NOT NULL")
        .select(*df.columns, "_last.*")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` from the previous row of the same key, or null for the first row.

    Keys and time must not be null, and together must uniquely identify a row.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    timestamped_value = struct(time_col, value_col)
    previous_value = coalesce(lag(timestamped_value).over(block_window), "_carry")[
        value_col
    ]
    carry_df = _with_carry(df, keys, time_col, F.max, timestamped_value)
    return carry_df.withColumn(output_col, previous_value).drop("_block", "_carry")


def with_trailing_moments(
    df: DataFrame, keys: Sequence[str], time_index: Column, value_col: str, length: int
) -> DataFrame:
    """Add ``count``, ``mean`` and ``stddev`` of ``value_col`` over the previous ``length`` steps.

    A sliding frame would be re-aggregated for every row. With ``time_index`` split into blocks of
    ``length``, the frame is a prefix of the current block plus a suffix of the previous one. These
    two running aggregates are merged without subtracting values that leave the frame. ``stddev``
    is null when all values are equal.
    """
    position = pmod(time_index, lit(length))
    exploded = df.withColumn("_earlier", explode(lit([False, True]))).withColumns(
        {
            "_position": position,
            "_block": time_index - position + col("_earlier").cast("int") * length,
        }
    )
    block_window = Window.partitionBy(*keys, "_block")
    is_previous_block = col("_earlier")

    def compute_moments(
        condition: Column, sort_order: Column, frame_end: int
    ) -> Column:
        frame = block_window.orderBy(sort_order).rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        values = when(condition, col(value_col))
        agg_fns = {
            "n": F.count,
            "mean": avg,
            "variance": var_pop,
            "low": F.min,
            "high": F.max,
        }
        return struct(
            *[
                agg_fn(values).over(frame).alias(name)
                for name, agg_fn in agg_fns.items()
            ]
        )

    head, tail = col("_head"), col("_tail")

    def weighted_sum(name: str) -> Column:
        return zeroifnull(head.n * head[name]) + zeroifnull(tail.n * tail[name])

    count = head.n + tail.n
    between_sum_squares = zeroifnull(
        (head.mean - tail.mean) ** 2 * head.n * tail.n / count
    )
    has_variance = least(head.low, tail.low) < greatest(head.high, tail.high)
    return (
        exploded.withColumn(
            "_head", compute_moments(~is_previous_block, asc("_position"), -1)
        )
        .withColumn(
            "_tail",
            compute_moments(is_previous_block, desc("_position"), Window.currentRow),
        )
        .filter(~is_previous_block)
        .select(
            *df.columns,
            count.alias("count"),
            try_divide(weighted_sum("mean"), count).alias("mean"),
            when(
                has_variance,
                sqrt((weighted_sum("variance") + between_sum_squares) / (count - 1)),
            ).alias("stddev"),
        )
    )


def with_block_overlap(
    df: DataFrame, block_grain: Grain, lookback: timedelta
) -> DataFrame:
    """Prepare rows for a trailing window of ``lookback`` that is also partitioned by ``block``.

    Rows within ``lookback`` of their block's end are duplicated into the next block and flagged
    ``lead_in``; drop them after applying the window. ``lookback`` must not exceed one block.
    """
    own_block = block_grain.start("time")
    overlap_block = block_grain.start(col("time") + lit(lookback))
    with_blocks = df.withColumn(
        "block", explode(array_distinct(array(own_block, overlap_block)))
    )
    return with_blocks.withColumn("lead_in", col("time") < col("block"))
