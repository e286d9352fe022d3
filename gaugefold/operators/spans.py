"""Merge overlapping or nearly adjacent time intervals (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gaugefold.functions.clock import to_calendar_date


def run_number(continues_run: Column, window: WindowSpec) -> Column:
    """Number the runs in an ordered window from 1; a row starts a run unless ``continues_run``."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(when(continues_run, 0).otherwise(1)).over(cumulative_window)


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's spans (``first_time`` to ``last_time``) that are at most ``max_gap`` apart.

    Spans are merged within each day first. That leaves few per day, since they are then more than
    ``max_gap`` apart, and only those are shuffled to one task per key. The ``aggregates`` run in
    both stages, so they must accept their own output, as sum and max do.
    """

    def merge_within_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy("first_time")
        max_previous_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_run = col("first_time") - max_previous_end <= lit(max_gap)
        # The frame includes ties, so spans with the same start time get the same run start.
        run_start = F.max(when(continues_run, None).otherwise(col("first_time"))).over(
            window
        )
        return (
            df.withColumn("first_time", run_start)
            .groupBy(*group_cols, "first_time")
            .agg(F.max("last_time").alias("last_time"), *aggregates)
        )

    return merge_within_group(
        merge_within_group(
            spans.withColumn("_day", to_calendar_date("first_time")), [*keys, "_day"]
        ),
        keys,
    )
