"""Merge a micro-batch into the stored rows it affects, with exactly-once semantics."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from gaugefold.functions.clock import any_of, timestamp_lit
from gaugefold.functions.grains import DAY, MONTH
from gaugefold.operators.selection import collect_distinct_days
from gaugefold.operators.spans import merge_spans
from gaugefold.sources.keyed_table import BatchId, KeyedTable, WriteResult
from gaugefold.sources.scratch import cached


def accumulate(
    table: KeyedTable,
    partials: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: BatchId,
) -> WriteResult:
    """Merge a batch's partial aggregates into the stored aggregates.

    ``merge_fn`` reduces rows with the schema of ``partials`` to one row per key. Only the days
    present in the batch are read, and only its keys are written.
    """
    if not table.exists():
        return table.upsert(merge_fn(partials), batch=batch)
    with cached(partials):
        days = DAY.covering(collect_distinct_days(partials, table.spec.time))
        keys = list(table.spec.key)
        existing = table.read(
            days=days, only=lambda df: df.join(partials, keys, "semi")
        )
        combined = existing.select(partials.columns).unionByName(partials)
        return table.upsert(merge_fn(combined), batch=batch)


def read_nearby_spans(
    table: KeyedTable, new_spans: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Read the stored spans that may merge with new spans of the same key.

    The scan is pruned per month, so a span with a bad timestamp adds only its own month rather than
    all the time since. Filtering happens before the table's layers are merged. This is safe because
    spans only grow: if an older version passes the filter, so does the latest.
    """
    keys = list(table.spec.key[:-1])
    gap = lit(max_gap)
    since = greatest(F.min("first_time") - gap, timestamp_lit(datetime.min)).alias(
        "since"
    )
    until = least(F.max("last_time") + gap, timestamp_lit(datetime.max)).alias("until")
    month_bounds = (
        new_spans.groupBy(MONTH.first_day("first_time"))
        .agg(since, until)
        .toArrow()
        .to_pylist()
    )
    key_bounds = new_spans.groupBy(keys).agg(since, until)

    def overlaps(start: Column, end: Column) -> Column:
        return (col("last_time") >= start) & (col("first_time") <= end)

    def filter_nearby(df: DataFrame) -> DataFrame:
        in_months = any_of(
            [
                overlaps(timestamp_lit(m["since"]), timestamp_lit(m["until"]))
                for m in month_bounds
            ]
        )
        with_bounds = df.filter(in_months).join(key_bounds, keys)
        return with_bounds.filter(overlaps(col("since"), col("until"))).select(
            df.columns
        )

    first_day = min((month["since"].date() for month in month_bounds), default=date.max)
    return table.read(days=[(first_day, date.max)], only=filter_nearby)


def merge_and_upsert_spans(
    table: KeyedTable,
    new_spans: DataFrame,
    max_gap: timedelta,
    aggregates: Sequence[Column],
    batch: BatchId,
) -> WriteResult:
    """Merge a batch's spans with nearby stored spans; a late span may bridge two stored ones.

    The table's key must end in ``last_time``. When a span is extended or merged into another, its
    old row is deleted in the same commit.
    """
    keys = list(table.spec.key[:-1])
    if not table.exists():
        return table.upsert(
            merge_spans(new_spans, keys, max_gap, aggregates), batch=batch
        )
    with cached(new_spans):
        nearby_spans = read_nearby_spans(table, new_spans, max_gap).select(
            new_spans.columns
        )
        with cached(
            merge_spans(nearby_spans.unionByName(new_spans), keys, max_gap, aggregates)
        ) as merged_spans:
            superseded_spans = nearby_spans.join(
                merged_spans, list(table.spec.key), "anti"
            )
            return table.upsert(merged_spans, remove=superseded_spans, batch=batch)
