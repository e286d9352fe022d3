"""Serve a table of dashboard requests in a single batch job.

Hot series have both the most requests and the most rows, so a request is never joined to every row
of its series. Tables are filtered to the requested data before any shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from gaugefold.functions.clock import (
    EPOCH,
    ONE_HOUR,
    ONE_MICROSECOND,
    DayRange,
    time_diff,
    timestamp_lit,
    to_clamped_date,
    coalesce_lower_bound,
    coalesce_upper_bound,
    tumbling_window_start,
)
from gaugefold.functions.grains import (
    ENCLOSING_GRAIN,
    GRAINS,
    MINUTE_TAG,
    YEAR,
    Grain,
    by_grain,
)
from gaugefold.functions.measures import lowest, integer_divide, sum_columns
from gaugefold.operators.joins import broadcast_if_small
from gaugefold.operators.ranges import in_range, latest_in_range, range_join
from gaugefold.operators.selection import finite_samples, filter_minute_rows
from gaugefold.schemas import CELL, MEASURES, PROJECT_SERIES_KEY, SERIES_KEY
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import CELLS, REQUESTS, SAMPLES, Store

_NESTED_GRAINS = (*ENCLOSING_GRAIN, YEAR)


class RequestScope:
    """The series, periods and date ranges covered by a table of requests, used to prune reads.

    Collects one row per grain and start date to the driver, regardless of the number of requests.
    """

    def __init__(self, store: Store, requests: DataFrame):
        period = col("time_period")
        tags = [MINUTE_TAG, *[grain.tag for grain in GRAINS]]
        first_day = to_clamped_date(coalesce_lower_bound("from_time"))
        last_day = to_clamped_date(
            coalesce_upper_bound("to_time") - lit(ONE_MICROSECOND)
        )
        grouped = requests.groupBy(when(period.isin(tags), period), first_day)
        self._ranges = grouped.agg(F.max(last_day), count("*")).collect()
        self._series = broadcast_if_small(
            requests.select(*SERIES_KEY), sum(n for *_, n in self._ranges)
        )
        self._store = store

    def samples(self) -> DataFrame:
        """Read a superset of the samples needed by the minute requests."""
        return self._store.read(SAMPLES, days=self._days(MINUTE_TAG), only=self._narrow)

    def cells(self) -> DataFrame:
        """Read a superset of the requested cells. Unknown tags may be stored under any grain."""
        return self._read(
            {None: self._days(None), **{g: self._days(g.tag) for g in GRAINS}}
        )

    def cells_of(self, grains: Iterable[Grain]) -> DataFrame:
        """Read a superset of the cells at ``grains`` in all requested ranges, ignoring period."""
        day_ranges = [(first, last) for _, first, last, _ in self._ranges]
        return self._read(dict.fromkeys(grains, day_ranges))

    def _read(self, days_by_grain: dict[Grain | None, list[DayRange]]) -> DataFrame:
        table = self._store.table(CELLS)
        if table.exists():
            return table.read_grains(days_by_grain, self._narrow)
        return self._store.read(CELLS, only=self._narrow)

    def _days(self, tag: str | None) -> list[DayRange]:
        return [
            (first, last) for period, first, last, _ in self._ranges if period == tag
        ]

    def _narrow(self, df: DataFrame) -> DataFrame:
        return df.join(self._series, list(SERIES_KEY), "semi")


def _fill_open_bounds(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "from_time": coalesce_lower_bound("from_time"),
            "to_time": coalesce_upper_bound("to_time"),
        }
    )


def serve_read_requests(
    requests: DataFrame, cells: DataFrame, raw_samples: DataFrame
) -> DataFrame:
    """Return rows matching each request's series, period and range, ranked newest first.

    Results are capped at the request's row limit. Minute requests read samples and ignore the
    project; all other requests read cells.
    """
    join_keys = [*PROJECT_SERIES_KEY, "time_period"]
    is_minute = col("time_period") == MINUTE_TAG
    placeholder_id = lit(0).cast("long")
    valid_requests = (
        _fill_open_bounds(requests)
        .withColumn(
            "project_id", when(is_minute, placeholder_id).otherwise(col("project_id"))
        )
        .dropna(subset=join_keys)
    )
    samples = filter_minute_rows(raw_samples).withColumns(
        {
            "project_id": placeholder_id,
            **{measure: col("value") for measure in MEASURES},
        }
    )
    time_bounds = valid_requests.groupBy(join_keys).agg(
        F.min("from_time").alias("from_time"), F.max("to_time").alias("to_time")
    )
    candidates = (
        cells.filter(~is_minute)
        .unionByName(samples.select(*CELL.names))
        .join(time_bounds, join_keys)
        .filter(in_range())
        .select(*CELL.names)
    )
    results = latest_in_range(candidates, valid_requests, join_keys, "request_id")
    return results.select("request_id", "row_rank", "time", *MEASURES)


def summarise_ranges(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute max, min and sum over each request's range, using the fewest fully contained cells.

    A cell is used if the range contains it but not its parent bucket. That parent must then contain
    a range endpoint, so each request needs at most seven lookups: the hours of two days, the days
    of two months, the months of two years, and the years.
    """

    def get_parent_start(grain: Grain, time_col: str) -> Column:
        return (
            ENCLOSING_GRAIN[grain].start(time_col)
            if grain in ENCLOSING_GRAIN
            else timestamp_lit(EPOCH)
        )

    def is_contained(grain: Grain | None) -> Column:
        if grain is None:
            return lit(False)
        start = grain.start("time")
        return (start >= col("from_time")) & (grain.end(start) <= col("to_time"))

    lookup_keys = [
        struct(
            lit(grain.tag).alias("time_period"),
            get_parent_start(grain, bound).alias("place"),
        )
        for grain in _NESTED_GRAINS
        for bound in ("from_time", "to_time")
    ]
    candidates = cells.filter(
        by_grain(lambda grain: grain.is_start("time"), _NESTED_GRAINS)
    ).withColumn(
        "place", by_grain(lambda grain: get_parent_start(grain, "time"), _NESTED_GRAINS)
    )
    summaries = (
        _fill_open_bounds(requests)
        .drop("time_period")
        .select("*", inline(array_distinct(array(lookup_keys))))
        .join(candidates, [*PROJECT_SERIES_KEY, "time_period", "place"])
        .filter(
            by_grain(
                lambda g: is_contained(g) & ~is_contained(ENCLOSING_GRAIN.get(g)),
                _NESTED_GRAINS,
            )
        )
        .groupBy("request_id")
        .agg(
            count("*").alias("cells_used"),
            F.max("max_value").alias("max_value"),
            lowest("min_value").alias("min_value"),
            *sum_columns("sum_value"),
        )
    )
    results = requests.select("request_id").join(summaries, "request_id", "left")
    return results.withColumn("cells_used", zeroifnull("cells_used"))


def _filter_downsample_requests(requests: DataFrame) -> DataFrame:
    return filter_minute_rows(requests).filter(col("from_time") < col("to_time"))


def downsample(
    requests: DataFrame, raw_samples: DataFrame, num_slots: int = 24
) -> DataFrame:
    """Compute the count and the first, last, min and max reading for each slot of each range.

    Samples are pre-aggregated by hour once for all requests, and the aggregate is reused when an
    hour falls within a single slot. A request only reads raw samples for hours that straddle a slot
    boundary, of which there are at most ``num_slots`` + 1.
    """
    ranges = _filter_downsample_requests(requests).select(
        "request_id", *SERIES_KEY, "from_time", "to_time"
    )

    def get_slot_index(time_col: str) -> Column:
        offset = time_diff("from_time", time_col, ONE_MICROSECOND).cast("decimal(19)")
        return integer_divide(
            offset * num_slots, time_diff("from_time", "to_time", ONE_MICROSECOND)
        )

    # Treat each sample as a partial aggregate, so samples and hours share the same expressions.
    merge_aggs = [
        *sum_columns("sample_count"),
        min_by("first_reading", "first_time").alias("first_reading"),
        max_by("last_reading", "last_time").alias("last_reading"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    value_cols = ("first_reading", "last_reading", "min_value", "max_value")
    samples = finite_samples(raw_samples).select(
        *SERIES_KEY,
        tumbling_window_start("time", ONE_HOUR).alias("time"),
        lit(1).alias("sample_count"),
        *[col("value").alias(name) for name in value_cols],
        *[col("time").alias(name) for name in ("first_time", "last_time")],
    )
    time_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    hourly = (
        samples.groupBy(*SERIES_KEY, "time")
        .agg(*merge_aggs, *time_aggs)
        .join(ranges, list(SERIES_KEY), "semi")
    )
    is_contained = in_range("first_time") & in_range("last_time")
    in_one_slot = is_contained & (
        get_slot_index("first_time") == get_slot_index("last_time")
    )
    overlaps = (col("last_time") >= col("from_time")) & (
        col("first_time") < col("to_time")
    )
    overlapping_hours = materialize(
        range_join(materialize(hourly), ranges, SERIES_KEY, overlaps).withColumn(
            "whole", in_one_slot
        )
    )
    boundary_samples = (
        overlapping_hours.filter(~col("whole"))
        .select(*ranges.columns, "time")
        .join(samples, [*SERIES_KEY, "time"])
        .filter(in_range("first_time"))
    )
    return (
        overlapping_hours.filter("whole")
        .drop("whole")
        .unionByName(boundary_samples)
        .groupBy("request_id", get_slot_index("first_time").cast("int").alias("slot"))
        .agg(*merge_aggs)
    )


def series_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all pending dashboard read requests."""
    store = Store(spark, data_dir)
    scope = RequestScope(store, requests := store.read(REQUESTS))
    return serve_read_requests(requests, scope.cells(), scope.samples())


def range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each requested range from the rollup hierarchy, without scanning samples."""
    store = Store(spark, data_dir)
    requests = store.read(REQUESTS)
    return summarise_ranges(
        requests, RequestScope(store, requests).cells_of(_NESTED_GRAINS)
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each requested minute range to 24 chart slots, preserving spikes."""
    store = Store(spark, data_dir)
    requests = _filter_downsample_requests(store.read(REQUESTS))
    return downsample(requests, RequestScope(store, requests).samples())
