"""The five grains of the rollup hierarchy: hour -> day -> week, and day -> month -> year."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour, last_day, lit, trunc, when

from gaugefold.functions.clock import (
    ONE_MINUTE,
    DayRange,
    as_column,
    to_calendar_date,
    time_diff,
    to_naive_utc,
)

# Tags are case-sensitive: "1m" marks minute samples, "1M" marks month cells.
MINUTE_TAG = "1m"


@dataclass(frozen=True)
class Grain:
    """The granularity of a calendar bucket.

    Attributes:
        tag: the ``time_period`` value of this grain's cells.
        unit: the calendar unit. Weeks start on Monday and can span month and year boundaries.
        child: the grain that this one is aggregated from; None means minute samples.
        children: the number of children in a complete bucket; None if it varies by month.
    """

    tag: str
    unit: str
    child: Grain | None
    children: int | None

    def first_day(self, time: Column | str) -> Column:
        """Return the start date of the bucket containing ``time``."""
        return (
            to_calendar_date(time)
            if self.unit in ("hour", "day")
            else trunc(to_calendar_date(time), self.unit)
        )

    def start(self, time: Column | str) -> Column:
        """Truncate ``time`` to the start of its bucket."""
        midnight = self.first_day(time).cast("timestamp_ntz")
        return (
            midnight + hour(time).cast("interval hour")
            if self.unit == "hour"
            else midnight
        )

    def bucket(self, time: Column | str) -> list[Column]:
        """Return the ``time_period`` and ``time`` columns of the cell containing ``time``."""
        return [lit(self.tag).alias("time_period"), self.start(time).alias("time")]

    def end(self, start: Column | str) -> Column:
        """Return the exclusive end of the bucket that begins at ``start``."""
        return as_column(start) + expr(f"INTERVAL 1 {self.unit}")

    def is_start(self, time: Column | str) -> Column:
        """Check whether ``time`` is exactly the start of a bucket."""
        return as_column(time) == self.start(time)

    def minutes(self, start: Column | str) -> Column:
        """Return the calendar length, in minutes, of the bucket that begins at ``start``."""
        return time_diff(start, self.end(start), ONE_MINUTE)

    def divisor(self, start: Column | str) -> Column:
        """Return the nominal child count, which averages divide by even if children are missing."""
        return (
            lit(self.children)
            if self.children
            else F.day(last_day(to_calendar_date(start)))
        )

    def floor(self, dt: datetime, back: int = 0) -> datetime:
        """Return the start of the bucket ``back`` buckets before the one containing ``dt``."""
        dt = to_naive_utc(dt)
        midnight = datetime(dt.year, dt.month, dt.day)
        match self.unit:
            case "hour":
                return midnight + timedelta(hours=dt.hour - back)
            case "day":
                return midnight - timedelta(days=back)
            case "week":
                return midnight - timedelta(days=dt.weekday(), weeks=back)
            case "month":
                year, month = divmod(dt.year * 12 + dt.month - 1 - back, 12)
                return datetime(year, month + 1, 1)
            case _:
                return datetime(dt.year - back, 1, 1)

    def days_around(self, day: date) -> DayRange:
        """Return the inclusive date range of the bucket or buckets that overlap ``day``."""
        match self.unit:
            case "hour" | "day":
                return day, day
            case "week":
                monday = day - timedelta(days=day.weekday())
                return monday, monday + min(timedelta(days=6), date.max - monday)
            case "month":
                return day.replace(day=1), day.replace(
                    day=monthrange(day.year, day.month)[1]
                )
            case _:
                return date(day.year, 1, 1), date(day.year, 12, 31)

    def covering(self, days: Iterable[date]) -> list[DayRange]:
        """Return the sorted, distinct date ranges of the buckets that overlap ``days``."""
        return sorted({self.days_around(day) for day in days})


HOUR = Grain("1h", "hour", None, 60)
DAY = Grain("1d", "day", HOUR, 24)
WEEK = Grain("1w", "week", DAY, 7)
MONTH = Grain("1M", "month", DAY, None)
YEAR = Grain("1Y", "year", MONTH, 12)

# In dependency order: every grain comes after its child.
GRAINS = (HOUR, DAY, WEEK, MONTH, YEAR)

# Maps each grain to its calendar parent. Weeks are excluded because they span month boundaries.
ENCLOSING_GRAIN = {HOUR: DAY, DAY: MONTH, MONTH: YEAR}


def by_grain(
    build_expr: Callable[[Grain], Column], grains: Iterable[Grain] = GRAINS
) -> Column:
    """Evaluate ``build_expr`` for the grain in each row's ``time_period``; null for other tags."""
    first, *rest = grains
    case_expr = when(col("time_period") == first.tag, build_expr(first))
    for grain in rest:
        case_expr = case_expr.when(col("time_period") == grain.tag, build_expr(grain))
    return case_expr
