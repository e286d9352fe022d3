"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` all depend on the session or system time
zone and give wrong results around DST transitions. These expressions avoid that dependency.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    convert_timezone,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)

EPOCH = datetime(1970, 1, 1)

ONE_MICROSECOND = timedelta(microseconds=1)
ONE_SECOND = timedelta(seconds=1)
ONE_MINUTE = timedelta(minutes=1)
ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)

MINUTES_PER_HOUR = 60
HOURS_PER_DAY = 24

# Start and end dates, both inclusive.
DayRange = tuple[date, date]


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be in UTC."""
    return dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def coalesce_lower_bound(time: Column | str) -> Column:
    """Replace a null (unbounded) lower bound with a sentinel before ``datetime.min``."""
    return coalesce(time, timestamp_lit(datetime.min) - lit(ONE_DAY))


def coalesce_upper_bound(time: Column | str) -> Column:
    """Replace a null (unbounded) upper bound with a sentinel after ``datetime.max``."""
    return coalesce(time, timestamp_lit(datetime.max) + lit(ONE_MICROSECOND))


def to_calendar_date(time: Column | str) -> Column:
    """Cast ``time`` to a date."""
    return as_column(time).cast("date")


def to_clamped_date(time: Column | str) -> Column:
    """Cast ``time`` to a date, clamped to the range that Python supports."""
    min_date, max_date = (
        to_calendar_date(timestamp_lit(dt)) for dt in (datetime.min, datetime.max)
    )
    return least(greatest(to_calendar_date(time), min_date), max_date)


def time_diff(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of ``unit``s from ``start`` to ``end``, truncated towards zero."""
    return call_function("div", as_column(end) - as_column(start), lit(unit))


def add_interval(time: Column | str, count: Column, unit: timedelta) -> Column:
    """Add ``count`` intervals of length ``unit`` to ``time``."""
    return as_column(time) + lit(unit) * count


def units_since_epoch(time: Column | str, unit: timedelta) -> Column:
    """Return whole ``unit``s since the Unix epoch, for use as an hour or minute index."""
    return time_diff(timestamp_lit(EPOCH), time, unit)


def ntz_to_timestamp(time: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, which watermarks require."""
    return timestamp_micros(units_since_epoch(time, ONE_MICROSECOND))


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return add_interval(timestamp_lit(EPOCH), unix_micros(timestamp), ONE_MICROSECOND)


@dataclass(frozen=True)
class Zone:
    """A time zone given by an IANA name such as Europe/Oslo or a UTC offset such as +03:00."""

    name: str

    @property
    def _rules(self) -> tzinfo:
        is_offset = self.name.startswith(("+", "-"))
        return (
            datetime.strptime(self.name, "%z").tzinfo
            if is_offset
            else ZoneInfo(self.name)
        )

    def local_moment(self, dt: datetime) -> datetime:
        """Convert ``dt`` to naive local time in this zone."""
        return (
            to_naive_utc(dt)
            .replace(tzinfo=UTC)
            .astimezone(self._rules)
            .replace(tzinfo=None)
        )

    def utc_moment(self, local_dt: datetime) -> datetime:
        """Convert ``local_dt`` to naive UTC, using the first occurrence of an ambiguous time."""
        return to_naive_utc(local_dt.replace(tzinfo=self._rules))

    def local(self, time: Column | str) -> Column:
        """Convert a UTC column to local time. Fixed offsets are added to avoid a per-row lookup."""
        if (offset := self._rules.utcoffset(None)) is not None:
            return as_column(time) + lit(offset)
        return convert_timezone(lit("UTC"), lit(self.name), time)

    def utc(self, time: Column | str) -> Column:
        """Convert a local time column to UTC, like ``utc_moment``."""
        return convert_timezone(lit(self.name), lit("UTC"), time)


def tumbling_window_start(time: Column | str, length: timedelta) -> Column:
    """Return the start of the tumbling window, such as the hour, that contains ``time``.

    This compiles to integer arithmetic, several times faster than calendar functions, so raw
    sample scans use it. Spark's time window restrictions apply: use it in ``select`` or
    ``groupBy``, at most once per step. Rows with a null time are dropped.
    """
    return window(time, f"{length // ONE_SECOND} seconds")["start"]


@dataclass(frozen=True)
class TimeRange:
    """The half-open interval ``[since, until)``; None leaves that side unbounded.

    With ``strict``, the lower bound is also exclusive.
    """

    since: datetime | None = None
    until: datetime | None = None
    strict: bool = False

    @property
    def days(self) -> DayRange:
        """The first and last dates that overlap the range."""
        first_day = to_naive_utc(self.since).date() if self.since else date.min
        last_day = (
            (to_naive_utc(self.until) - ONE_MICROSECOND).date()
            if self.until
            else date.max
        )
        return first_day, last_day

    def holds(self, time: Column | str = "time") -> Column:
        """Build a range predicate on ``time`` that Spark can push down to the file scan."""
        time, in_range = as_column(time), lit(True)
        if self.since:
            in_range &= (
                time > timestamp_lit(self.since)
                if self.strict
                else time >= timestamp_lit(self.since)
            )
        if self.until:
            in_range &= time < timestamp_lit(self.until)
        return in_range


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def in_any_range(ranges: Sequence[TimeRange], time: Column | str = "time") -> Column:
    """Check whether ``time`` falls in any of the ranges."""
    return any_of([time_range.holds(time) for time_range in ranges])
