"""Specifications and partition layout for managed tables.

A time-partitioned table has one partition (*slice*) per day, month or year, with a Hive-style name
based on its start date, such as ``slice=2025-01-02``. A multi-grain table nests these under
``grain=hour``, ``grain=day`` and so on. The period tag itself stays in the data files: as folder
names, ``1m`` and ``1M`` would collide on case-insensitive file systems.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from gaugefold.functions.clock import DayRange
from gaugefold.functions.grains import DAY, GRAINS, HOUR, MONTH, YEAR, Grain
from gaugefold.schemas import DATE, TEXT, schema

# Cells that roll up to the same parent share a partition. Other grains are partitioned by year.
_SLICE_OF_GRAIN = {HOUR: DAY, DAY: MONTH}
_GRAIN_OF_FOLDER = {grain.unit: grain for grain in GRAINS}

# Default partition value for rows without a timestamp.
_UNSLICED = "DATE '1970-01-01'"


@dataclass(frozen=True)
class TableSpec:
    """The specification of a table with one row per key.

    Attributes:
        name: the table's folder name within a store.
        schema: the table schema. Columns are resolved by name.
        key: the primary key columns, which also define the sort order within files.
        version: the columns used to deduplicate each key, keeping the highest value. On a tie, or
            without version columns, the last write wins.
        time: the time column of the key to partition by. It is sorted in descending order.
        slice_by: the partition granularity: day, month or year.
        graded: whether the table is also partitioned by the grain in ``time_period``.
        max_layers: the number of layers a partition may accumulate before it is compacted.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    time: str | None = None
    slice_by: Grain = DAY
    graded: bool = False
    max_layers: int = 24

    @property
    def partition_schema(self) -> StructType:
        """The schema of the partition columns."""
        return schema(grain=TEXT, slice=DATE) if self.graded else schema(slice=DATE)

    def partition_columns(self) -> dict[str, Column]:
        """Derive the partition columns from the key, so a key never changes partition."""
        if not self.graded:
            return {
                "slice": F.expr(
                    self._first_day(self.slice_by) if self.time else _UNSLICED
                )
            }
        units = {grain: f"'{grain.unit}'" for grain in GRAINS}
        days = {
            grain: self._first_day(length) for grain, length in _SLICE_OF_GRAIN.items()
        }
        return {
            "grain": _case_by_time_period(units, "'other'"),
            "slice": _case_by_time_period(days, self._first_day(YEAR)),
        }

    def row_order(self) -> list[Column | str]:
        """Return the sort order within a file: by partition and key, with time descending."""
        key_order = [desc(name) if name == self.time else name for name in self.key]
        return [*self.partition_schema.names, *key_order]

    def days_of(self, partition: str) -> DayRange:
        """Return a partition's date range, which is unbounded unless it is a valid time slice."""
        try:
            first_day = date.fromisoformat(_parse_partition_values(partition)["slice"])
        except ValueError:
            return date.min, date.max
        length = (
            _SLICE_OF_GRAIN.get(_parse_partition_grain(partition), YEAR)
            if self.graded
            else self.slice_by
        )
        return length.days_around(first_day) if self.time else (date.min, date.max)

    def may_hold(
        self,
        partition: str,
        grain: Grain | None = None,
        days: Sequence[DayRange] | None = None,
    ) -> bool:
        """Return whether a partition may have rows for ``grain`` and ``days``; None matches all."""
        if grain and grain != _parse_partition_grain(partition):
            return False
        start, end = self.days_of(partition)
        return days is None or any(
            first <= end and start <= last for first, last in days
        )

    def _first_day(self, length: Grain) -> str:
        date_expr = f"coalesce(CAST({self.time} AS DATE), {_UNSLICED})"
        return date_expr if length == DAY else f"trunc({date_expr}, '{length.unit}')"


def count_rows_by_partition(df: DataFrame) -> dict[str, int]:
    """Count rows per partition, given a DataFrame of only the partition columns.

    Partitions are calendar periods, which bounds the size of the collected result.
    """
    segments = ", ".join(f"'{name}=' || {name}" for name in df.columns)
    counts = (
        df.groupBy(df.columns)
        .count()
        .selectExpr(f"concat_ws('/', {segments})", "count")
    )
    return dict(sorted(counts.collect()))


def in_partitions(partitions: Iterable[str]) -> Column:
    """Build a predicate for the given partitions that can be pushed down to the Parquet reader.

    Files in a partition's own folder lack the partition columns, so all their rows match.
    """
    slices = defaultdict(list)
    for values in map(_parse_partition_values, partitions):
        grain_predicate = (
            f"grain = '{values['grain']}'" if "grain" in values else "true"
        )
        slices[grain_predicate].append(f"DATE '{values['slice']}'")
    predicates = [
        f"{grain} AND slice IN ({', '.join(days)})" for grain, days in slices.items()
    ]
    return F.expr(" OR ".join(["slice IS NULL", *predicates]))


def _case_by_time_period(grain_exprs: dict[Grain, str], otherwise: str) -> Column:
    cases = " ".join(
        f"WHEN '{grain.tag}' THEN {expr}" for grain, expr in grain_exprs.items()
    )
    return F.expr(f"CASE time_period {cases} ELSE {otherwise} END")


def _parse_partition_values(partition: str) -> dict[str, str]:
    return dict(segment.split("=") for segment in partition.split("/"))


def _parse_partition_grain(partition: str) -> Grain | None:
    return _GRAIN_OF_FOLDER.get(_parse_partition_values(partition).get("grain"))
