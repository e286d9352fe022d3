"""Hourly incremental refresh: recompute the recent buckets of each grain and upsert them.

Each task looks back ``lag`` whole buckets from the run time and has no upper bound, so the current
bucket is stored as a partial cell that later runs overwrite. A task reads only the partitions
from its cutoff onward, commits once, and is idempotent.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugefold.defaults import AS_OF
from gaugefold.functions.clock import TimeRange, Zone
from gaugefold.functions.grains import DAY, GRAINS, HOUR, MONTH, WEEK, YEAR, Grain
from gaugefold.operators.membership import with_owner
from gaugefold.operators.rollup import as_cells, aggregate_hourly, roll_up
from gaugefold.operators.selection import filter_minute_samples
from gaugefold.schemas import LONG, SERIES_KEY, SERIES_TIME, schema
from gaugefold.sources.keyed_table import WriteResult
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import CELLS, PROJECTS, Store, create_working_store

logger = logging.getLogger(__name__)

# Hours that were skipped because their instance belonged to no project at processing time.
ORPHAN_HOURS = TableSpec(
    "orphan_hours",
    schema(SERIES_TIME, sample_count=LONG),
    (*SERIES_KEY, "time"),
    time="time",
    slice_by=MONTH,
)


class OrphanSamplesError(RuntimeError):
    """Raised when samples come from an instance that belongs to no project."""


@dataclass(frozen=True)
class RefreshPolicy:
    """Configuration for the tasks of a refresh cycle.

    Attributes:
        lags: lookback per grain, in whole buckets. Unlisted grains default to one.
        strict: exclude rows exactly on the cutoff. This drops the first child of the earliest
            bucket, and exists for compatibility with stores that were always refreshed this way.
        fail_on_orphans: raise before writing hour cells if any instance has no project.
        zone: time zone for day, week, month and year boundaries, if not UTC. Timestamps are still
            stored in UTC, and an hour belongs to the day in which it starts.
    """

    lags: Mapping[Grain, int] = field(default_factory=dict)
    strict: bool = False
    fail_on_orphans: bool = False
    zone: Zone | None = None

    def lag(self, grain: Grain) -> int:
        """Return the lookback for ``grain``, in whole buckets."""
        return self.lags.get(grain, 1)

    def window(self, grain: Grain, run_at: datetime) -> TimeRange:
        """Return the source time range to read when refreshing ``grain``."""
        if self.zone and grain.child:
            local_cutoff = grain.floor(
                self.zone.local_moment(run_at), back=self.lag(grain)
            )
            return TimeRange(self.zone.utc_moment(local_cutoff), strict=self.strict)
        return TimeRange(grain.floor(run_at, back=self.lag(grain)), strict=self.strict)


# Includes rows exactly on the cutoff, so nothing that has arrived by the run time is dropped.
INCLUSIVE_POLICY = RefreshPolicy()
# Excludes rows exactly on the cutoff, and does not recompute a week once it has ended.
STRICT_POLICY = RefreshPolicy(lags={WEEK: 0}, strict=True)


def report_orphans(
    store: Store, hourly_totals: DataFrame, *, fail: bool = False
) -> None:
    """Upsert hourly totals with no ``project_id`` into ``orphan_hours``; warn or raise if any."""
    orphan_table = store.table(ORPHAN_HOURS)
    if not orphan_table.upsert(hourly_totals.filter("project_id IS NULL")).is_empty:
        message = f"Some samples belong to no project; see {orphan_table.folder.path}"
        if fail:
            raise OrphanSamplesError(message)
        logger.warning(message)


def build_owned_hour_cells(
    store: Store, raw_samples: DataFrame, *, fail_on_orphans: bool = False
) -> DataFrame:
    """Report orphan hours and build cells for the rest, scanning ``raw_samples`` only once."""
    hourly_totals = materialize(
        with_owner(
            aggregate_hourly(filter_minute_samples(raw_samples)),
            store.read(PROJECTS),
            "left",
        )
    )
    report_orphans(store, hourly_totals, fail=fail_on_orphans)
    return as_cells(hourly_totals.filter("project_id IS NOT NULL"), HOUR)


def _roll_up_in_timezone(
    zone: Zone | None, children: DataFrame, grain: Grain
) -> DataFrame:
    if zone is None:
        return roll_up(children, grain)
    parents = roll_up(children.withColumn("time", zone.local("time")), grain)
    return parents.withColumn("time", zone.utc("time"))


def refresh_grain(
    store: Store,
    grain: Grain,
    window: TimeRange,
    policy: RefreshPolicy = INCLUSIVE_POLICY,
) -> WriteResult:
    """Recompute the cells of one grain from their source rows in ``window``, and upsert them."""
    cell_table = store.cells(policy.zone)
    if grain.child:
        children = cell_table.read(grain.child, [window.days]).filter(window.holds())
        return cell_table.upsert(_roll_up_in_timezone(policy.zone, children, grain))
    raw_samples = store.all_samples([window.days]).filter(window.holds())
    return cell_table.upsert(
        build_owned_hour_cells(
            store, raw_samples, fail_on_orphans=policy.fail_on_orphans
        )
    )


def run_cycle(
    store: Store,
    run_at: datetime,
    policy: RefreshPolicy = INCLUSIVE_POLICY,
    grains: Collection[Grain] = GRAINS,
) -> None:
    """Run the hour, day, week, month and year tasks in order. A scheduler calls this each hour.

    Project membership is reloaded, and each task reads the output of the earlier ones. If the
    cycle is interrupted between two tasks, rerunning it produces the same table.
    """
    for grain in sorted(grains, key=GRAINS.index):
        window = policy.window(grain, run_at)
        logger.info("Refreshing %s cells from %s", grain.unit, window.since)
        refresh_grain(store, grain, window, policy)


def _run_refresh_task(
    spark: SparkSession, data_dir: str, grain: Grain, run_at: datetime, lag: int
) -> DataFrame:
    store = create_working_store(spark, data_dir, CELLS)
    refresh_grain(
        store, grain, RefreshPolicy({grain: lag}, strict=True).window(grain, run_at)
    )
    return store.read(CELLS)


def hour_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF, lag: int = 1
) -> DataFrame:
    """Refresh hours from the samples strictly after the cutoff, and return all cells."""
    return _run_refresh_task(spark, data_dir, HOUR, run_at, lag)


def day_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF, lag: int = 1
) -> DataFrame:
    """Refresh days from the stored hours strictly after the cutoff, and return all cells."""
    return _run_refresh_task(spark, data_dir, DAY, run_at, lag)


def week_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF, lag: int = 0
) -> DataFrame:
    """Refresh weeks from the stored days strictly after the cutoff, and return all cells."""
    return _run_refresh_task(spark, data_dir, WEEK, run_at, lag)


def month_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF, lag: int = 1
) -> DataFrame:
    """Refresh months from the stored days strictly after the cutoff, and return all cells."""
    return _run_refresh_task(spark, data_dir, MONTH, run_at, lag)


def year_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF, lag: int = 1
) -> DataFrame:
    """Refresh years from the stored months strictly after the cutoff, and return all cells."""
    return _run_refresh_task(spark, data_dir, YEAR, run_at, lag)


def aggregator_cycle(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = AS_OF,
    policy: RefreshPolicy = STRICT_POLICY,
) -> DataFrame:
    """Run a full refresh cycle, with exclusive cutoffs by default, and return all cells."""
    store = create_working_store(spark, data_dir, CELLS)
    run_cycle(store, run_at, policy)
    return store.read(CELLS)


def refresh_cycle_inclusive(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = AS_OF,
    policy: RefreshPolicy = INCLUSIVE_POLICY,
) -> DataFrame:
    """Run a full cycle that includes rows on the cutoff and last week, and return all cells."""
    return aggregator_cycle(spark, data_dir, run_at, policy)
