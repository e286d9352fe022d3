"""Scheduled incremental load for a file-fed store: ingest new files and repair affected cells.

Unlike the refresh cycle, it has no cutoff for late-arriving samples. Only the hours affected by the
delivered files are recomputed, using both stored and archived samples.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit

from gaugefold.functions.clock import to_calendar_date
from gaugefold.operators.joins import broadcast_if_small
from gaugefold.operators.latest import latest_of_few, latest_per_key
from gaugefold.operators.membership import with_owner
from gaugefold.operators.rollup import aggregate_hourly, union_all
from gaugefold.operators.selection import collect_distinct_days, filter_minute_rows
from gaugefold.operators.sizing import spread
from gaugefold.plans.ingest.lines import lines_to_writes, load_lines
from gaugefold.plans.maintenance.refresh import report_orphans
from gaugefold.plans.maintenance.repair import (
    AffectedHours,
    merge_hourly_totals,
    repair_after_deduplicated_writes,
    read_affected_samples,
)
from gaugefold.schemas import LONG, MEASURES, SERIES_KEY
from gaugefold.sources.landing import SAMPLE_FEED
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import CELLS, PROJECTS, SAMPLES, Store


def _delivered_writes(
    store: Store, sample_files: list[str], line_files: list[str]
) -> DataFrame:
    """Return the latest version of each key in these files, quarantining any invalid lines."""
    write_dfs = []
    if sample_files:
        samples = SAMPLE_FEED.read(store.spark, *sample_files)
        write_dfs.append(samples.withColumn("write_id", lit(None).cast(LONG)))
    if line_files:
        line_writes = lines_to_writes(load_lines(store, *line_files))
        write_dfs.append(
            materialize(latest_per_key(line_writes, SAMPLES.key, SAMPLES.version))
        )
    # Keep rows clustered and sorted by series and day, so all downstream copies compress well.
    writes = union_all(write_dfs).withColumn("day", to_calendar_date("time"))
    partition_cols = (*SERIES_KEY, "day")
    dedup_key = (*partition_cols, "time_period", "time")
    latest_writes = latest_of_few(
        spread(writes, writes.count(), *partition_cols), dedup_key, SAMPLES.version
    )
    return materialize(latest_writes.drop("day"))


def _compute_touched_hours(store: Store, writes: DataFrame) -> AffectedHours:
    """Return the hours affected by the writes, with totals materialized for downstream steps.

    The totals of the writes determine which stored samples to read, and are final if none exist.
    """
    minute_writes = filter_minute_rows(writes).to(SAMPLES.schema)
    totals = materialize(aggregate_hourly(minute_writes))
    days = collect_distinct_days(totals)
    samples = materialize(
        read_affected_samples(store, broadcast_if_small(totals, totals.count()), days)
    )
    if sample_count := samples.count():
        # On a version tie the incoming row wins, as it will in the sample table.
        incoming = minute_writes.withColumn("new", lit(True))
        existing = samples.withColumn("new", lit(False))
        totals = materialize(
            merge_hourly_totals(
                incoming, existing, sample_count, (*SAMPLES.version, "new")
            )
        )
    return AffectedHours(days, samples, totals)


def _report_orphan_hours(store: Store, totals: DataFrame) -> None:
    """Record hours of instances with no project in ``orphan_hours``, skipping null series keys."""
    totals_with_owner = with_owner(totals, store.read(PROJECTS), "left")
    orphans = materialize(totals_with_owner.filter(isnull("project_id")))
    if not orphans.isEmpty():
        report_orphans(store, orphans.dropna(subset=SERIES_KEY))


def ingest_deliveries(
    store: Store, samples_dir: str, lines_dir: str, *, keep_history: bool = True
) -> int:
    """Ingest the new sample and line files in these directories, and return the file count.

    The latest version of each key wins; ties prefer lines, then the highest ``line_id``. A cell is
    deleted if all readings in its bucket were set to null. Files are marked as processed only at
    the end and every step is idempotent, so an interrupted run neither loses nor duplicates
    samples. A run with no new files writes nothing.

    ``keep_history`` works as in repairs. It can be disabled if the store started empty and never
    drops hours.
    """
    with (
        store.new_files(
            samples_dir, "sample_deliveries", optional=True
        ) as sample_files,
        store.new_files(lines_dir, "line_deliveries", optional=True) as line_files,
    ):
        if sample_files or line_files:
            cell_table = store.cells()
            sample_table = store.table(SAMPLES)
            store.adopt(SAMPLES, CELLS)
            sample_table.create()
            writes = _delivered_writes(store, sample_files, line_files)
            affected_hours = _compute_touched_hours(store, writes)
            repair_result = repair_after_deduplicated_writes(
                store, writes, keep_history=keep_history, touched=affected_hours
            )
            empty_cells = repair_result.rows.filter(coalesce(*MEASURES).isNull())
            if not empty_cells.isEmpty():
                cell_table.remove(empty_cells)
            sample_table.upsert(writes)
            _report_orphan_hours(store, affected_hours.totals)
        return len(sample_files) + len(line_files)
