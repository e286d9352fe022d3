"""The command line: one command for each job that a scheduler or an operator starts."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugefold.defaults import LOOKBACK_DAYS
from gaugefold.functions.clock import TimeRange, Zone, to_naive_utc
from gaugefold.functions.grains import GRAINS, Grain
from gaugefold.plans.ingest import imports, lines, writes
from gaugefold.plans.maintenance import (
    backfill,
    housekeeping,
    refresh,
    repair,
    retention,
    run_log,
)
from gaugefold.plans.maintenance.deliveries import ingest_deliveries
from gaugefold.plans.maintenance.retirement import purge_retired
from gaugefold.plans.metadata import catalog
from gaugefold.plans.serving import mirror, snapshots
from gaugefold.plans.serving.series import read_series
from gaugefold.queries import all_queries
from gaugefold.session import build_session
from gaugefold.sources.landing import WRITE_FEED
from gaugefold.sources.tables import CELLS, RUNS, SAMPLES, Store
from gaugefold.streaming import hours, ingest, lateness, monitors, ownership

_GRAINS_BY_UNIT = {grain.unit: grain for grain in GRAINS}
_MAIN_TABLES = {spec.name: spec for spec in (SAMPLES, CELLS)}
_STREAMING_JOBS = {
    job.name: job
    for job in (
        hours.HOUR_ROLLUP,
        hours.CASCADE,
        ingest.MINUTE_INGEST,
        ingest.WRITE_REPAIR,
        ingest.CORRECTIONS,
        ingest.LINES_INGEST,
        lateness.LATE_ROUTING,
        lateness.OPEN_HOURS,
        monitors.SLIDING_LOAD,
        monitors.THRESHOLD_ALERTS,
        monitors.UPTIME_SESSIONS,
        ownership.METADATA_REFRESH,
    )
}


def _utc_now() -> datetime:
    return to_naive_utc(datetime.now(UTC))


def _cycle(store: Store, args: Namespace) -> None:
    """Refresh the recent hours, days, weeks, months and years, in that order. Run it hourly."""
    base = refresh.STRICT_POLICY if args.strict else refresh.INCLUSIVE_POLICY
    lags = {**base.lags, **dict(args.lag)}
    zone = args.zone or store.zone()
    policy = refresh.RefreshPolicy(lags, args.strict, args.fail_on_orphans, zone)
    grains = [grain for grain in GRAINS if not args.only or grain.unit in args.only]
    started = _utc_now()
    store.adopt(CELLS, RUNS)
    refresh.run_cycle(store, args.run_at, policy, grains)
    ran = {grain: policy.lag(grain) for grain in grains}
    run_log.log_runs(store, ran, args.run_at, args.run_at + (_utc_now() - started))


def _rebuild(store: Store, args: Namespace) -> None:
    """Replace all cells by those of the samples, or recompute what lies above the stored days."""
    if args.from_days:
        store.adopt(CELLS)
        backfill.rebuild_calendar(store)
    else:
        store.adopt()
        backfill.rebuild_all(store)


def _catch_up(store: Store, args: Namespace) -> None:
    """Compute the hours that no logged run closed, and the cells above them."""
    store.adopt(CELLS)
    repair.backfill_missed_hours(store, args.run_at, args.days)


def _repair(store: Store, args: Namespace) -> None:
    """Recompute hours that are stale, have late samples or have got an owner, and all above."""
    store.adopt(CELLS)
    lateness.backfill_late_samples(store)
    repair.backfill_orphans(store)
    repair.repair_stale_hours(store, args.run_at, args.days)


def _write_samples(store: Store, accepted: DataFrame, args: Namespace) -> None:
    if args.repair:
        store.adopt(SAMPLES, CELLS)
        repair.write_and_repair(store, accepted)
    else:
        store.adopt(SAMPLES)
        writes.upsert_samples(store, accepted)


def _ingest(store: Store, args: Namespace) -> None:
    """Upsert the writes in the new Parquet files of a landing folder into the samples."""
    accept = writes.accept_minutes if args.catalogued_minutes else writes.accept_writes
    with store.new_files(args.landing, "ingest") as files:
        if files:
            _write_samples(
                store, accept(store, WRITE_FEED.read(store.spark, *files)), args
            )


def _load_lines(store: Store, args: Namespace) -> None:
    """Upsert the JSON lines in the new files of a landing folder, and quarantine invalid ones."""
    with store.new_files(args.landing, "lines") as files:
        if files:
            _write_samples(
                store, lines.lines_to_writes(lines.load_lines(store, *files)), args
            )


def _take_up(store: Store, args: Namespace) -> None:
    """Apply the sample and line files delivered since the last run to the samples and all cells."""
    ingest_deliveries(store, args.samples, args.lines)


def _import(store: Store, args: Namespace) -> None:
    """Upsert samples or cells from any Spark source, binding its columns by name."""
    spec = _MAIN_TABLES[args.table]
    store.adopt(spec)
    rows = store.spark.read.load(args.source, args.format, **dict(args.option))
    imports.import_rows(store, spec, rows)


def _export(store: Store, args: Namespace) -> None:
    """Publish the cells from a given time on as a snapshot, or send them to a keyed database."""
    store.adopt(CELLS)
    options = dict(args.option)
    if args.target:
        print(
            snapshots.publish_cells(
                store, args.target, args.since, args.format, options
            )
        )
    else:
        cells = snapshots.read_cells_since(store, args.since)
        cells.write.save(format=args.format, mode="append", **options)


def _mirror(store: Store, args: Namespace) -> None:
    """Bring a plain Parquet copy of the cells up to date, and print the folder to read."""
    store.adopt(CELLS)
    print(mirror.mirror_cells(store, args.target))


def _series(store: Store, args: Namespace) -> None:
    """Show the newest samples or cells of one series."""
    grain = _GRAINS_BY_UNIT.get(args.grain)
    window = TimeRange(args.since, args.until)
    read_series(store, args.instance, args.parameter, grain, window).show(
        args.rows, truncate=False
    )


def _metadata(store: Store, _: Namespace) -> None:
    """Apply the membership edits and publish the project table that the other jobs read."""
    catalog.publish_snapshot(store)


def _reassign(store: Store, _: Namespace) -> None:
    """Move stored cells to their instances' current owners."""
    store.adopt(CELLS)
    housekeeping.reassign_cells(store)


def _clean(store: Store, _: Namespace) -> None:
    """Put stray cells on their bucket's start, and recompute averages that are not nominal."""
    store.adopt(CELLS)
    housekeeping.clean_cells(store)


def _expire(store: Store, args: Namespace) -> None:
    """Archive old samples and drop old hour cells, first adding the cells that they still lack."""
    store.adopt(SAMPLES, CELLS)
    retention.expire_samples(store, args.run_at, args.sample_days)
    retention.expire_hours(store, args.run_at, args.hour_days)


def _purge(store: Store, _: Namespace) -> None:
    """Archive all samples and cells of the instances that have left their last project."""
    store.adopt(SAMPLES, CELLS)
    purge_retired(store)


def _compact(store: Store, _: Namespace) -> None:
    """Merge the upserts of samples and cells, and print the paths that no table uses any more."""
    for spec in _MAIN_TABLES.values():
        store.table(spec).compact()
    for path in store.unused_paths():
        print(path)


def _stream(store: Store, args: Namespace) -> None:
    """Keep a table current from landing folders, resuming where the job last stopped."""
    job = _STREAMING_JOBS[args.job]
    store.adopt(*job.continues)
    every = timedelta(seconds=args.every) if args.every else None
    query = job.start(
        store, *args.landing, every=every, max_bytes_per_batch=args.max_bytes
    )
    query.awaitTermination()


def _query(store: Store, args: Namespace) -> None:
    """Run a report, or try out a job on a copy, and show or save the result. STORE is only read."""
    query = all_queries()[args.name]
    timed = "run_at" in inspect.signature(query).parameters
    result = query(
        store.spark, store.path, **({"run_at": args.run_at} if timed else {})
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _moment(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _lag(text: str) -> tuple[Grain, int]:
    unit, count = _pair(text)
    if unit not in _GRAINS_BY_UNIT or not count.isdecimal():
        raise ArgumentTypeError(
            f"expected one of {', '.join(_GRAINS_BY_UNIT)} and a count, as in day=7"
        )
    return _GRAINS_BY_UNIT[unit], int(count)


def build_parser() -> ArgumentParser:
    """The parser of all commands; ``run`` in its result is the chosen command's function."""
    parser = ArgumentParser(prog="gaugefold", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Store, Namespace], None], *, timed: bool = False
    ) -> Callable:
        name = run.__name__.lstrip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        options.add_argument("store", metavar="STORE", help="the folder of tables")
        if timed:
            meaning = "an ISO time, in UTC unless it has an offset; by default now"
            options.add_argument(
                "--run-at", type=_moment, default=_utc_now(), help=meaning
            )
        return options.add_argument

    add = command(_cycle, timed=True)
    add(
        "--lag",
        type=_lag,
        action="append",
        default=[],
        help="buckets to go back, as in day=7",
    )
    add(
        "--only",
        choices=_GRAINS_BY_UNIT,
        action="append",
        help="refresh just these grains",
    )
    add(
        "--strict",
        action="store_true",
        help="skip rows exactly on a cutoff, and last week",
    )
    add(
        "--fail-on-orphans",
        action="store_true",
        help="stop if an instance has no project",
    )
    add(
        "--zone",
        type=Zone,
        help="the calendar of a new store, as in Europe/Oslo or +03:00",
    )

    add = command(_rebuild)
    add(
        "--from-days", action="store_true", help="keep hours and days; needs no samples"
    )

    add = command(_catch_up, timed=True)
    add(
        "--days",
        type=int,
        default=LOOKBACK_DAYS,
        help="how far back to look for outages",
    )

    add = command(_repair, timed=True)
    add(
        "--days",
        type=int,
        default=retention.SAMPLE_RETENTION_DAYS,
        help="how far back to compare",
    )

    add = command(_ingest)
    add("landing", metavar="LANDING")
    add(
        "--catalogued-minutes",
        action="store_true",
        help="floor to the minute; refuse the unknown",
    )
    add(
        "--repair",
        action="store_true",
        help="also recompute the cells that the writes touch",
    )

    add = command(_load_lines)
    add("landing", metavar="LANDING")
    add(
        "--repair",
        action="store_true",
        help="also recompute the cells that the lines touch",
    )

    add = command(_take_up)
    add("samples", metavar="SAMPLES", help="the landing folder of Parquet samples")
    add("lines", metavar="LINES", help="the landing folder of agents' lines")

    add = command(_import)
    add("table", choices=_MAIN_TABLES)
    add("--source", help="a path, for the formats that read files")
    add("--format", default="parquet", help="any Spark data source")
    add("--option", type=_pair, action="append", default=[], help="such as header=true")

    add = command(_export)
    add("--since", type=_moment, help="an ISO time; by default the whole history goes")
    add("--target", help="the folder of snapshots, for the formats that write files")
    add("--format", default="parquet", help="any Spark data source")
    add("--option", type=_pair, action="append", default=[], help="such as header=true")

    add = command(_mirror)
    add("target", metavar="TARGET")

    add = command(_series)
    add("instance", type=int, metavar="INSTANCE")
    add("parameter", type=int, metavar="PARAMETER")
    add(
        "--grain",
        choices=_GRAINS_BY_UNIT,
        help="show cells of this grain instead of samples",
    )
    add("--since", type=_moment, help="the first time to show")
    add("--until", type=_moment, help="the first time not to show")
    add("--rows", type=int, default=20, help="how many rows to show")

    add = command(_expire, timed=True)
    add(
        "--sample-days",
        type=int,
        default=retention.SAMPLE_RETENTION_DAYS,
        help="days to keep",
    )
    add(
        "--hour-days",
        type=int,
        default=retention.HOUR_RETENTION_DAYS,
        help="days to keep",
    )

    for plain in (_metadata, _reassign, _clean, _purge, _compact):
        command(plain)

    add = command(_stream)
    add("job", choices=_STREAMING_JOBS)
    add(
        "landing",
        metavar="LANDING",
        nargs="+",
        help="one folder for each feed of the job",
    )
    add(
        "--every",
        type=float,
        help="seconds between batches; without it, stop once caught up",
    )
    add("--max-bytes", type=int, help="about how many bytes of files to take per batch")

    add = command(_query, timed=True)
    add(
        "name",
        metavar="NAME",
        choices=sorted(all_queries()),
        help="one of: %(choices)s",
    )
    add("--out", help="a new folder for the whole result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    store = Store(spark or build_session(args.master), args.store)
    store.check_columns()
    args.run(store, args)
