"""Table definitions for the monitoring database, and the stores that hold them."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugefold import schemas
from gaugefold.functions.clock import DayRange, Zone
from gaugefold.functions.grains import Grain
from gaugefold.operators.latest import latest_of_few
from gaugefold.sources.files import Folder
from gaugefold.sources.keyed_table import KeyedTable, KeyFilter
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import new_folder

logger = logging.getLogger(__name__)

# Samples are versioned by their source write, so applying writes is idempotent and independent of
# order. Samples loaded without a write ID lose ties against any write.
SAMPLES = TableSpec(
    "raw_data",
    schemas.schema(schemas.SAMPLE, write_id=schemas.LONG),
    schemas.SAMPLE_KEY,
    version=("written_at", "write_id"),
    time="time",
    max_layers=240,
)
SAMPLE_ARCHIVE = replace(SAMPLES, name="raw_archive")
CELLS = TableSpec(
    "aggregated_data", schemas.CELL, schemas.CELL_KEY, time="time", graded=True
)
PROJECTS = TableSpec("projects", schemas.PROJECT, ("project_id",))
INSTANCES = TableSpec("instances", schemas.INSTANCE, ("instance_id",))
PARAMETERS = TableSpec("metric_parameters", schemas.PARAMETER, ("parameter_id",))
WRITES = TableSpec("raw_writes", schemas.WRITE, ("write_id",))
LINES = TableSpec("sample_lines", schemas.SAMPLE_LINE, ("line_id",))
CHANGES = TableSpec("project_changes", schemas.PROJECT_CHANGE, ("change_id",))
REQUESTS = TableSpec("read_requests", schemas.READ_REQUEST, ("request_id",))
RUNS = TableSpec("refresh_runs", schemas.REFRESH_RUN, ("run_id",))

INPUT_TABLES = (
    SAMPLES,
    CELLS,
    PROJECTS,
    INSTANCES,
    PARAMETERS,
    WRITES,
    LINES,
    CHANGES,
    REQUESTS,
    RUNS,
)

# Tracks the files that each job has ingested. A file overwritten in place counts as new.
INGESTED_FILES = TableSpec(
    "taken_files",
    schemas.schema(path=schemas.TEXT, length=schemas.LONG, modified=schemas.LONG),
    ("path",),
)

_CALENDAR, _UTC = "_calendar", Zone("UTC")


class CalendarMismatchError(RuntimeError):
    """Raised when a job would write cells in a different time zone from the stored cells."""


class Store:
    """A folder of tables.

    Managed tables, which these jobs write, are stored in ``<name>/``. External tables, which other
    systems deliver, are stored in ``<name>.parquet``, as a file or a folder of files. If ``inputs``
    is set, tables not managed here are read from that store, which is treated as read-only.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: Store | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.inputs = inputs

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return the managed table for ``spec``; it is empty until its first write."""
        return KeyedTable(self.spark, f"{self.path}/{spec.name}", spec)

    def zone(self) -> Zone | None:
        """Return the time zone that defines the stored cells' day boundaries, or None for UTC."""
        root = Folder(self.spark, self.path)
        if not root.exists(_CALENDAR):
            return self.inputs.zone() if self.inputs else None
        zone = Zone(root.read_text(_CALENDAR))
        return None if zone == _UTC else zone

    def cells(self, zone: Zone | None = None) -> KeyedTable:
        """Return the cell table for a job that writes in time zone ``zone`` (UTC by default).

        The first such job sets the store's time zone; jobs that use a different one are rejected.
        """
        root = Folder(self.spark, self.path)
        requested = zone or _UTC
        stored = self.zone()
        if not stored and not root.exists(_CALENDAR):
            temp_name = f"_draft-{uuid4().hex}"
            root.write_text(temp_name, requested.name)
            root.publish(temp_name, _CALENDAR)
        elif requested != (stored := stored or _UTC):
            raise CalendarMismatchError(
                f"{self.path} follows {stored.name}, but this job {requested.name}."
            )
        return self.table(CELLS)

    def adopt(self, *specs: TableSpec) -> None:
        """Bootstrap each managed table from a copy of its external table, if there is one.

        Call this at the start of every run. Existing managed tables are left unchanged, except
        that the sample table ingests any files delivered since the last run.
        """
        for spec in specs:
            if spec != SAMPLES and not self.table(spec).exists() and self.has(spec):
                self.table(spec).replace(self.delivered(spec))
        if SAMPLES in specs or self.table(SAMPLES).exists():
            self._adopt_samples()

    def _adopt_samples(self) -> None:
        table = self.table(SAMPLES)
        if self.inputs:
            if not table.exists() and self.has(SAMPLES):
                table.replace(self.delivered(SAMPLES))
        elif Folder(self.spark, self.path).exists(f"{SAMPLES.name}.parquet"):
            with self.new_files(self.delivered_path(SAMPLES), "adopt") as files:
                df = self.spark.read.schema(SAMPLES.schema).parquet(*files)
                if not table.exists():
                    table.replace(df)
                elif files:
                    table.upsert(latest_of_few(df, SAMPLES.key, SAMPLES.version))

    @contextmanager
    def new_files(
        self, path: str, job: str, *, optional: bool = False
    ) -> Iterator[list[str]]:
        """Yield the files at or below ``path`` that ``job`` has not ingested yet.

        They are marked as ingested only after the block succeeds, so it must be idempotent. Only
        file metadata is collected, as for any file scan. An ``optional`` path need not exist
        before its first delivery.
        """
        if optional and not Folder(self.spark, path).exists(""):
            yield []
            return
        ingested_table = self.table(
            replace(INGESTED_FILES, name=f"{INGESTED_FILES.name}_{job}")
        )
        listing = self.spark.read.load(
            str(path), "binaryFile", recursiveFileLookup=True
        )
        listing = listing.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )
        pending_files = listing.join(
            ingested_table.read(), listing.columns, "anti"
        ).toArrow()
        yield pending_files["path"].to_pylist()
        if pending_files.num_rows:
            ingested_table.upsert(self.spark.createDataFrame(pending_files))

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists, as either a managed or an external table."""
        if self.table(spec).exists():
            return True
        if self.inputs:
            return self.inputs.has(spec)
        return Folder(self.spark, self.path).exists(f"{spec.name}.parquet")

    def read(
        self,
        spec: TableSpec,
        grain: Grain | None = None,
        days: Sequence[DayRange] | None = None,
        only: KeyFilter | None = None,
    ) -> DataFrame:
        """Read a table's current rows with its declared schema, resolving columns by name.

        ``grain`` filters on that grain's exact tag, and ``only`` filters by key. ``days`` only
        prunes the partitions of a managed table and is not a substitute for a row filter.
        """
        table = self.table(spec)
        if table.exists():
            return table.read(grain, days, only)
        df = self.delivered(spec, grain, days)
        return only(df).select(df.columns) if only else df

    def all_samples(
        self, days: Sequence[DayRange] | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Like ``read`` for the sample table, but including archived samples for ``days``.

        Jobs that overwrite hourly cells must use this, or a single very late sample would replace
        the aggregate for its whole hour.
        """
        df = self.read(SAMPLES, days=days, only=only)
        if (
            not self.has(SAMPLE_ARCHIVE)
            or not self.read(SAMPLE_ARCHIVE, days=days).inputFiles()
        ):
            return df
        archived_df = self.read(SAMPLE_ARCHIVE, days=days, only=only)
        return latest_of_few(df.unionByName(archived_df), SAMPLES.key, SAMPLES.version)

    def delivered(
        self,
        spec: TableSpec,
        grain: Grain | None = None,
        days: Sequence[DayRange] | None = None,
    ) -> DataFrame:
        """Read the external table, even if this store has a managed table of the same name."""
        if self.inputs:
            return self.inputs.read(spec, grain, days)
        df = self.spark.read.schema(spec.schema).parquet(self.delivered_path(spec))
        return df.filter(col("time_period") == grain.tag) if grain else df

    def delivered_path(self, spec: TableSpec) -> str | None:
        """Return the external table's Parquet path, or None if the input store manages it."""
        if not self.inputs:
            return f"{self.path}/{spec.name}.parquet"
        return (
            None
            if self.inputs.table(spec).exists()
            else self.inputs.delivered_path(spec)
        )

    def check_columns(self) -> None:
        """Raise if an external table lacks a declared column, which Spark would read as nulls."""
        root = Folder(self.spark, self.path)
        for spec in INPUT_TABLES:
            name = f"{spec.name}.parquet"
            expected = schemas.SAMPLE if spec is SAMPLES else spec.schema
            if root.exists(name) and not self.table(spec).exists():
                actual = {
                    column.lower()
                    for column in self.spark.read.parquet(root / name).columns
                }
                if missing := [
                    column for column in expected.names if column not in actual
                ]:
                    raise ValueError(f"{root / name} lacks the columns {missing}.")

    def unused_paths(self) -> list[str]:
        """List paths that managed tables no longer need, safe to delete while no job is running."""
        root = Folder(self.spark, self.path)
        names = [commit_dir.partition("/")[0] for commit_dir in root.glob("*/_commits")]
        return [
            path
            for name in names
            for path in unused_paths(Folder(self.spark, root / name))
        ]


def read_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    grain: Grain | None = None,
    days: Sequence[DayRange] | None = None,
) -> DataFrame:
    """Read a table from ``data_dir``. See ``Store.read`` for ``grain`` and ``days``."""
    return Store(spark, data_dir).read(spec, grain, days)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order of ``specs``."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def create_working_store(
    spark: SparkSession, data_dir: str, *specs_to_copy: TableSpec
) -> Store:
    """Create a store in the cluster's shared folder, with ``data_dir`` as its read-only input.

    It is initialized with copies of the tables in ``specs_to_copy``, which jobs can safely modify.
    """
    store = Store(spark, new_folder(spark, "store"), inputs=Store(spark, data_dir))
    logger.info("Writing to the new store %s", store.path)
    for spec in specs_to_copy:
        store.table(spec).replace(store.delivered(spec), clustered=False)
    return store
