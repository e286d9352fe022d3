"""Upserts on plain Parquet, which has no ``MERGE``.

Every write goes to a new folder, a *layer*, and becomes visible through an atomic commit. A run
that fails before committing leaves the table unchanged.

An upsert writes only its own rows, to a single folder and without a shuffle, so late data does not
rewrite old partitions and clock skew does not create many small files. Reads deduplicate to the
latest row per key (merge-on-read). Only rows that pending upserts may affect are merged; the rest
are a plain scan. Compaction restores one folder per partition.

A table supports one writer at a time. This module never deletes or overwrites a file.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from hashlib import sha256
from operator import or_
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct

from gaugefold.functions.clock import DayRange
from gaugefold.functions.grains import Grain
from gaugefold.operators.joins import few, split_by_keys
from gaugefold.operators.latest import latest_of_few
from gaugefold.operators.sizing import small_splits
from gaugefold.schemas import BOOLEAN, LONG, MEASURES, schema
from gaugefold.sources.commits import (
    Commit,
    WriteConflict,
    has_commit,
    last_commit,
    publish_commit,
)
from gaugefold.sources.files import Folder
from gaugefold.sources.layout import TableSpec, in_partitions, count_rows_by_partition

# Measures have high cardinality, so dictionary encoding would only slow down writes.
_WRITE_OPTIONS = {
    "maxRecordsPerFile": 20_000_000,
    **{f"parquet.enable.dictionary#{measure}": False for measure in MEASURES},
}

_METADATA_SCHEMA = schema(_commit=LONG, _removed=BOOLEAN)

# Filters a table's rows using only their key columns.
KeyFilter = Callable[[DataFrame], DataFrame]


class BatchId(NamedTuple):
    """Identifies a micro-batch of a stream."""

    stream: str
    number: int


@dataclass
class WriteResult:
    """The output of a write, read back from its files to avoid recomputation downstream."""

    table: KeyedTable
    folders: dict[str, str]

    @cached_property
    def _stored(self) -> DataFrame:
        return self.table.scan(set(self.folders.values()))

    @property
    def is_empty(self) -> bool:
        """Whether the write neither upserted nor deleted any rows."""
        return not self.folders

    @property
    def rows(self) -> DataFrame:
        """The inserted or updated rows."""
        return self._stored.filter("NOT _removed").selectExpr(
            *self.table.spec.schema.names
        )

    @property
    def removed(self) -> DataFrame:
        """The rows submitted for deletion."""
        return self._stored.filter("_removed").selectExpr(*self.table.spec.schema.names)

    @property
    def days(self) -> list[date]:
        """The dates affected by the write, for rows partitioned by day."""
        return [self.table.spec.days_of(partition)[0] for partition in self.folders]


class KeyedTable:
    """A Parquet-backed table with one row per key."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return has_commit(self.folder)

    def version(self) -> int:
        """Return the table version, which is the number of committed writes."""
        return last_commit(self.folder).number

    def editions(self) -> dict[str, str]:
        """Return a version hash for each partition, which changes with every write to it."""
        return {
            partition: "v" + sha256(" ".join(folders).encode()).hexdigest()[:16]
            for partition, folders in last_commit(self.folder).folders.items()
        }

    def read(
        self,
        grain: Grain | None = None,
        days: Sequence[DayRange] | None = None,
        only: KeyFilter | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table; later writes do not affect the returned DataFrame.

        ``grain`` and ``days`` prune partitions. Partitions are read in full, so the result may
        include rows from neighbouring days. ``only`` filters rows before layers are merged, so
        looking up a few keys does not shuffle whole partitions.
        """
        return self.read_grains({grain: days}, only)

    def read_grains(
        self,
        days_by_grain: Mapping[Grain | None, Sequence[DayRange] | None],
        only: KeyFilter | None = None,
    ) -> DataFrame:
        """Like ``read``, for several grains in one scan, each with its own date ranges."""
        commit = last_commit(self.folder)
        partitions = [
            partition
            for partition in commit.folders
            if any(
                self.spec.may_hold(partition, *criteria)
                for criteria in days_by_grain.items()
            )
        ]
        return self._current(commit, partitions, only)

    def copy_partitions(self, partitions: Sequence[str], path: str) -> None:
        """Export the current rows of ``partitions`` to a new path as plain partitioned Parquet."""
        df = self._current(last_commit(self.folder), partitions)
        writer = self._partition_writer(df.withColumns(self.spec.partition_columns()))
        writer.options(**_WRITE_OPTIONS).parquet(path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            publish_commit(self.folder, Commit())

    def replace(self, df: DataFrame, *, clustered: bool = True) -> WriteResult:
        """Atomically overwrite the table with ``df``, which must have one row per key.

        If ``clustered`` is false, rows are written without a shuffle or sort. This suits a copy
        that is read only a few times.
        """
        commit = last_commit(self.folder)
        df = self._stamped(commit, df)
        result = (
            self._write_partitions(df) if clustered else self._write_folder(commit, df)
        )
        commit.folders.clear()
        commit.compacted.clear()
        commit.add(result.folders)
        publish_commit(self.folder, commit)
        return result

    def upsert(
        self,
        df: DataFrame,
        *,
        remove: DataFrame | None = None,
        batch: BatchId | None = None,
    ) -> WriteResult:
        """Upsert ``df`` and delete the keys in ``remove`` in a single commit.

        Keys must be unique across both inputs. With ``batch``, the write is idempotent: a replay
        changes nothing and returns the result of the first attempt.
        """
        commit = last_commit(self.folder)
        if batch and (previous_result := self._written_by(commit, batch)):
            return previous_result
        changes = self._stamped(commit, df, remove).sortWithinPartitions(
            *self.spec.row_order()
        )
        with small_splits(self.spark):
            result = self._write_folder(commit, changes)
        commit.add(result.folders)
        if batch:
            commit.batches[batch.stream] = {
                "number": batch.number,
                "folders": result.folders,
            }
        to_compact = [
            p for p, dirs in commit.folders.items() if len(dirs) > self.spec.max_layers
        ]
        self._rewrite(commit, to_compact)
        publish_commit(self.folder, commit)
        return result

    def remove(self, keys: DataFrame) -> WriteResult:
        """Delete the rows matching ``keys``, which must not contain duplicates."""
        return self.upsert(self.scan([]), remove=keys)

    def compact(self) -> None:
        """Merge pending upserts into their partitions, so reads become plain scans again."""
        commit = last_commit(self.folder)
        if self._compact(commit):
            publish_commit(self.folder, commit)

    def drop_before(self, day: date, grain: Grain | None = None) -> None:
        """Drop the partitions that end before ``day``, optionally for one grain only.

        This is metadata-only, unless they share a folder with retained partitions, which triggers
        a compaction.
        """
        commit = last_commit(self.folder)
        dropped_folders = commit.remove(
            partition
            for partition in commit.folders
            if self.spec.may_hold(partition, grain)
            and self.spec.days_of(partition)[1] < day
        )
        if dropped_folders & commit.folders_of(commit.folders):
            self._compact(commit)
        publish_commit(self.folder, commit)

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read all rows in the given data folders, including superseded rows and tombstones."""
        storage_schema = schema(
            self.spec.schema, _METADATA_SCHEMA, self.spec.partition_schema
        )
        if not folders:
            null_row_df = self.spark.range(1).select(
                lit(None).cast(storage_schema).alias("row")
            )
            return null_row_df.select("row.*").limit(0)
        paths = [self.folder / name for name in sorted(folders)]
        return self.spark.read.schema(storage_schema).parquet(*paths)

    def _current(
        self, commit: Commit, partitions: Sequence[str], only: KeyFilter | None = None
    ) -> DataFrame:
        by_min_commit = defaultdict(list, {0: []})
        for partition in partitions:
            by_min_commit[commit.compacted.get(partition, 0)].append(partition)
        filters = (
            in_partitions(ps) & (col("_commit") >= n) for n, ps in by_min_commit.items()
        )
        predicate = reduce(or_, filters)

        def scan(folders: Collection[str]) -> DataFrame:
            return (
                self.scan(folders)
                .filter(predicate)
                .drop(*self.spec.partition_schema.names)
            )

        folders = commit.folders_of(partitions)
        upserts = {
            folder
            for partition in partitions
            for folder in commit.folders[partition][1:]
        }
        pending_count = sum(commit.sizes.get(name, math.inf) for name in upserts)
        if upserts and not only and few(pending_count):
            df = self._patched(scan(folders - upserts), scan(upserts), len(upserts))
        elif upserts and not only:
            base = scan(folders - upserts)
            updates = scan(upserts)
            matched, unmatched = split_by_keys(
                base, updates, self.spec.key, pending_count
            )
            df = unmatched.unionByName(self._latest(updates.unionByName(matched)))
        else:
            df = only(scan(folders)) if only else scan(folders)
            df = self._latest(df) if upserts else df
        return df.filter("NOT _removed").selectExpr(*self.spec.schema.names)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_of_few(df, self.spec.key, (*self.spec.version, "_commit"))

    def _patched(
        self, base: DataFrame, updates: DataFrame, num_layers: int
    ) -> DataFrame:
        """Merge a small set of updates into ``base`` without shuffling the unmatched rows."""
        key_cols = list(self.spec.key)
        updated_keys = broadcast(updates.select(struct(key_cols).alias("_key")))
        key_matches = struct(key_cols) == col("_key")
        if self.spec.version:
            updates = self._latest(
                updates.unionByName(base.join(updated_keys, key_matches, "semi"))
            )
        elif num_layers > 1:
            updates = self._latest(updates)
        return base.join(updated_keys, key_matches, "anti").unionByName(updates)

    def _stamped(
        self, commit: Commit, df: DataFrame, remove: DataFrame | None = None
    ) -> DataFrame:
        """Union ``df`` with tombstones for ``remove``, and add metadata and partition columns."""
        df = df.withColumn("_removed", lit(False))
        if remove is not None:
            tombstones = remove.withColumn("_removed", lit(True))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        df = df.withColumn("_commit", lit(commit.number + 1))
        typed_df = df.to(schema(self.spec.schema, _METADATA_SCHEMA))
        return typed_df.withColumns(self.spec.partition_columns())

    def _write_folder(self, commit: Commit, df: DataFrame) -> WriteResult:
        """Write a layer whose partitions all share one folder."""
        layer = self._new_layer(df.write)
        layer_df = self.spark.read.schema(self.spec.partition_schema).parquet(
            self.folder / layer
        )
        row_counts = count_rows_by_partition(layer_df)
        commit.sizes[layer] = sum(row_counts.values())
        return WriteResult(self, dict.fromkeys(row_counts, layer))

    def _write_partitions(self, df: DataFrame) -> WriteResult:
        """Write a layer with one folder per partition."""
        folders = self._partition_folders(self._new_layer(self._partition_writer(df)))
        return WriteResult(self, {name.partition("/")[2]: name for name in folders})

    def _partition_writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer. Large partitions are split across tasks by key range."""
        sort_cols = self.spec.row_order()
        repartitioned_df = df.repartitionByRange(*sort_cols) if self.spec.time else df
        writer = repartitioned_df.sortWithinPartitions(*sort_cols).write
        return writer.partitionBy(*self.spec.partition_schema.names)

    def _new_layer(self, writer: DataFrameWriter) -> str:
        layer = f"layer-{uuid4().hex[:16]}"
        writer.options(**_WRITE_OPTIONS).parquet(self.folder / layer)
        return layer

    def _partition_folders(self, layer: str) -> list[str]:
        patterns = [f"{name}=*" for name in self.spec.partition_schema.names]
        return self.folder.glob("/".join([layer, *patterns]))

    def _rewrite(self, commit: Commit, partitions: Sequence[str]) -> None:
        """Compact each of the given partitions into its own folder."""
        if partitions:
            result = self._write_partitions(
                self._stamped(commit, self._current(commit, partitions))
            )
            commit.remove(partitions)
            commit.add(result.folders)
            commit.compacted |= dict.fromkeys(partitions, commit.number + 1)

    def _compact(self, commit: Commit) -> bool:
        """Rewrite every partition with rows in a shared folder, so no such folder stays in use."""
        to_compact = [
            p for p, dirs in commit.folders.items() if not dirs[-1].endswith(p)
        ]
        self._rewrite(commit, to_compact)
        commit.compacted.clear()
        return bool(to_compact)

    def _written_by(self, commit: Commit, batch: BatchId) -> WriteResult | None:
        last = commit.batches.get(batch.stream)
        if last is None or last["number"] < batch.number:
            return None
        if last["number"] > batch.number:
            raise WriteConflict(
                f"{self.folder.path} already holds batch {last['number']} of {batch.stream}, but "
                f"was sent batch {batch.number}: the stream has lost its checkpoint."
            )
        return WriteResult(self, last["folders"])
