"""Incrementally mirror the cell table to plain Parquet at a fixed path.

Consumers read ``<target>/cells``, or a single grain such as ``<target>/cells/grain=day``. Each
partition's directory name includes its version, so stale partitions can be detected from the mirror
itself and the cost of a sync is proportional to the changes since the last one.

A new partition version is published atomically before the old one is moved out. An interrupted sync
therefore leaves every cell readable, with at most one partition duplicated until the next run. Old
versions are archived in ``<target>/superseded``; nothing is deleted.
"""

from collections import defaultdict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gaugefold.schemas import CELL
from gaugefold.sources.files import Folder
from gaugefold.sources.tables import CELLS, Store

_CURRENT, _SLICES = "cells", "grain=*/slice=*"


def _list_published_versions(root: Folder) -> dict[str, set[str]]:
    versions = defaultdict(set)
    for path in root.glob(f"{_CURRENT}/{_SLICES}/edition=*"):
        partition, _, version = path.removeprefix(f"{_CURRENT}/").partition("/edition=")
        versions[partition].add(version)
    return versions


def mirror_cells(store: Store, target: str) -> str:
    """Sync the mirror in ``target`` with the maintained cells and return the path to read."""
    table = store.table(CELLS)
    root = Folder(store.spark, target)
    run_id = uuid4().hex
    if not table.exists():
        raise FileNotFoundError(f"{store.path} maintains no cells to publish.")
    if not root.exists(_CURRENT):
        root.make(_CURRENT)
    latest = table.editions()
    published = _list_published_versions(root)
    staging_dir = f"drafts/{run_id}"
    if changed := [
        name for name, version in latest.items() if version not in published[name]
    ]:
        table.copy_partitions(changed, root / staging_dir)
    staged_paths = set(root.glob(f"{staging_dir}/{_SLICES}"))
    for name in sorted(latest.keys() | published.keys()):
        if f"{staging_dir}/{name}" in staged_paths:
            root.publish(
                f"{staging_dir}/{name}", f"{_CURRENT}/{name}/edition={latest[name]}"
            )
        for version in published[name] - {latest.get(name)}:
            stale_path = f"{name}/edition={version}"
            root.publish(
                f"{_CURRENT}/{stale_path}", f"superseded/{run_id}/{stale_path}"
            )
    return root / _CURRENT


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    """Read all published files under ``path`` as plain Parquet, as an external consumer would."""
    return spark.read.schema(CELL).parquet(path, recursiveFileLookup=True)
