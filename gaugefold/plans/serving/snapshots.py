"""Export cell snapshots for consumers that cannot read the table's layers and commits."""

from collections.abc import Mapping
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from gaugefold.functions.clock import TimeRange
from gaugefold.functions.grains import GRAINS
from gaugefold.operators.rollup import union_all
from gaugefold.plans.maintenance.refresh import RefreshPolicy
from gaugefold.sources.files import Folder
from gaugefold.sources.foreign import with_zoned_times
from gaugefold.sources.tables import CELLS, Store


def read_cells_since(store: Store, since: datetime | None) -> DataFrame:
    """Read cells from the buckets containing ``since`` onwards, in the store's time zone."""
    no_lag_policy = RefreshPolicy(dict.fromkeys(GRAINS, 0), zone=store.zone())
    windows = {
        grain: no_lag_policy.window(grain, since) if since else TimeRange()
        for grain in GRAINS
    }
    grain_dfs = (
        store.read(CELLS, grain, [w.days]).filter(w.holds())
        for grain, w in windows.items()
    )
    return with_zoned_times(union_all(grain_dfs))


def publish_cells(
    store: Store,
    target: str,
    since: datetime | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> str:
    """Write the maintained cells as plain files with one row per key, and return their path.

    The snapshot is published atomically under ``target`` and named after the cell table's version.
    The latest snapshot therefore sorts last, readers of older snapshots are unaffected, and
    re-exporting the same version is a no-op.
    """
    target_dir = Folder(store.spark, target)
    name = f"snapshot={store.table(CELLS).version():012d}"
    if since:
        name += f"-since-{since:%Y%m%dT%H%M}"
    if not target_dir.exists(name):
        staging_dir = f"_draft-{uuid4().hex}"
        read_cells_since(store, since).write.save(
            target_dir / staging_dir, file_format, **(options or {})
        )
        target_dir.publish(staging_dir, name)
    return target_dir / name
