"""Decommissioning: archive the history of instances that were removed from their last project.

The data moves to dedicated tables. The expired-sample archive is unsuitable, as repairs read it.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from gaugefold.operators.joins import skew_aware_join
from gaugefold.operators.membership import get_membership_edits, find_retired_instances
from gaugefold.operators.rollup import union_all
from gaugefold.sources.keyed_table import KeyedTable
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import (
    CELLS,
    CHANGES,
    PROJECTS,
    SAMPLES,
    Store,
    create_working_store,
)

RETIRED_SAMPLES = replace(SAMPLES, name="retired_samples")
RETIRED_CELLS = replace(CELLS, name="retired_cells")


def _move_to_archive(
    instances: DataFrame, source_table: KeyedTable, archive_table: KeyedTable
) -> None:
    rows_to_archive = source_table.read(
        only=lambda df: skew_aware_join(df, instances, ["instance_id"], "semi")
    )
    if not rows_to_archive.isEmpty():
        source_table.remove(archive_table.upsert(rows_to_archive).rows)


def purge_retired(store: Store) -> DataFrame:
    """Archive the store-managed samples and cells of retired instances, and return their ids.

    A row is deleted only after it is read back from the archive, so an interruption loses no data,
    and a rerun either completes the move or is a no-op. Only the moved rows are written.
    """
    edits = get_membership_edits(store.read(CHANGES))
    retired_instances = materialize(
        find_retired_instances(store.delivered(PROJECTS), edits)
    )
    for source_spec, archive_spec in (
        (SAMPLES, RETIRED_SAMPLES),
        (CELLS, RETIRED_CELLS),
    ):
        _move_to_archive(
            retired_instances, store.table(source_spec), store.table(archive_spec)
        )
    return retired_instances


def retired_instance_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a purge and return each instance's retired flag and retained and archived row counts."""
    store = create_working_store(spark, data_dir, SAMPLES, CELLS)
    retired_instances = purge_retired(store).withColumn("retired", lit(True))
    specs_by_kind = {
        "kept_samples": SAMPLES,
        "archived_samples": RETIRED_SAMPLES,
        "kept_cells": CELLS,
        "archived_cells": RETIRED_CELLS,
    }
    tagged_rows = union_all(
        store.table(spec).read().select("instance_id", lit(kind).alias("kind"))
        for kind, spec in specs_by_kind.items()
    )
    counts = tagged_rows.groupBy("instance_id").agg(
        *[count_if(col("kind") == kind).alias(kind) for kind in specs_by_kind]
    )
    summary = counts.join(retired_instances, "instance_id", "left").fillna(
        {"retired": False}
    )
    return summary.select("instance_id", "retired", *specs_by_kind)
