"""Reassign stored cells to their owning project and align them to their bucket start.

Only changed cells are written, and their old keys are deleted in the same commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_first, coalesce, col, struct, when

from gaugefold.functions.grains import GRAINS, by_grain
from gaugefold.operators.latest import top_n_per_key
from gaugefold.operators.membership import with_owner
from gaugefold.operators.rollup import propagate_changes, explode_to_parent_keys
from gaugefold.plans.quality.audits import average_not_nominal, nominal_sample_count
from gaugefold.schemas import CELL, CELL_KEY, PROJECT_SERIES_KEY
from gaugefold.sources.keyed_table import WriteResult
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import CELLS, PROJECTS, Store, create_working_store


def _select_cells_to_insert(
    rekeyed: DataFrame, stored: DataFrame, origin_col: str
) -> DataFrame:
    """Return the rekeyed cell with the lowest ``origin_col`` for each key not already stored."""
    deduplicated = top_n_per_key(rekeyed, CELL_KEY, [asc(origin_col)], 1)
    return deduplicated.join(stored, list(CELL_KEY), "anti").select(
        *CELL.names, origin_col
    )


def _recompute_merged_parents(stored: DataFrame, reassigned: DataFrame) -> DataFrame:
    """Recompute cells above the hour grain where cells from several projects collide on one key.

    Each colliding cell covers only its own project's children, so it is recomputed from the
    children of all projects. If children have expired, the colliding cell with the largest
    absolute sum is used instead.
    """
    key_cols = list(CELL_KEY)
    target_cells = stored.join(reassigned, list(PROJECT_SERIES_KEY), "semi")
    candidates = materialize(
        target_cells.unionByName(reassigned, allowMissingColumns=True)
    )
    is_parent = col("time_period").isin([grain.tag for grain in GRAINS if grain.child])
    duplicate_keys = (
        candidates.filter(is_parent).groupBy(key_cols).count().filter("count > 1")
    )
    sort_order = [
        when(is_parent, F.abs("sum_value")).desc(),
        asc_nulls_first("stored_project_id"),
    ]
    deduplicated = materialize(
        top_n_per_key(candidates, key_cols, sort_order, 1).select(*CELL.names)
    )

    exploded = explode_to_parent_keys(
        deduplicated.withColumn("child", struct("*")), GRAINS[1:]
    )
    children = (
        exploded.filter("as_child")
        .join(duplicate_keys, key_cols, "semi")
        .select("child.*")
        .distinct()
    )
    recomputed = materialize(
        propagate_changes(children, deduplicated, keep_history=True).filter("NOT held")
    )
    fallback_cells = deduplicated.join(duplicate_keys, key_cols, "semi").join(
        recomputed, key_cols, "anti"
    )
    return recomputed.drop("held").unionByName(fallback_cells)


def reassign_cells(store: Store, *, unite: bool = True) -> DataFrame:
    """Reassign every cell of an owned instance to its owner, and return the inserted cells.

    On a key collision, the existing cell wins, or otherwise the one from the lowest project ID.
    With ``unite``, this applies only to hour cells, and coarser cells are recomputed in the same
    commit. ``stored_project_id`` holds the original project of each inserted cell.
    """
    cell_table = store.cells()
    stored = cell_table.read()
    renamed = stored.withColumnRenamed("project_id", "stored_project_id")
    owner_changed = col("project_id") != col("stored_project_id")
    reassigned = materialize(
        with_owner(renamed, store.read(PROJECTS)).filter(owner_changed)
    )
    upserts = inserts = materialize(
        _select_cells_to_insert(reassigned, stored, "stored_project_id")
    )
    if unite:
        merged_parents = _recompute_merged_parents(stored, reassigned)
        upserts = (
            inserts.join(merged_parents, list(CELL_KEY), "anti")
            .select(*CELL.names)
            .union(merged_parents)
        )
    cell_table.upsert(
        upserts, remove=reassigned.withColumn("project_id", col("stored_project_id"))
    )
    return inserts


def clean_cells(store: Store) -> WriteResult:
    """Fix legacy data errors in cells of a known grain before they are rolled up into parents.

    A misaligned cell would be double-counted alongside the aligned one. The earliest one in each
    bucket moves to the bucket start if no cell exists there; the rest are deleted. An average that
    differs from the nominal average is recomputed from the sum.
    """
    cell_table = store.cells()
    stored = cell_table.read()
    bucket_start = by_grain(lambda grain: grain.start("time"))
    is_misaligned = col("time") != bucket_start
    invalid_cells = materialize(stored.filter(is_misaligned | average_not_nominal()))
    realigned = invalid_cells.filter(is_misaligned).withColumns(
        {"stored_time": col("time"), "time": bucket_start}
    )
    inserts = _select_cells_to_insert(realigned, stored, "stored_time").drop(
        "stored_time"
    )
    nominal_avg = when(average_not_nominal(), col("sum_value") / nominal_sample_count())
    upserts = invalid_cells.filter(~is_misaligned).unionByName(inserts)
    return cell_table.upsert(
        upserts.withColumn("avg_value", nominal_avg.otherwise(col("avg_value"))),
        remove=invalid_cells.filter(is_misaligned),
    )


def cells_reassign_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign cells to their current owners and return all cells with their original project."""
    store = create_working_store(spark, data_dir, CELLS)
    original_projects = reassign_cells(store, unite=False).select(
        *CELL_KEY, "stored_project_id"
    )
    original_project_id = coalesce("stored_project_id", "project_id").alias(
        "stored_project_id"
    )
    return (
        store.read(CELLS)
        .join(original_projects, list(CELL_KEY), "left")
        .select(*CELL.names, original_project_id)
    )


def cell_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix misaligned timestamps and legacy averages, and return all cells."""
    store = create_working_store(spark, data_dir, CELLS)
    clean_cells(store)
    return store.read(CELLS)
