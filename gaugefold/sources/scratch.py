"""Scratch space in the cluster's shared folder, where results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gaugefold.session import is_local
from gaugefold.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Within ``run_with_intermediate_cleanup``, the Folder that owns the temporary tables to clean up.
_intermediate_owner: ContextVar[Folder | None] = ContextVar("step_maker", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if not is_local(sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugefold-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str, *, temporary: bool = False) -> str:
    """Create a unique folder in the shared one. If temporary, it is deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).make(
        f"{prefix}-{uuid4().hex}", temporary=temporary
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back.

    This truncates the lineage and lets Spark plan downstream joins using the table's actual size.
    """
    spark = rows.sparkSession
    owner = _intermediate_owner.get() or Folder(spark, get_shared_folder(spark))
    path = owner.make(f"stage-{uuid4().hex}", temporary=True) + "/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_with_intermediate_cleanup(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``compute``, ``save`` its result, then delete the intermediate tables it materialized."""
    owner = Folder(spark, get_shared_folder(spark))
    token = _intermediate_owner.set(owner)
    try:
        rows = compute()
    finally:
        _intermediate_owner.reset(token)
    result = save(rows)
    owner.free_temporary()
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
