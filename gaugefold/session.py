"""Build a Spark session tuned for these jobs.

The settings only affect performance: every job returns the same result in a custom session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a hot instance or project, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small cached micro-batches into a few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Every micro-batch and cycle runs the same plans, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, files are cheap to list and open, and small tables should still use all cores.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def is_local(master: str) -> bool:
    """Return whether the master URL selects local (single-JVM) mode."""
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    local_settings = LOCAL_SETTINGS if master and is_local(master) else {}
    builder = SparkSession.builder.appName("gaugefold")
    builder = builder.config(map={**SETTINGS, **local_settings, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()
