"""Detection of multi-instance outages, which suggest a network or collector failure."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from gaugefold.defaults import AS_OF
from gaugefold.functions.clock import timestamp_lit, add_interval, tumbling_window_start
from gaugefold.operators.membership import with_owner
from gaugefold.sources.tables import PROJECTS, SAMPLES, read_tables


def find_project_outages(
    raw_samples: DataFrame,
    projects: DataFrame,
    run_at: datetime,
    slot_duration: timedelta = timedelta(minutes=5),
    min_instances: int = 2,
    min_share: float = 0.5,
) -> DataFrame:
    """Find time slots where over ``min_share`` of a project's active instances stopped reporting.

    Instance churn is normal, so at least ``min_instances`` must also have stopped. More than
    ``min_instances`` must have been reporting, or an outage is indistinguishable from churn.
    ``reporting_before`` counts the instances with any row in the previous slot, and
    ``fell_silent`` counts the subset with none in the current slot. Incomplete slots are excluded.
    """
    active_slots = raw_samples.select(
        "instance_id", tumbling_window_start("time", slot_duration).alias("time")
    ).distinct()
    # Also emit each row into the next slot, so that slot has a row even if it has no samples.
    transitions = (
        active_slots.withColumn("later", explode(lit([0, 1])))
        .groupBy(
            "instance_id",
            add_interval("time", col("later"), slot_duration).alias("slot_start"),
        )
        .agg(F.max("later").alias("before"), F.min("later").alias("silent"))
        .filter(col("slot_start") <= timestamp_lit(run_at - slot_duration))
    )
    return (
        with_owner(transitions, projects)
        .groupBy("project_id", "slot_start")
        .agg(
            F.sum("before").alias("reporting_before"),
            F.sum("silent").alias("fell_silent"),
        )
        .filter(col("fell_silent") >= min_instances)
        .filter(col("reporting_before") > min_instances)
        .filter(col("fell_silent") > min_share * col("reporting_before"))
    )


def shared_silences(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Report five-minute slots in which most of a project's active instances stopped reporting."""
    return find_project_outages(
        *read_tables(spark, data_dir, SAMPLES, PROJECTS), run_at
    )
