"""Validate the metadata and reconcile it with the samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    isnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from gaugefold.functions.measures import sum_columns
from gaugefold.operators.membership import get_declared_series, explode_memberships
from gaugefold.operators.rollup import by_hour, union_all
from gaugefold.operators.selection import filter_minute_samples, get_valid_bounds
from gaugefold.schemas import ID_LIST, SERIES_KEY
from gaugefold.sources.tables import (
    INSTANCES,
    PARAMETERS,
    PROJECTS,
    SAMPLES,
    read_tables,
)


def _find_unmatched_ids(
    entities: DataFrame, id_column: str, lookup: DataFrame
) -> DataFrame:
    return entities.join(lookup.select(id_column).distinct(), id_column, "anti").select(
        col(id_column).alias("subject_id"), array().cast(ID_LIST).alias("unknown_ids")
    )


def _find_dangling_references(
    references: DataFrame, id_column: str, foreign_key: str, dimension: DataFrame
) -> DataFrame:
    """Collect each entity's foreign keys missing from ``dimension``, bounded by its list's size."""
    return (
        references.join(dimension, foreign_key, "anti")
        .groupBy(col(id_column).alias("subject_id"))
        .agg(sort_array(collect_list(foreign_key)).alias("unknown_ids"))
    )


def find_metadata_issues(
    projects: DataFrame, instances: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Return one row per ``issue`` and affected project, instance or parameter."""
    memberships = explode_memberships(projects)
    declared_series = get_declared_series(instances)
    issues = {
        "empty_project": _find_unmatched_ids(projects, "project_id", memberships),
        "unknown_instances": _find_dangling_references(
            memberships, "project_id", "instance_id", instances
        ),
        "empty_instance": _find_unmatched_ids(
            instances, "instance_id", declared_series
        ),
        "unknown_parameters": _find_dangling_references(
            declared_series, "instance_id", "parameter_id", parameters
        ),
        "unowned_instance": _find_unmatched_ids(instances, "instance_id", memberships),
        "unusable_bounds": _find_unmatched_ids(
            parameters, "parameter_id", get_valid_bounds(parameters)
        ),
    }
    return union_all(
        df.select(lit(issue).alias("issue"), "*") for issue, df in issues.items()
    )


def find_orphans(
    raw_samples: DataFrame, projects: DataFrame, instances: DataFrame
) -> DataFrame:
    """Return counts and time ranges, over all periods and values, for series with no project."""
    hourly_stats = by_hour(raw_samples).agg(
        count("*").alias("row_count"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )
    series_stats = hourly_stats.groupBy(*SERIES_KEY).agg(
        *sum_columns("row_count"),
        count("*").alias("hour_count"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )
    registered_instances = instances.select(
        "instance_id", lit(True).alias("registered")
    )
    return (
        series_stats.join(explode_memberships(projects), "instance_id", "anti")
        .join(registered_instances, "instance_id", "left")
        .fillna({"registered": False})
    )


def reconcile_declared_series(
    raw_samples: DataFrame, instances: DataFrame
) -> DataFrame:
    """Classify each declared or observed series as ``reporting``, ``silent`` or ``undeclared``."""
    observed_series = (
        filter_minute_samples(raw_samples)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("sample_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    declared_series = get_declared_series(instances).withColumn("declared", lit(True))
    status = (
        when(isnull("declared"), "undeclared")
        .when(isnull("sample_count"), "silent")
        .otherwise("reporting")
    )
    return observed_series.join(declared_series, list(SERIES_KEY), "full").select(
        *SERIES_KEY,
        status.alias("status"),
        zeroifnull("sample_count").alias("sample_count"),
        "first_time",
        "last_time",
    )


def metadata_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling ids, empty lists, unowned instances and invalid bounds before jobs run."""
    return find_metadata_issues(
        *read_tables(spark, data_dir, PROJECTS, INSTANCES, PARAMETERS)
    )


def orphan_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the samples excluded from all rollups because their instance has no project."""
    return find_orphans(*read_tables(spark, data_dir, SAMPLES, PROJECTS, INSTANCES))


def series_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the series that instances declare with those observed in the samples."""
    return reconcile_declared_series(*read_tables(spark, data_dir, SAMPLES, INSTANCES))
