"""Build the catalog of expected series, the instance owner lookup and the project snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    zeroifnull,
)

from gaugefold.operators.membership import (
    get_current_memberships,
    get_expected_series,
    get_known_series,
    get_membership_edits,
    explode_memberships,
    owners,
    with_names,
)
from gaugefold.schemas import LONG, PROJECT, PROJECT_SERIES_KEY, schema
from gaugefold.sources.keyed_table import WriteResult
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import (
    CHANGES,
    INSTANCES,
    PARAMETERS,
    PROJECTS,
    Store,
    read_tables,
    create_working_store,
)

# Uses the project table's name, so other jobs on the store read the snapshot instead of the source.
PROJECT_SNAPSHOT = TableSpec(
    PROJECTS.name, schema(PROJECT, series_count=LONG), PROJECTS.key
)


def list_series(
    projects: DataFrame, instances: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Return each expected series once per project of its instance, with labels and bounds."""
    expected_series = get_expected_series(projects, instances, parameters)
    label_columns = ["project_name", "instance_name", "parameter_name", "unit"]
    return (
        with_names(expected_series, projects, instances, parameters)
        .join(
            parameters.select("parameter_id", "min_value", "max_value"), "parameter_id"
        )
        .select(*PROJECT_SERIES_KEY, *label_columns, "min_value", "max_value")
    )


def resolve_owners(projects: DataFrame, instances: DataFrame) -> DataFrame:
    """Return each registered or referenced instance with its owner, if any, and project count."""
    return (
        owners(explode_memberships(projects))
        .join(
            instances.select("instance_id", lit(True).alias("known")),
            "instance_id",
            "full",
        )
        .join(projects.select("project_id", "name"), "project_id", "left")
        .select(
            "instance_id",
            "project_id",
            col("name").alias("project_name"),
            zeroifnull("project_count").alias("project_count"),
            isnotnull("known").alias("registered"),
        )
    )


def snapshot_projects(
    projects: DataFrame, instances: DataFrame, parameters: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply membership edits; return projects with clean, sorted instance ids and series counts."""
    edits = get_membership_edits(changes)
    series_counts = (
        get_known_series(instances, parameters).groupBy("instance_id").count()
    )
    membership_summary = (
        get_current_memberships(projects, edits)
        .join(series_counts, "instance_id", "left")
        .groupBy("project_id")
        .agg(
            collect_list("instance_id").alias("instances"),
            F.sum("count").alias("series_count"),
        )
    )
    project_names = projects.select("project_id", "name")
    return (
        project_names.join(edits.select("project_id").distinct(), "project_id", "full")
        .join(membership_summary, "project_id", "left")
        .select(
            "project_id",
            "name",
            coalesce(sort_array("instances"), array()).alias("instances"),
            zeroifnull("series_count").alias("series_count"),
        )
    )


def publish_snapshot(store: Store) -> WriteResult:
    """Reload the source dimensions, apply the edits, and overwrite the store's project table."""
    dimensions = [store.read(spec) for spec in (INSTANCES, PARAMETERS, CHANGES)]
    snapshot = snapshot_projects(store.delivered(PROJECTS), *dimensions)
    return store.table(PROJECT_SNAPSHOT).replace(snapshot)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that are expected to report each minute."""
    return list_series(*read_tables(spark, data_dir, PROJECTS, INSTANCES, PARAMETERS))


def instance_owner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instance-to-project lookup used by all rollups."""
    return resolve_owners(*read_tables(spark, data_dir, PROJECTS, INSTANCES))


def metadata_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the project snapshot used by downstream jobs."""
    return publish_snapshot(create_working_store(spark, data_dir)).rows
