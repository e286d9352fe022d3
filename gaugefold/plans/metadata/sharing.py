"""Instances shared by multiple projects, and the project groups they connect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from gaugefold.operators.components import find_connected_components
from gaugefold.operators.membership import explode_memberships, owners
from gaugefold.schemas import MEMBERSHIP_KEY
from gaugefold.sources.tables import CELLS, PROJECTS, read_table, read_tables


def _get_memberships_with_owner(projects: DataFrame) -> DataFrame:
    """Return each membership with the instance's ``owner_id`` and ``project_count``."""
    memberships = explode_memberships(projects)
    return memberships.join(
        owners(memberships).withColumnRenamed("project_id", "owner_id"), "instance_id"
    )


def find_shared_instances(projects: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per shared instance and project, with an owner flag and stored cell count."""
    return (
        _get_memberships_with_owner(projects)
        .filter(col("project_count") > 1)
        .join(cells.groupBy(*MEMBERSHIP_KEY).count(), list(MEMBERSHIP_KEY), "left")
        .select(
            "instance_id",
            "project_id",
            "project_count",
            (col("project_id") == col("owner_id")).alias("is_owner"),
            zeroifnull("count").alias("stored_cells"),
        )
    )


def group_projects(projects: DataFrame) -> DataFrame:
    """Return each project's connected component in the instance-sharing graph, and its size.

    A shared instance adds an edge from each of its projects to its owner, not between every pair.
    """
    edges = _get_memberships_with_owner(projects).select(
        col("project_id").alias("node"), col("owner_id").alias("root")
    )
    components = find_connected_components(edges.filter(col("node") != col("root")))
    # Count each instance under its owner only, to avoid double counting within a group.
    instance_counts = (
        owners(explode_memberships(projects)).groupBy("project_id").count()
    )
    project_groups = projects.join(
        components.withColumnRenamed("node", "project_id"), "project_id", "left"
    ).select("project_id", coalesce("root", "project_id").alias("group_id"))
    group_sizes = (
        project_groups.join(instance_counts, "project_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("project_count"),
            zeroifnull(F.sum("count")).alias("instance_count"),
        )
    )
    return project_groups.join(group_sizes, "group_id").select(
        "project_id", *group_sizes.columns
    )


def multi_project_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report instances in multiple projects and which projects their cells are stored under."""
    return find_shared_instances(*read_tables(spark, data_dir, PROJECTS, CELLS))


def project_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of projects whose totals are interdependent because they share instances."""
    return group_projects(read_table(spark, data_dir, PROJECTS))
