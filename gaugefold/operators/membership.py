"""Membership lookup tables, built by exploding the id arrays of projects and instances.

Arrays are treated as sets: a null array is empty, and null entries and duplicates are dropped.

These tables grow with the fleet, so no join here forces a broadcast. Spark broadcasts them while
they are small enough and shuffles otherwise, which is why jobs aggregate samples *before* they
look up the owner. In that shuffle, a skewed instance is split across several tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
)

from gaugefold.functions.clock import coalesce_lower_bound
from gaugefold.operators.joins import skew_aware_join
from gaugefold.schemas import MEMBERSHIP_KEY, PROJECT_SERIES_KEY, SERIES_KEY, TIME


def _explode_ids(
    rows: DataFrame, parent_col: str, array_col: str, output_col: str
) -> DataFrame:
    exploded = rows.select(
        parent_col, explode(array_distinct(array_col)).alias(output_col)
    )
    return exploded.filter(col(output_col).isNotNull())


def explode_memberships(projects: DataFrame) -> DataFrame:
    """Return one row per project and member instance."""
    return _explode_ids(projects, "project_id", "instances", "instance_id")


def get_declared_series(instances: DataFrame) -> DataFrame:
    """Return one row per instance and declared parameter."""
    return _explode_ids(instances, "instance_id", "parameters", "parameter_id")


def get_known_series(instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return the declared series whose parameter exists in ``parameters``."""
    return (
        get_declared_series(instances)
        .join(parameters, "parameter_id", "semi")
        .select(*SERIES_KEY)
    )


def get_expected_series(
    projects: DataFrame, instances: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Return each known series once per project that lists its instance."""
    known_series = get_known_series(instances, parameters)
    return known_series.join(explode_memberships(projects), "instance_id").select(
        *PROJECT_SERIES_KEY
    )


def owners(memberships: DataFrame) -> DataFrame:
    """Return each instance's owner (its lowest ``project_id``) and its ``project_count``."""
    return memberships.groupBy("instance_id").agg(
        F.min("project_id").alias("project_id"), count("*").alias("project_count")
    )


def with_owner(rows: DataFrame, projects: DataFrame, how: str = "inner") -> DataFrame:
    """Add the owner's ``project_id``. Unowned instances are dropped, or get null in a left join."""
    return skew_aware_join(
        rows,
        owners(explode_memberships(projects)).drop("project_count"),
        ["instance_id"],
        how,
    )


def get_membership_edits(changes: DataFrame) -> DataFrame:
    """Return the add and remove changes, with the resulting state in ``is_member``."""
    return changes.filter(col("change_type").isin("add", "remove")).select(
        *MEMBERSHIP_KEY,
        "changed_at",
        "change_id",
        (col("change_type") == "add").alias("is_member")
    )


def build_membership_events(projects: DataFrame, edits: DataFrame) -> DataFrame:
    """Union the edits with an add event at the minimum timestamp for each listed membership."""
    initial_events = explode_memberships(projects).withColumns(
        {
            "changed_at": coalesce_lower_bound(lit(None).cast(TIME)),
            "is_member": lit(True),
        }
    )
    return initial_events.unionByName(edits, allowMissingColumns=True)


def _compute_final_states(projects: DataFrame, edits: DataFrame) -> DataFrame:
    is_current = max_by("is_member", struct("changed_at", "change_id")).alias("stays")
    ever_added = bool_or("is_member").alias("joined")
    return (
        build_membership_events(projects, edits)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(is_current, ever_added)
    )


def get_current_memberships(projects: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the memberships after applying all edits: the pairs whose latest event is an add."""
    return (
        _compute_final_states(projects, edits).filter("stays").select(*MEMBERSHIP_KEY)
    )


def find_retired_instances(projects: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the instances that once belonged to a project but have none after all edits."""
    is_retired = (bool_or("joined") & ~bool_or("stays")).alias("retired")
    instances = (
        _compute_final_states(projects, edits).groupBy("instance_id").agg(is_retired)
    )
    return instances.filter("retired").select("instance_id")


def with_names(
    rows: DataFrame, projects: DataFrame, instances: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Add the project, instance and parameter names and the unit; unmatched ids get nulls."""
    project_names = projects.select("project_id", col("name").alias("project_name"))
    instance_names = instances.select("instance_id", col("name").alias("instance_name"))
    parameter_labels = parameters.select(
        "parameter_id", col("name").alias("parameter_name"), "unit"
    )
    return (
        rows.join(project_names, "project_id", "left")
        .join(instance_names, "instance_id", "left")
        .join(parameter_labels, "parameter_id", "left")
    )
