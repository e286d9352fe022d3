"""Project membership history and hourly rollups by point-in-time owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    nvl2,
    when,
    zeroifnull,
)

from gaugefold.functions.clock import (
    ONE_HOUR,
    coalesce_lower_bound,
    coalesce_upper_bound,
    tumbling_window_start,
)
from gaugefold.functions.grains import HOUR
from gaugefold.functions.measures import (
    merge_measure_aggs,
    sample_measure_aggs,
    sum_columns,
)
from gaugefold.operators.membership import get_membership_edits, build_membership_events
from gaugefold.operators.ranges import in_range, flatten_overlapping_ranges
from gaugefold.operators.rollup import by_hour
from gaugefold.operators.running import as_of_join, with_previous, with_running_sum
from gaugefold.operators.selection import filter_minute_samples
from gaugefold.schemas import (
    INT,
    LONG,
    MEMBERSHIP_KEY,
    PROJECT_SERIES_KEY,
    SERIES_KEY,
    TIME,
    schema,
)
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import (
    CHANGES,
    PROJECTS,
    SAMPLES,
    read_tables,
    create_working_store,
)

MEMBERSHIP_INTERVALS = TableSpec(
    "membership_spells",
    schema(
        project_id=LONG, instance_id=LONG, spell=INT, valid_from=TIME, valid_to=TIME
    ),
    (*MEMBERSHIP_KEY, "spell"),
)


def membership_spells(projects: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the numbered validity intervals of each project-instance membership.

    ``valid_from`` is null for a membership from the project's instance list, and ``valid_to`` is
    null for an open interval. If a pair has several edits with the same timestamp, only the last
    applies. No-op edits are ignored.
    """
    events = (
        build_membership_events(projects, get_membership_edits(changes))
        .groupBy(*MEMBERSHIP_KEY, "changed_at", isnull("change_id").alias("listed"))
        .agg(max_by("is_member", zeroifnull("change_id")).alias("is_member"))
    )
    is_member = col("is_member")
    transitions = with_previous(
        events, MEMBERSHIP_KEY, "changed_at", "is_member", "was_member"
    ).filter(is_member != coalesce("was_member", lit(False)))
    return (
        with_running_sum(
            materialize(transitions),
            MEMBERSHIP_KEY,
            ["changed_at"],
            is_member.cast("int"),
            "spell",
        )
        .groupBy(*MEMBERSHIP_KEY, col("spell").cast("int").alias("spell"))
        .agg(
            F.max(when(is_member & ~col("listed"), col("changed_at"))).alias(
                "valid_from"
            ),
            F.max(when(~is_member, col("changed_at"))).alias("valid_to"),
        )
    )


def build_ownership_timeline(intervals: DataFrame) -> DataFrame:
    """Return non-overlapping time ranges per instance, each with its owner (lowest project ID)."""
    ranges = intervals.select(
        *MEMBERSHIP_KEY,
        coalesce_lower_bound("valid_from").alias("from_time"),
        coalesce_upper_bound("valid_to").alias("to_time"),
    )
    return flatten_overlapping_ranges(materialize(ranges), "instance_id", "project_id")


def aggregate_hours_by_historical_owner(
    raw: DataFrame, projects: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate samples by hour and by the project that owned the instance at sample time.

    Most hours have a single owner and are pre-aggregated before the as-of join. Only hours in which
    ownership changes are joined at sample granularity.
    """
    timeline = materialize(
        build_ownership_timeline(membership_spells(projects, changes))
    )
    split_hours = (
        timeline.withColumn("edge", explode(array("from_time", "to_time")))
        .filter(~HOUR.is_start("edge"))
        .select("instance_id", HOUR.start("edge").alias("hour"), lit(True).alias("cut"))
        .distinct()
    )
    partial_aggs = (
        filter_minute_samples(raw)
        .withColumn("hour", tumbling_window_start("time", ONE_HOUR))
        .join(split_hours, ["instance_id", "hour"], "left")
        .groupBy(*SERIES_KEY, nvl2("cut", "time", "hour").alias("time"))
        .agg(count("*").alias("sample_count"), *sample_measure_aggs())
    )
    attributed = as_of_join(
        materialize(partial_aggs), timeline, ["instance_id"], "from_time"
    )
    hours = by_hour(attributed.filter(in_range()), PROJECT_SERIES_KEY)
    return hours.agg(*sum_columns("sample_count"), *merge_measure_aggs())


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the membership intervals of each project-instance pair."""
    intervals = membership_spells(*read_tables(spark, data_dir, PROJECTS, CHANGES))
    return (
        create_working_store(spark, data_dir)
        .table(MEMBERSHIP_INTERVALS)
        .replace(intervals)
        .rows
    )


def owner_at_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hour cells for project chargeback, splitting hours in which ownership changes."""
    return aggregate_hours_by_historical_owner(
        *read_tables(spark, data_dir, SAMPLES, PROJECTS, CHANGES)
    )
