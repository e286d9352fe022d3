"""Row-level validation of stored cells, and reconciliation against child cells and raw samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from gaugefold.functions.clock import ONE_HOUR, tumbling_window_start
from gaugefold.functions.grains import DAY, GRAINS, HOUR, MONTH, WEEK, Grain, by_grain
from gaugefold.functions.measures import (
    TOLERANCE,
    measures_match,
    is_finite,
    sum_columns,
)
from gaugefold.operators.membership import with_owner
from gaugefold.operators.rollup import build_hour_cells, explode_to_parent_keys
from gaugefold.operators.selection import finite_samples
from gaugefold.schemas import (
    CELL_KEY,
    MEASURES,
    PROJECT_PARAMETER_KEY,
    PROJECT_SERIES_KEY,
    SERIES_KEY,
)
from gaugefold.sources.tables import CELLS, PROJECTS, SAMPLES, read_table, read_tables


def nominal_sample_count() -> Column:
    """Return the number of minute samples in a complete bucket of the cell's grain.

    The result is null for a year, whose average weights months equally and has no fixed divisor.
    """
    return by_grain(
        lambda grain: grain.minutes(grain.start("time")), (HOUR, DAY, WEEK, MONTH)
    )


def average_not_nominal() -> Column:
    """Check whether a cell's finite average times its nominal count differs from its finite sum."""
    abs_error = F.abs(col("avg_value") * nominal_sample_count() - col("sum_value"))
    max_error = TOLERANCE * greatest(lit(1.0), F.abs("sum_value"))
    return is_finite("avg_value") & is_finite("sum_value") & (abs_error > max_error)


def find_cell_issues(cells: DataFrame) -> DataFrame:
    """Run row-level validation checks and return one row per cell and ``issue``."""
    bucket_start = by_grain(lambda grain: grain.start("time"))
    checks = {
        "unknown_period": bucket_start.isNull(),
        "off_boundary": col("time") != bucket_start,
        "null_measure": greatest(*[isnull(measure) for measure in MEASURES]),
        "nonfinite_measure": greatest(*[~is_finite(measure) for measure in MEASURES]),
        "min_above_max": is_finite("min_value")
        & is_finite("max_value")
        & (col("min_value") > col("max_value")),
        "average_not_nominal": average_not_nominal(),
    }
    issues = array([when(failed, issue) for issue, failed in checks.items()])
    return cells.select(*CELL_KEY, explode(issues).alias("issue")).filter(
        isnotnull("issue")
    )


def audit_hierarchy(cells: DataFrame) -> DataFrame:
    """Compare the sum of each day, week, month and year with that of its stored children.

    Each cell is exploded to its own key and its parents' keys, so one scan and one aggregation
    replace four outer joins.
    """
    parent_grains = [grain for grain in GRAINS if grain.child]
    as_child = col("as_child")
    status = (
        when(col("unstored"), "missing")
        .when(col("child_count") == 0, "no_children")
        .when(measures_match("child_sum", "stored_sum"), "equal")
        .otherwise("stale")
    )
    return (
        explode_to_parent_keys(cells, parent_grains)
        .filter(col("time_period").isin([grain.tag for grain in parent_grains]))
        .groupBy(*CELL_KEY)
        .agg(
            count_if(as_child).alias("child_count"),
            F.sum(when(as_child, col("sum_value"))).alias("child_sum"),
            F.max(when(~as_child, col("sum_value"))).alias("stored_sum"),
            bool_and(as_child).alias("unstored"),
        )
        .select(
            *CELL_KEY, "child_count", "child_sum", "stored_sum", status.alias("status")
        )
    )


def _measures_match(left: str, right: str) -> Column:
    return least(
        *[measures_match(f"{left}.{name}", f"{right}.{name}") for name in MEASURES]
    )


def find_missing_or_stale_cells(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``computed`` cells that are missing from ``stored`` or have different measures."""
    key_conditions = [
        col(f"computed.{name}") == col(f"stored.{name}") for name in CELL_KEY
    ]
    join_conditions = [*key_conditions, _measures_match("computed", "stored")]
    return computed.alias("computed").join(
        stored.alias("stored"), join_conditions, "anti"
    )


def reconcile_hours(raw: DataFrame, projects: DataFrame, cells: DataFrame) -> DataFrame:
    """Label each computed or stored hour cell ``equal``, ``stale``, ``missing`` or ``no_samples``."""
    join_key = [*PROJECT_SERIES_KEY, "time"]
    computed = build_hour_cells(raw, projects).select(
        *join_key, struct(*MEASURES).alias("computed")
    )
    hours = cells.filter(col("time_period") == HOUR.tag)
    stored = hours.select(*join_key, struct(*MEASURES).alias("stored"))
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("computed"), "no_samples")
        .when(_measures_match("stored", "computed"), "equal")
        .otherwise("stale")
    )
    return computed.join(stored, join_key, "full").select(
        *join_key,
        status.alias("status"),
        col("stored.sum_value").alias("stored_sum"),
        col("computed.sum_value").alias("computed_sum"),
    )


def measure_first_child_loss(raw: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute overall and first-child sample totals per project, parameter and bucket of each grain.

    The first child is the start timestamp of an hour, hour 00 of a day, Monday of a week,
    day 1 of a month or January of a year.
    """
    is_hour_start = col("time") == col("hour")
    total_cols = ("sample_count", "sum_value", "lost_count", "lost_sum")
    series_hours = (
        finite_samples(raw)
        .withColumn("hour", tumbling_window_start("time", ONE_HOUR))
        .groupBy(*SERIES_KEY, "hour")
        .agg(
            count("*").alias("sample_count"),
            F.sum("value").alias("sum_value"),
            count_if(is_hour_start).alias("lost_count"),
            F.sum(when(is_hour_start, col("value")).otherwise(0.0)).alias("lost_sum"),
        )
    )

    def build_contribution(grain: Grain) -> Column:
        if grain.child is None:
            return struct(*grain.bucket("hour"), *total_cols)
        in_first_child = grain.child.start("hour") == grain.start("hour")
        return struct(
            *grain.bucket("hour"),
            "sample_count",
            "sum_value",
            when(in_first_child, col("sample_count")).otherwise(0).alias("lost_count"),
            when(in_first_child, col("sum_value")).otherwise(0.0).alias("lost_sum"),
        )

    return (
        with_owner(series_hours, projects)
        .select(
            *PROJECT_PARAMETER_KEY,
            inline(array([build_contribution(grain) for grain in GRAINS])),
        )
        .groupBy(*PROJECT_PARAMETER_KEY, "time_period", "time")
        .agg(*sum_columns(*total_cols))
    )


def cell_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored cells with an unknown grain, a misaligned start time or invalid measures."""
    return find_cell_issues(read_table(spark, data_dir, CELLS))


def hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored parent cells against their children to identify what to backfill."""
    return audit_hierarchy(read_table(spark, data_dir, CELLS))


def hour_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored hour cells against raw samples, flagging those with no samples left."""
    hours = read_table(spark, data_dir, CELLS, HOUR)
    return reconcile_hours(*read_tables(spark, data_dir, SAMPLES, PROJECTS), hours)


def strict_bound_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per grain, the data a refresh with exclusive cutoffs would lose over the full history."""
    return measure_first_child_loss(*read_tables(spark, data_dir, SAMPLES, PROJECTS))
