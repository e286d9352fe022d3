"""Rollups across instances to project and fleet level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    substring_index,
)

from gaugefold.functions.clock import to_calendar_date
from gaugefold.functions.grains import by_grain
from gaugefold.functions.measures import lowest, sum_columns
from gaugefold.operators.membership import with_owner
from gaugefold.operators.selection import finite_samples
from gaugefold.schemas import (
    CELL_MEASURES,
    DOUBLE,
    LONG,
    PROJECT_PARAMETER_KEY,
    PROJECT_SERIES_KEY,
    SERIES_KEY,
    TEXT,
    TIME,
    schema,
)
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import CELLS, PROJECTS, SAMPLES, create_working_store

PROJECT_CELLS = TableSpec(
    "project_cells",
    schema(
        schema(project_id=LONG, parameter_id=LONG, time_period=TEXT, time=TIME),
        schema(instance_count=LONG),
        CELL_MEASURES,
    ),
    (*PROJECT_PARAMETER_KEY, "time_period", "time"),
    time="time",
    graded=True,
)
SUBTOTALS = TableSpec(
    "subtotals",
    schema(
        parameter_id=LONG,
        scope=TEXT,
        scope_id=LONG,
        period=TEXT,
        sample_count=LONG,
        instance_count=LONG,
        max_value=DOUBLE,
        min_value=DOUBLE,
        sum_value=DOUBLE,
    ),
    ("parameter_id", "scope", "scope_id", "period"),
)


def roll_up_to_projects(cells: DataFrame) -> DataFrame:
    """Aggregate cells by project, parameter and time bucket; averages weight instances equally."""
    aligned = cells.filter(by_grain(lambda grain: grain.is_start("time")))
    return aligned.groupBy(*PROJECT_CELLS.key).agg(
        count("*").alias("instance_count"),
        F.max("max_value").alias("max_value"),
        lowest("min_value").alias("min_value"),
        avg("avg_value").alias("avg_value"),
        *sum_columns("sum_value"),
    )


def build_cube(raw_samples: DataFrame, projects: DataFrame) -> DataFrame:
    """Build per-parameter subtotals for every combination of scope and period.

    Scopes are fleet, project and instance; periods are all time, year, month and day.
    Samples are pre-aggregated per series and day before rows are exploded. Periods are then
    aggregated per instance, so a row count gives the distinct instances in the wider scopes.
    """
    daily_stats = (
        finite_samples(raw_samples)
        .groupBy(*SERIES_KEY, to_calendar_date("time").alias("day"))
        .agg(
            count("*").alias("sample_count"),
            F.max("value").alias("max_value"),
            F.min("value").alias("min_value"),
            F.sum("value").alias("sum_value"),
        )
    )
    merge_aggs = [
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        *sum_columns("sample_count", "sum_value"),
    ]
    iso_date = col("day").cast("string")
    periods = array(lit("all"), *[substring_index(iso_date, "-", n) for n in (1, 2, 3)])
    scope_ids = {
        "fleet": lit(0).cast("long"),
        "project": col("project_id"),
        "instance": col("instance_id"),
    }
    scopes = [
        struct(lit(scope).alias("scope"), scope_id.alias("scope_id"))
        for scope, scope_id in scope_ids.items()
    ]
    return (
        with_owner(daily_stats, projects)
        .withColumn("period", explode(periods))
        .groupBy(*PROJECT_SERIES_KEY, "period")
        .agg(*merge_aggs)
        .select("*", inline(array(scopes)))
        .groupBy(*SUBTOTALS.key)
        .agg(count("*").alias("instance_count"), *merge_aggs)
        .select(*SUBTOTALS.schema.names)
    )


def project_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return project-level cells at every grain, for project dashboards."""
    store = create_working_store(spark, data_dir)
    return (
        store.table(PROJECT_CELLS).upsert(roll_up_to_projects(store.read(CELLS))).rows
    )


def subtotal_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite and return the subtotal cube, for drilling down by scope and calendar period."""
    store = create_working_store(spark, data_dir)
    cube = build_cube(store.read(SAMPLES), store.read(PROJECTS))
    return store.table(SUBTOTALS).replace(cube).rows
