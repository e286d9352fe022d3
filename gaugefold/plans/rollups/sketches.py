"""Approximate percentiles and distinct counts from sketches that can be merged across grains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from gaugefold.functions.clock import ONE_MICROSECOND, to_calendar_date, time_diff
from gaugefold.functions.grains import DAY, HOUR, MONTH, Grain
from gaugefold.functions.measures import sum_columns
from gaugefold.operators.membership import with_owner
from gaugefold.operators.percentiles import (
    merge_sketches_agg,
    sketch_agg,
    with_percentile_estimates,
)
from gaugefold.operators.rollup import by_hour, cascade, aggregate_by_grain
from gaugefold.operators.selection import finite_samples, filter_minute_rows
from gaugefold.schemas import (
    BYTES,
    LONG,
    PROJECT_PARAMETER_KEY,
    SERIES_KEY,
    TEXT,
    TIME,
    schema,
)
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import (
    PROJECTS,
    SAMPLES,
    read_table,
    read_tables,
    create_working_store,
)

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
DISTINCT_PRECISION = 14

DAY_SKETCHES = TableSpec(
    "day_sketches",
    schema(
        project_id=LONG,
        parameter_id=LONG,
        time_period=TEXT,
        time=TIME,
        sample_count=LONG,
        sketch=BYTES,
    ),
    (*PROJECT_PARAMETER_KEY, "time"),
    time="time",
    slice_by=MONTH,
)


def _merge_sketches(sketches: DataFrame, grain: Grain) -> DataFrame:
    return aggregate_by_grain(
        sketches,
        grain,
        PROJECT_PARAMETER_KEY,
        [*sum_columns("sample_count"), merge_sketches_agg()],
    )


def build_daily_sketches(raw_samples: DataFrame, projects: DataFrame) -> DataFrame:
    """Build a quantile sketch of the values per project, parameter and day.

    Projects are joined first because a series-day has too few samples for a sketch to save space.
    """
    project_samples = with_owner(
        finite_samples(raw_samples).select(*SERIES_KEY, "time", "value"), projects
    )
    aggs = [count("*").alias("sample_count"), sketch_agg("value")]
    return aggregate_by_grain(project_samples, DAY, PROJECT_PARAMETER_KEY, aggs)


def estimate_percentiles_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate percentiles at day, week, month and year grain using only daily sketches."""
    merged_sketches = cascade(daily_sketches, DAY, _merge_sketches)
    return with_percentile_estimates(merged_sketches.select(*DAY_SKETCHES.schema.names))


def count_active(raw_samples: DataFrame) -> DataFrame:
    """Count rows and estimate distinct instances and series per time bucket at each grain."""
    distinct_keys = {
        "active_instances": col("instance_id"),
        "active_series": xxhash64(*SERIES_KEY),
    }
    # Pre-aggregate with a count: it is far cheaper per row than a sketch and cuts rows about 60x.
    hourly_counts = by_hour(raw_samples).agg(count("*").alias("row_count"))
    hll_aggs = [
        hll_sketch_agg(distinct_keys[name], DISTINCT_PRECISION).alias(name)
        for name in distinct_keys
    ]
    merge_aggs = [
        *sum_columns("row_count"),
        *[hll_union_agg(name).alias(name) for name in distinct_keys],
    ]
    hourly_sketches = aggregate_by_grain(
        hourly_counts, HOUR, [], [*sum_columns("row_count"), *hll_aggs]
    )
    return cascade(
        hourly_sketches,
        HOUR,
        lambda df, grain: aggregate_by_grain(df, grain, [], merge_aggs),
    ).select(
        "time_period",
        "time",
        "row_count",
        *[hll_sketch_estimate(name).alias(name) for name in distinct_keys],
    )


def compute_arrival_delays(raw_samples: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute maximum and approximate percentile delays in seconds per project and arrival day."""
    instance_delays = (
        filter_minute_rows(raw_samples)
        .withColumn("delay", time_diff("time", "written_at", ONE_MICROSECOND) / 1e6)
        .groupBy("instance_id", to_calendar_date("written_at").alias("day"))
        .agg(
            count("*").alias("row_count"),
            F.max("delay").alias("delay"),
            sketch_agg("delay"),
        )
    )
    return with_percentile_estimates(
        with_owner(instance_delays, projects)
        .groupBy("project_id", "day")
        .agg(
            *sum_columns("row_count"),
            F.max("delay").alias("max_delay"),
            merge_sketches_agg(),
        )
    )


def approx_percentile_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sketches and estimate project percentiles from them.

    The stored sketches remain usable after the raw samples expire.
    """
    store = create_working_store(spark, data_dir)
    daily_sketches = build_daily_sketches(store.read(SAMPLES), store.read(PROJECTS))
    return estimate_percentiles_from_sketches(
        store.table(DAY_SKETCHES).upsert(daily_sketches).rows
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active instance and series counts, for monitoring fleet and storage growth."""
    return count_active(read_table(spark, data_dir, SAMPLES))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's sample arrival delay, for tuning the refresh lag."""
    return compute_arrival_delays(*read_tables(spark, data_dir, SAMPLES, PROJECTS))
