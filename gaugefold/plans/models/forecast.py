"""Hourly forecasts based on each series' weekly seasonality.

The forecast is the median of the series' past values for the same hour of day and day type (working
day or weekend). The median is robust to spikes and incomplete hours. With too few such values, it
falls back to the median over all days, and with no values for that hour, to the series mean.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    transform,
    weekday,
    when,
)

from gaugefold.defaults import AS_OF
from gaugefold.functions.clock import HOURS_PER_DAY, timestamp_lit
from gaugefold.functions.grains import DAY, HOUR
from gaugefold.operators.selection import aligned_cells
from gaugefold.schemas import DOUBLE, LONG, PROJECT_SERIES_KEY, TIME, VECTOR, schema
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import CELLS, Store, create_working_store

logger = logging.getLogger(__name__)

HELD_OUT_DAYS = 2
MIN_TRAINING_HOURS = 72
MIN_DAYS_PER_DAY_TYPE = 3

# Each profile has one value per hour of day. ``plain`` holds the means, as a baseline for comparison.
FORECAST_MODEL = TableSpec(
    "forecast_model",
    schema(
        project_id=LONG,
        instance_id=LONG,
        parameter_id=LONG,
        training_count=LONG,
        value_range=DOUBLE,
        working_day=VECTOR,
        weekend=VECTOR,
        plain=VECTOR,
    ),
    PROJECT_SERIES_KEY,
)
FORECAST_ERRORS = TableSpec(
    "forecast_errors",
    schema(trained_until=TIME, cell_count=LONG, model_error=DOUBLE, plain_error=DOUBLE),
    ("trained_until",),
)


def _is_weekend() -> Column:
    return weekday("time") >= 5


def fit_profiles(training: DataFrame) -> DataFrame:
    """Fit hour-of-day profiles for each non-constant series with enough hour cells."""
    value = col("avg_value")

    def day_type_median(is_day_type: Column) -> Column:
        has_enough_days = count_if(is_day_type) >= MIN_DAYS_PER_DAY_TYPE
        return when(has_enough_days, median(when(is_day_type, value))).otherwise(
            median(value)
        )

    # Each group has at most one cell per day of history, which bounds the median's memory use.
    profile_values = struct(
        day_type_median(~_is_weekend()).alias("working_day"),
        day_type_median(_is_weekend()).alias("weekend"),
        avg(value).alias("plain"),
    )
    hourly_stats = training.groupBy(
        *PROJECT_SERIES_KEY, F.hour("time").alias("hour")
    ).agg(
        profile_values.alias("typical"),
        count("*").alias("cells"),
        F.sum(value).alias("total"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )

    def build_profile(name: str) -> Column:
        hours_of_day = sequence(lit(0), lit(HOURS_PER_DAY - 1))
        return transform(
            hours_of_day, lambda hour: coalesce(col("by_hour")[hour][name], "mean")
        )

    return (
        hourly_stats.groupBy(*PROJECT_SERIES_KEY)
        .agg(
            F.sum("cells").alias("training_count"),
            (F.max("highest") - F.min("lowest")).alias("value_range"),
            (F.sum("total") / F.sum("cells")).alias("mean"),
            map_from_entries(collect_list(struct("hour", "typical"))).alias("by_hour"),
        )
        .filter(
            (col("training_count") >= MIN_TRAINING_HOURS) & (col("value_range") > 0)
        )
        .withColumns(
            {name: build_profile(name) for name in ("working_day", "weekend", "plain")}
        )
        .select(*FORECAST_MODEL.schema.names)
    )


def predict(model: DataFrame, hours: DataFrame) -> DataFrame:
    """Inner join ``hours`` to the model by series and add a ``forecast`` for each row's ``time``."""
    profile = when(_is_weekend(), col("weekend")).otherwise(col("working_day"))
    return hours.join(model, list(PROJECT_SERIES_KEY)).withColumn(
        "forecast", profile[F.hour("time")]
    )


def backtest(store: Store, trained_until: datetime) -> DataFrame:
    """Train on hours before ``trained_until``, forecast the rest, and store the model and errors.

    The metric is mean absolute error, with each error normalised by its series' training range.
    """
    hours = aligned_cells(store.read(CELLS, HOUR), HOUR, "avg_value")
    is_held_out = col("time") >= timestamp_lit(trained_until)
    model = (
        store.table(FORECAST_MODEL)
        .replace(fit_profiles(hours.filter(~is_held_out)))
        .rows
    )
    predictions = predict(model, hours.filter(is_held_out)).withColumnRenamed(
        "avg_value", "actual"
    )

    def normalised_mae(forecast: Column) -> Column:
        return avg(F.abs(forecast - col("actual")) / col("value_range"))

    errors = predictions.agg(
        timestamp_lit(trained_until).alias("trained_until"),
        count("*").alias("cell_count"),
        normalised_mae(col("forecast")).alias("model_error"),
        normalised_mae(col("plain")[F.hour("time")]).alias("plain_error"),
    )
    logger.info(
        "Held-out error: %s", store.table(FORECAST_ERRORS).upsert(errors).rows.first()
    )
    return predictions.select(
        *PROJECT_SERIES_KEY, "time", "training_count", "actual", "forecast"
    )


def hourly_forecast(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Return out-of-sample forecasts and actual values for today and the previous two days."""
    return backtest(
        create_working_store(spark, data_dir), DAY.floor(run_at, back=HELD_OUT_DAYS)
    )
