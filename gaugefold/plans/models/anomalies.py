"""Hourly anomaly detection against a series' own history and its instance's other metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    min_by,
    nanvl,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugefold.functions.clock import ONE_HOUR, units_since_epoch
from gaugefold.functions.grains import HOUR
from gaugefold.functions.measures import has_multiple_values
from gaugefold.operators.rollup import union_all
from gaugefold.operators.running import with_trailing_moments
from gaugefold.operators.selection import aligned_cells
from gaugefold.schemas import DOUBLE, LONG, MEMBERSHIP_KEY, PROJECT_SERIES_KEY, schema
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import CELLS, read_table, create_working_store

MIN_HOURS = 24

# Per series: the mean and standard deviation, the loading on the instance's first principal
# component, the regression slope on the other metrics, and the residual standard deviation.
JOINT_MODEL = TableSpec(
    "joint_model",
    schema(
        project_id=LONG,
        instance_id=LONG,
        parameter_id=LONG,
        centre=DOUBLE,
        spread=DOUBLE,
        weight=DOUBLE,
        slope=DOUBLE,
        noise=DOUBLE,
    ),
    PROJECT_SERIES_KEY,
)

# Noise floor as a fraction of the series' standard deviation, so rounding error is not flagged.
_MIN_NOISE = 0.01

# An instance has converged once an iteration adds less than this to its explained variance ratio.
_MIN_GAIN = 0.005

_INSTANCE_HOUR_KEY = [*MEMBERSHIP_KEY, "time"]


def _get_hourly_averages(cells: DataFrame) -> DataFrame:
    return aligned_cells(cells, HOUR, "avg_value").select(
        *PROJECT_SERIES_KEY, "time", "avg_value"
    )


def flag_anomalous_hours(
    cells: DataFrame,
    lookback: timedelta = timedelta(days=7),
    min_hours: int = MIN_HOURS,
    threshold: float = 3.0,
) -> DataFrame:
    """Return hours whose absolute z-score against the preceding ``lookback`` exceeds ``threshold``."""
    hours = _get_hourly_averages(cells)
    epoch_hour = units_since_epoch("time", ONE_HOUR)
    return (
        with_trailing_moments(
            hours, PROJECT_SERIES_KEY, epoch_hour, "avg_value", lookback // ONE_HOUR
        )
        .withColumn("score", try_divide(col("avg_value") - col("mean"), "stddev"))
        .filter((col("count") >= min_hours) & (F.abs("score") > threshold))
        .withColumnsRenamed(
            {name: f"baseline_{name}" for name in ("count", "mean", "stddev")}
        )
    )


def correlate_with_reference_metric(
    cells: DataFrame, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Correlate each metric's hourly averages with its instance's reference metric (lowest ID)."""
    hours = _get_hourly_averages(cells)
    reference_metrics = hours.groupBy(*MEMBERSHIP_KEY).agg(
        F.min("parameter_id").alias("parameter_id")
    )
    reference_hours = hours.join(
        reference_metrics, list(PROJECT_SERIES_KEY), "semi"
    ).withColumnsRenamed(
        {"parameter_id": "lead_parameter_id", "avg_value": "lead_value"}
    )
    value = col("avg_value")
    reference = col("lead_value")
    # corr() would raise an error on a constant series.
    pearson = try_divide(
        covar_pop(value, reference), stddev_pop(value) * stddev_pop(reference)
    )
    clamped = signum(pearson) * least(F.abs(pearson), lit(1.0))
    return (
        hours.join(reference_hours, _INSTANCE_HOUR_KEY)
        .filter(col("parameter_id") != col("lead_parameter_id"))
        .groupBy(*PROJECT_SERIES_KEY, "lead_parameter_id")
        .agg(
            count("*").alias("pair_count"),
            when(
                has_multiple_values(value) & has_multiple_values(reference), clamped
            ).alias("correlation"),
        )
        .filter(col("pair_count") >= min_hours)
    )


def _z_score() -> Column:
    return ((col("avg_value") - col("centre")) / col("spread")).alias("level")


def _with_leave_one_out_mean(z_scores: DataFrame) -> DataFrame:
    """Add ``others``: the weighted mean z-score of the instance's other metrics in that hour.

    Each metric is subtracted from a single hourly total, so the cost per row is constant even for
    a switch with thousands of ports. Rows with no other metrics are dropped.
    """
    weighted_z = col("weight") * col("level")
    abs_weight = F.abs("weight")
    totals = z_scores.groupBy(_INSTANCE_HOUR_KEY).agg(
        F.sum(weighted_z).alias("pull"), F.sum(abs_weight).alias("mass")
    )
    return (
        z_scores.join(totals, _INSTANCE_HOUR_KEY)
        .filter(col("mass") > abs_weight)
        .select(
            *z_scores.columns,
            ((col("pull") - weighted_z) / (col("mass") - abs_weight)).alias("others"),
        )
    )


def _compute_pca_weights(z_scores: DataFrame) -> DataFrame:
    """Compute each series' ``weight`` in its instance's first principal component.

    Power iteration runs until each instance converges, which is guaranteed because the explained
    variance ratio is bounded.
    """
    z_score = col("level")
    component = col("common")
    loading = zeroifnull(
        try_divide(avg(z_score * component), sqrt(avg(component * component)))
    )
    explained_variance = avg(col("weight") ** 2).over(
        Window.partitionBy(*MEMBERSHIP_KEY)
    )
    is_improving = nanvl(col("explained") - col("before"), lit(0.0)) >= _MIN_GAIN
    # Initialise from the reference metric: with equal weights, anticorrelated metrics would cancel.
    component_agg = min_by(z_score, "parameter_id")
    unconverged = z_scores.withColumn("explained", lit(-1.0))
    results = []
    while True:
        component_scores = unconverged.groupBy(_INSTANCE_HOUR_KEY).agg(
            component_agg.alias("common")
        )
        weights = materialize(
            unconverged.join(component_scores, _INSTANCE_HOUR_KEY)
            .groupBy(*PROJECT_SERIES_KEY)
            .agg(loading.alias("weight"), F.max("explained").alias("before"))
            .withColumn("explained", explained_variance)
        )
        results.append(
            weights.filter(~is_improving).select(*PROJECT_SERIES_KEY, "weight")
        )
        if weights.filter(is_improving).isEmpty():
            return union_all(results)
        component_agg = avg(z_score * col("weight"))
        unconverged = z_scores.join(
            weights.filter(is_improving), list(PROJECT_SERIES_KEY)
        )


def fit_joint_model(cells: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Regress each standardised series on the PCA-weighted mean of its instance's other metrics.

    A metric that is negatively correlated with the others gets a negative weight.
    """
    hours = _get_hourly_averages(cells)
    scaling_stats = (
        hours.groupBy(*PROJECT_SERIES_KEY)
        .agg(
            avg("avg_value").alias("centre"),
            stddev_pop("avg_value").alias("spread"),
            (has_multiple_values("avg_value") & (count("*") >= min_hours)).alias(
                "usable"
            ),
        )
        .filter(col("usable") & (col("spread") > 0))
    )
    series_cols = [*PROJECT_SERIES_KEY, "centre", "spread"]
    hours_with_stats = hours.join(scaling_stats, list(PROJECT_SERIES_KEY))
    z_scores = materialize(hours_with_stats.select(*series_cols, "time", _z_score()))

    weighted = z_scores.join(_compute_pca_weights(z_scores), list(PROJECT_SERIES_KEY))
    z_score = col("level")
    others_mean = col("others")
    slope = zeroifnull(
        try_divide(avg(z_score * others_mean), avg(others_mean * others_mean))
    )
    residual_variance = avg(z_score * z_score) - slope * avg(z_score * others_mean)
    return (
        _with_leave_one_out_mean(weighted)
        .groupBy(*series_cols, "weight")
        .agg(
            slope.alias("slope"),
            sqrt(greatest(residual_variance, lit(_MIN_NOISE**2))).alias("noise"),
            count("*").alias("shared_hours"),
        )
        .filter(col("shared_hours") >= min_hours)
        .select(*JOINT_MODEL.schema.names)
    )


def score_joint_anomalies(cells: DataFrame, model: DataFrame) -> DataFrame:
    """Score each instance-hour that has data for at least two modelled metrics.

    A metric's standardised residual is its deviation from the value predicted by the other metrics,
    divided by ``noise``. ``score`` is the root mean square of these residuals: about 1 in a normal
    hour, and above 3 for a likely anomaly. The metric with the largest absolute residual
    (``surprise``) is reported with its actual and expected average.
    """
    z_scores = (
        _get_hourly_averages(cells)
        .join(model, list(PROJECT_SERIES_KEY))
        .select("*", _z_score())
    )
    predicted = col("slope") * col("others")
    residual = (col("level") - predicted) / col("noise")
    metric_details = struct(
        F.abs(residual).alias("surprise"),
        "parameter_id",
        col("avg_value").alias("actual"),
        (col("centre") + col("spread") * predicted).alias("expected"),
    )
    return (
        _with_leave_one_out_mean(z_scores)
        .groupBy(_INSTANCE_HOUR_KEY)
        .agg(
            count("*").alias("metric_count"),
            sqrt(avg(residual * residual)).alias("score"),
            F.max(metric_details).alias("suspect"),
        )
        .select(*_INSTANCE_HOUR_KEY, "metric_count", "score", "suspect.*")
    )


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours whose average is an outlier relative to the series' preceding week."""
    return flag_anomalous_hours(read_table(spark, data_dir, CELLS, HOUR))


def parameter_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metric's correlation with its instance's reference metric."""
    return correlate_with_reference_metric(read_table(spark, data_dir, CELLS, HOUR))


def joint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the joint model, then score anomalies such as high temperature at low load."""
    store = create_working_store(spark, data_dir)
    hours = store.read(CELLS, HOUR)
    return score_joint_anomalies(
        hours, store.table(JOINT_MODEL).replace(fit_joint_model(hours)).rows
    )
