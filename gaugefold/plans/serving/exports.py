"""Write and read CSV exports for spreadsheets and other downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    pmod,
    substring_index,
    when,
)

from gaugefold.functions.clock import to_calendar_date
from gaugefold.functions.grains import MONTH
from gaugefold.functions.measures import is_finite
from gaugefold.operators.membership import with_names
from gaugefold.schemas import (
    CELL_MEASURES,
    LONG,
    PROJECT_SERIES_KEY,
    SAMPLE,
    SERIES_KEY,
    SERIES_TIME,
    TEXT,
    schema,
)
from gaugefold.sources.delimited import folder_label, read_csv, write_csv
from gaugefold.sources.scratch import new_folder
from gaugefold.sources.tables import (
    CELLS,
    INSTANCES,
    PARAMETERS,
    PROJECTS,
    SAMPLES,
    Store,
    read_table,
)

MONTHLY_REPORT = schema(
    schema(project_id=LONG),
    SERIES_TIME,
    schema(project_name=TEXT, instance_name=TEXT, parameter_name=TEXT, unit=TEXT),
    CELL_MEASURES,
)

# Number of salt buckets per period, which Spark splits into tasks by size. A few buckets keep each
# task smaller than an input split; too many would produce tiny files for low-volume periods.
_LANES = 8


def export_samples(raw_samples: DataFrame, path: str) -> None:
    """Write samples to a new directory, partitioned by period, with each series newest first.

    The sort order only holds within a file; a series' days may span several files.
    """
    sort_cols = ["time_period", *SERIES_KEY, desc("time")]
    # Co-locating an instance's samples improves compression; adding the date spreads a hot instance.
    salt = pmod(F.hash("instance_id", to_calendar_date("time")), _LANES).alias("lane")
    rebalanced = (
        raw_samples.select(*SAMPLE.names, salt)
        .hint("rebalance", "time_period", "lane")
        .drop("lane")
    )
    write_csv(
        rebalanced,
        path,
        "period",
        folder_label(col("time_period")),
        sort_cols,
        by_range=False,
    )


def read_exported_samples(
    spark: SparkSession, path: str, period: str | None = None
) -> DataFrame:
    """Read exported samples, pruning to a single partition if ``period`` is given."""
    df = read_csv(spark, path, SAMPLE, "period")
    if period is not None:
        df = df.filter(col("period") == folder_label(lit(period)))
    return df.drop("period")


def describe_samples(raw_samples: DataFrame) -> DataFrame:
    """Compute counts, time span and sum per period and series, for reconciling a copy."""
    finite = is_finite("value")
    return raw_samples.groupBy("time_period", *SERIES_KEY).agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_count"),
        count_if(~finite).alias("nonfinite_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("written_at").alias("last_written_at"),
        F.sum(when(finite, col("value"))).alias("finite_sum"),
    )


def export_monthly_report(store: Store, path: str) -> None:
    """Write monthly cells with their names and unit to a new directory, partitioned by month."""
    dimensions = [store.read(spec) for spec in (PROJECTS, INSTANCES, PARAMETERS)]
    report = with_names(store.read(CELLS, MONTH), *dimensions).select(
        *MONTHLY_REPORT.names
    )
    month = substring_index(to_calendar_date("time").cast("string"), "-", 2)
    write_csv(report, path, "month", month, ["time", *PROJECT_SERIES_KEY])


def read_monthly_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported monthly report."""
    return read_csv(spark, path, MONTHLY_REPORT, "month").drop("month")


def period_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all samples by period, then read them back and return reconciliation statistics."""
    path = f"{new_folder(spark, 'export')}/samples"
    export_samples(read_table(spark, data_dir, SAMPLES), path)
    return describe_samples(read_exported_samples(spark, path))


def monthly_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly cells with their dimension names, then read the report back."""
    path = f"{new_folder(spark, 'export')}/monthly_report"
    export_monthly_report(Store(spark, data_dir), path)
    return read_monthly_report(spark, path)
