"""Apply incoming writes to the sample table.

For each key, the latest ``written_at`` wins, with ties broken by the highest ``write_id``. The
table itself enforces this rule, so deliveries are idempotent and may arrive in any order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from gaugefold.functions.clock import ONE_MINUTE, tumbling_window_start
from gaugefold.functions.grains import MINUTE_TAG, MONTH
from gaugefold.operators.latest import latest_per_key
from gaugefold.operators.membership import get_known_series, explode_memberships
from gaugefold.schemas import SAMPLE, SAMPLE_KEY, SERIES_KEY, TEXT, WRITE, schema
from gaugefold.sources.keyed_table import WriteResult
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import (
    INSTANCES,
    PARAMETERS,
    PROJECTS,
    SAMPLES,
    WRITES,
    Store,
    create_working_store,
)

REJECTED_WRITES = TableSpec(
    "refused_writes",
    schema(WRITE, reason=TEXT),
    ("write_id", "written_at"),
    time="written_at",
    slice_by=MONTH,
)


def _null_key_reason() -> Column:
    """Return the rejection reason for a write with a null key column, or null otherwise."""
    return coalesce(*[when(isnull(name), f"missing_{name}") for name in SAMPLE_KEY])


def _quarantine(store: Store, flagged: DataFrame) -> DataFrame:
    """Quarantine the distinct writes that have a rejection ``reason``, and return the rest."""
    rejected = flagged.filter(col("reason").isNotNull()).select(
        *REJECTED_WRITES.schema.names
    )
    store.table(REJECTED_WRITES).upsert(rejected.distinct())
    return flagged.filter(col("reason").isNull())


def upsert_samples(store: Store, writes: DataFrame) -> WriteResult:
    """Upsert the latest write for each key, unless the stored sample is newer."""
    return store.table(SAMPLES).upsert(
        latest_per_key(writes, SAMPLES.key, SAMPLES.version)
    )


def accept_writes(store: Store, writes: DataFrame) -> DataFrame:
    """Quarantine writes with a null key column, and return the rest."""
    return _quarantine(store, writes.withColumn("reason", _null_key_reason()))


def apply_writes(store: Store, writes: DataFrame) -> WriteResult:
    """Upsert writes that have a complete key as is, regardless of series or period."""
    return upsert_samples(store, accept_writes(store, writes))


def accept_minutes(store: Store, writes: DataFrame) -> DataFrame:
    """Return minute readings of catalogued series, truncated to the minute; quarantine the rest.

    The catalogue is reloaded on every call, so new instances are picked up without a restart.
    """
    known_series = (
        get_known_series(store.read(INSTANCES), store.read(PARAMETERS))
        .join(explode_memberships(store.read(PROJECTS)), "instance_id", "semi")
        .withColumn("catalogued", lit(True))
    )
    reason = coalesce(
        _null_key_reason(),
        when(col("time_period") != MINUTE_TAG, "not_a_minute_reading"),
        when(isnull("catalogued"), "series_not_catalogued"),
    )
    flagged = writes.join(known_series, list(SERIES_KEY), "left").withColumn(
        "reason", reason
    )
    return _quarantine(store, flagged).withColumn(
        "time", tumbling_window_start("time", ONE_MINUTE)
    )


def ingest_minutes(store: Store, writes: DataFrame) -> WriteResult:
    """Upsert the writes that pass ``accept_minutes`` validation."""
    return upsert_samples(store, accept_minutes(store, writes))


def minute_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending writes into an empty sample table and return its rows."""
    store = create_working_store(spark, data_dir)
    ingest_minutes(store, store.read(WRITES))
    return store.read(SAMPLES).select(*SAMPLE.names)


def raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending writes, including retries and corrections, and return all samples."""
    store = create_working_store(spark, data_dir)
    store.table(SAMPLES).upsert(store.delivered(SAMPLES))
    apply_writes(store, store.read(WRITES))
    return store.read(SAMPLES).select(*SAMPLE.names)
