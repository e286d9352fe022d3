"""Maintain hourly totals from a sample stream while a membership change stream updates ownership.

A single query reads both streams so that the table has only one writer. Hourly rows for an
instance without a project are stored with a null ``project_id`` until it is assigned an owner.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugefold.functions.measures import merge_measure_aggs
from gaugefold.operators.joins import skew_aware_join
from gaugefold.operators.latest import latest_per_key
from gaugefold.operators.membership import (
    get_current_memberships,
    get_membership_edits,
    owners,
)
from gaugefold.operators.rollup import aggregate_hourly
from gaugefold.operators.selection import filter_minute_samples
from gaugefold.schemas import (
    CELL_MEASURES,
    BOOLEAN,
    LONG,
    MEMBERSHIP_KEY,
    SERIES_KEY,
    SERIES_TIME,
    TIME,
    schema,
)
from gaugefold.sources.keyed_table import BatchId, KeyedTable
from gaugefold.sources.landing import CHANGE_FEED, SAMPLE_FEED
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import PROJECTS, Store, create_working_store
from gaugefold.streaming.job import StreamJob
from gaugefold.streaming.replay import replay
from gaugefold.streaming.state import accumulate

LAST_EDITS = TableSpec(
    "last_membership_edits",
    schema(
        project_id=LONG,
        instance_id=LONG,
        changed_at=TIME,
        change_id=LONG,
        is_member=BOOLEAN,
    ),
    MEMBERSHIP_KEY,
    version=("changed_at", "change_id"),
)
OWNED_HOURS = TableSpec(
    "owned_hours",
    schema(SERIES_TIME, schema(project_id=LONG), CELL_MEASURES),
    (*SERIES_KEY, "time"),
    time="time",
)

_INSTANCE_KEY = ["instance_id"]


def _restate(hours: KeyedTable, reassigned_df: DataFrame, owners_df: DataFrame) -> None:
    """Upsert reassigned instances' hourly rows with their new owner, or null if they have none."""
    stored_df = hours.read(
        only=lambda rows: skew_aware_join(rows, reassigned_df, _INSTANCE_KEY, "semi")
    )
    hours.upsert(
        skew_aware_join(stored_df.drop("project_id"), owners_df, _INSTANCE_KEY, "left")
    )


def follow_membership(store: Store, rows: DataFrame, batch: BatchId) -> None:
    """Apply a batch's membership edits, restate reassigned hours, and accumulate its samples.

    Edits are written after the restated hours, so a retried batch still detects the ownership
    changes. Stored hours are read for restatement only if an owner changes.
    """
    edits = store.table(LAST_EDITS)
    hours = store.table(OWNED_HOURS)

    def resolve_owners(edits_df: DataFrame) -> DataFrame:
        return owners(
            get_current_memberships(store.delivered(PROJECTS), edits_df)
        ).drop("project_count")

    stored_edits_df = edits.read()
    new_edits_df = get_membership_edits(rows)
    owners_df = materialize(resolve_owners(stored_edits_df.unionByName(new_edits_df)))
    if hours.exists():
        comparison_df = (
            resolve_owners(stored_edits_df)
            .toDF("instance_id", "former")
            .join(owners_df, _INSTANCE_KEY, "full")
        )
        reassigned_df = materialize(
            comparison_df.filter("NOT former <=> project_id").select(_INSTANCE_KEY)
        )
        if not reassigned_df.isEmpty():
            _restate(hours, reassigned_df, owners_df)
    edits.upsert(
        latest_per_key(new_edits_df, LAST_EDITS.key, LAST_EDITS.version), batch=batch
    )

    def merge_totals(partials_df: DataFrame) -> DataFrame:
        totals_df = partials_df.groupBy(*OWNED_HOURS.key).agg(*merge_measure_aggs())
        return skew_aware_join(totals_df, owners_df, _INSTANCE_KEY, "left")

    accumulate(
        hours,
        aggregate_hourly(filter_minute_samples(rows)).drop("sample_count"),
        merge_totals,
        batch,
    )


METADATA_REFRESH = StreamJob(
    "metadata_refresh", (SAMPLE_FEED, CHANGE_FEED), follow_membership
)


def stream_metadata_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay samples and edits together and return each series-hour with its final owner."""
    store = create_working_store(spark, data_dir)
    replay(METADATA_REFRESH, store, in_order=[CHANGE_FEED])
    return store.table(OWNED_HOURS).read()
