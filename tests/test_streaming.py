"""Streaming jobs produce the same tables regardless of arrival order, batch boundaries and restarts."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pytest
from gaugefold.plans.ingest.lines import REJECTED_LINES
from gaugefold.plans.ingest.writes import REJECTED_WRITES
from gaugefold.plans.metadata.catalog import publish_snapshot
from gaugefold.schemas import PROJECT_CHANGE, SAMPLE
from gaugefold.sources import landing
from gaugefold.sources.landing import CHANGE_FEED, LINE_FEED, SAMPLE_FEED, WRITE_FEED
from gaugefold.sources.tables import CELLS, SAMPLES, Store, create_working_store
from gaugefold.streaming import hours, ingest, lateness, monitors, ownership
from gaugefold.streaming.replay import replay
from gaugefold.streaming.state import read_nearby_spans
from tests.builders import at, cell, make_dataframe, sample, write_file
from tests.compare import assert_same_rows, get_physical_plan, select
from tests.odd_tables import generate_edge_case_tables

FEED_TABLE_PAIRS = [
    (SAMPLE_FEED, "raw_data"),
    (WRITE_FEED, "raw_writes"),
    (LINE_FEED, "sample_lines"),
    (CHANGE_FEED, "project_changes"),
]
# Job name -> (job, output table, query whose SQL defines the table's expected contents).
JOBS = {
    job.name: (job, table, query)
    for job, table, query in [
        (hours.HOUR_ROLLUP, hours.LIVE_HOURS, hours.stream_hour_rollup),
        (hours.CASCADE_REPLAY, CELLS, hours.stream_cascade),
        (ingest.MINUTE_INGEST, SAMPLES, ingest.stream_minute_ingest),
        (ingest.WRITE_REPAIR, CELLS, ingest.stream_write_repair),
        (ingest.CORRECTIONS, ingest.CORRECTED_HOURS, ingest.stream_corrected_hours),
        (ingest.LINES_INGEST, SAMPLES, ingest.stream_lines_ingest),
        (lateness.LATE_ROUTING, lateness.ROUTED_HOURS, lateness.stream_late_routing),
        (monitors.SLIDING_LOAD, monitors.LOAD_SPANS, monitors.stream_sliding_load),
        (monitors.THRESHOLD_ALERTS, monitors.ALERTS, monitors.stream_threshold_alerts),
        (monitors.UPTIME_SESSIONS, monitors.SESSIONS, monitors.stream_uptime_sessions),
        (
            ownership.METADATA_REFRESH,
            ownership.OWNED_HOURS,
            ownership.stream_metadata_refresh,
        ),
    ]
}


def run_shuffled_with_replays(spark, data_dir, job, folder):
    """Randomly split the rows into two micro-batches and process each batch twice."""
    store = create_working_store(
        spark, data_dir, *(job.continues if CELLS in job.continues else ())
    )
    tables = [
        next(name for feed, name in FEED_TABLE_PAIRS if feed is job_feed)
        for job_feed in job.feeds
    ]
    shuffled_rows = {
        name: Random(name).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }
    for batch_id in range(2):
        for feed, name in zip(job.feeds, tables):
            batch_df = make_dataframe(
                spark, feed.schema, shuffled_rows[name][batch_id::2]
            )
            feed.writer(batch_df).save(str(folder / name / str(batch_id)))
        landing_dirs = [str(folder / name) for name in tables]
        job.start(store, *landing_dirs).awaitTermination()
        # Delete the checkpoint commit file so Spark replays the batch, as after a crash just before commit.
        for commit_file in Path(store.path, "_streams", job.name, "commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()
        restarted_query = job.start(store, *landing_dirs)
        restarted_query.awaitTermination()
        assert restarted_query.recentProgress[0].batchId == batch_id
    return store


@pytest.fixture(scope="module")
def stores(spark, folders, tmp_path_factory):
    """Map each job name to a future for its output store. Jobs run concurrently to save time."""
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                run_shuffled_with_replays,
                spark,
                folders["odd"],
                job,
                tmp_path_factory.mktemp(name),
            )
            for name, (job, _, _) in JOBS.items()
        }


def test_late_and_rejected_rows_are_written_exactly_once(stores, folders):
    late_samples_clause = (
        "FROM samples WHERE time < date_trunc('hour', written_at) - INTERVAL 1 HOUR"
    )
    assert_same_rows(
        stores["late_routing"].result().read(lateness.LATE_SAMPLES),
        select(
            f"SELECT {', '.join(SAMPLE.names)} {late_samples_clause}", folders["odd"]
        ),
    )
    assert stores["corrected_hours"].result().read(REJECTED_WRITES).count() == 4
    rejected_df = stores["lines_ingest"].result().read(REJECTED_LINES)
    assert rejected_df.count() == rejected_df.select("line_id").distinct().count() > 7


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one input file per feed and runs the job to completion."""
    file_ids = count()

    def write_and_process(job, store, *feed_batches):
        landing_dirs = [tmp_path / f"feed{n}" for n in range(len(job.feeds))]
        for feed, landing_dir, rows in zip(
            job.feeds, landing_dirs, feed_batches, strict=True
        ):
            write_file(landing_dir / f"{next(file_ids)}.parquet", feed.schema, rows)
        job.start(store, *landing_dirs).awaitTermination()

    return write_and_process


def minutes(*offsets, value=95.0):
    return [
        sample(at("2024-12-31 23:55") + timedelta(minutes=n), value) for n in offsets
    ]


@pytest.mark.parametrize(
    ("job", "commit", "meanwhile"),
    [(hours.CASCADE_REPLAY, 2, 6.0), (hours.CASCADE, 2, 6.0), (hours.CASCADE, 3, 9.0)],
)
def test_failure_between_commits_within_batch_does_not_double_count(
    new_store, deliver, stop_at_commit, job, commit, meanwhile
):
    store = new_store(projects=[(1, "lab", [1])])
    deliver(job, store, minutes(5, value=6.0))
    with stop_at_commit(commit):
        deliver(job, store, minutes(6, value=3.0))
    assert_same_rows(store.read(CELLS).select("sum_value"), [(meanwhile,)] * 5)
    deliver(job, store, minutes(7, value=1.0))
    assert_same_rows(store.read(CELLS).select("sum_value"), [(10.0,)] * 5)


def test_backfill_merges_late_samples_into_cells(new_store, deliver):
    store = new_store(
        raw_data=[sample("2025-01-02 01:00", 6.0)], projects=[(1, "lab", [1])]
    )
    deliver(
        lateness.LATE_ROUTING,
        store,
        [sample("2025-01-02 01:01", 3.0, written="2025-01-03")],
    )
    lateness.backfill_late_samples(store)
    assert_same_rows(store.read(CELLS).select("sum_value"), [(9.0,)] * 5)
    assert store.read(lateness.LATE_SAMPLES).isEmpty()


def test_outlier_timestamp_does_not_read_intervening_sessions(spark, new_store):
    def make_span(time):
        return 1, at(time), at(time), 1

    sessions_table = new_store().table(monitors.SESSIONS)
    session_schema = monitors.SESSIONS.schema
    history = [make_span(f"2024-{month:02}-10") for month in range(1, 13)]
    for _ in range(2):
        sessions_table.upsert(make_dataframe(spark, session_schema, history))
    new_spans_df = make_dataframe(
        spark,
        session_schema,
        [make_span("2024-01-10 00:01"), make_span("2024-12-10 00:01")],
    )
    nearby_df = read_nearby_spans(
        sessions_table, new_spans_df, monitors.HEARTBEAT_TIMEOUT
    )
    assert_same_rows(nearby_df, [history[0], history[-1]])
    assert re.search(
        r"(?s)Window.*Join.*FileScan[^\n]*PushedFilters: \[[^\n]*Or\(",
        get_physical_plan(nearby_df),
    )


def test_stored_hours_are_restated_only_if_an_owner_changes(
    new_store, deliver, monkeypatch
):
    store = new_store(projects=[(5, "lab", [1, 2])])
    job = ownership.METADATA_REFRESH
    restated_ids = []
    monkeypatch.setattr(
        ownership,
        "_restate",
        lambda _, ids_df, __: restated_ids.extend(ids_df.collect()),
    )
    deliver(job, store, minutes(0), [])
    same_owner_changes = [
        (1, 7, 1, "add", at("2025-01-01")),
        (2, 5, 2, "add", at("2025-01-01")),
    ]
    deliver(job, store, [], same_owner_changes)
    assert not restated_ids
    deliver(job, store, [], [(3, 5, 1, "remove", at("2025-01-02"))])
    assert restated_ids == [(1,)]


def test_correction_lowers_max_and_tombstone_deletes_cell(new_store, deliver):
    store = new_store(projects=[(1, "lab", [1])])
    times = ("2025-01-02 09:10", "2025-01-02 10:10")
    deliver(
        ingest.CORRECTIONS,
        store,
        [(n, *sample(time, 90.0)) for n, time in enumerate(times)],
    )
    deliver(
        ingest.CORRECTIONS,
        store,
        [(5, *sample(times[0], 6.0)), (6, *sample(times[1], None))],
    )
    corrected = cell("2025-01-02 09:00", "1h", 6.0, 6.0, 0.1, 6.0)
    assert_same_rows(store.read(ingest.CORRECTED_HOURS), [corrected])


def test_late_samples_trigger_extend_and_merge_alerts(new_store, deliver):
    store = new_store(metric_parameters=[(1, "cpu", "percent", 0.0, 100.0)])
    steps = [
        (minutes(1, 2, 3, 4, 5, 7, 8, 9, 10), [(56, 0, 5)]),
        (minutes(0, 11), [(55, 0, 6), (2, 6, 5)]),
        (minutes(6), [(55, 6, 12)]),
    ]
    for batch, expected in steps:
        deliver(monitors.THRESHOLD_ALERTS, store, batch)
        select_exprs = ("minute(first_minute)", "minute(last_minute)", "minute_count")
        assert_same_rows(
            store.read(monitors.ALERTS).selectExpr(*select_exprs), expected
        )


def test_unowned_hours_are_retained_and_updated_on_owner_change(new_store, deliver):
    store = new_store()
    job = ownership.METADATA_REFRESH
    steps = [
        (minutes(0), [], [None]),
        (minutes(5), [(1, 7, 1, "add", at("2025-01-01"))], [7, 7]),
        (
            [],
            [(2, 7, 1, "remove", at("2024-12-01")), (3, 4, 1, "add", at("2025-01-02"))],
            [4, 4],
        ),
    ]
    for samples, changes, expected in steps:
        deliver(job, store, samples, changes)
        assert [
            row.project_id for row in store.read(ownership.OWNED_HOURS).collect()
        ] == expected


def test_running_stream_processes_new_files_and_project_changes(new_store, tmp_path):
    store = new_store()
    samples_dir = tmp_path / "samples"
    changes_dir = tmp_path / "edits"
    write_file(samples_dir / "0.parquet", SAMPLE, minutes(0))
    write_file(
        tmp_path / "0.parquet", PROJECT_CHANGE, [(1, 7, 1, "add", at("2025-01-01"))]
    )
    changes_dir.mkdir()
    query = ownership.METADATA_REFRESH.start(
        store, samples_dir, changes_dir, every=timedelta(seconds=0.1)
    )
    try:
        query.processAllAvailable()
        (tmp_path / "0.parquet").rename(changes_dir / "0.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.read(ownership.OWNED_HOURS).first().project_id == 7


def test_watermark_bounds_state_and_ignores_clock_skew(new_store, tmp_path):
    store = new_store(projects=[(1, "lab", [1])])
    future_sample = sample("2031-01-01", 1.0, written="2025-01-02 01:00")
    batches = [
        [sample(f"2025-01-02 0{hour}:10", 6.0) for hour in range(6)] + [future_sample]
    ]
    batches += [[sample("2025-01-02 05:20", 3.0)]]
    for file_id, rows in enumerate(batches):
        write_file(tmp_path / f"{file_id}.parquet", SAMPLE, rows)
        query = lateness.OPEN_HOURS.start(store, tmp_path)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    totals_df = store.read(lateness.ON_TIME_HOURS).select("sum_value")
    assert_same_rows(totals_df, [(6.0,)] * 5 + [(9.0,)])


@pytest.mark.parametrize(
    ("kept_as", "batches"), [("files", 4), ("maintained", 3), ("large", 6)]
)
def test_replay_uses_multiple_batches_for_each_storage_layout(
    spark, tmp_path, monkeypatch, kept_as, batches
):
    for file_id in range(4):
        rows = minutes(*range(file_id, 12, 4))
        write_file(tmp_path / "raw_data.parquet" / f"{file_id}.parquet", SAMPLE, rows)
    if kept_as == "files":
        monkeypatch.setattr(landing, "BATCH_BYTES_PER_CORE", 1)
    else:
        Store(spark, tmp_path).adopt(SAMPLES)
    if kept_as == "large":
        rows_per_core = 2.001 / spark.sparkContext.defaultParallelism
        monkeypatch.setattr(
            "gaugefold.streaming.replay.DROP_ROWS_PER_CORE", rows_per_core
        )
    store = create_working_store(spark, tmp_path)
    job = monitors.UPTIME_SESSIONS
    replay(job, store)
    assert (
        len(list(Path(store.path, "_streams", job.name, "commits").glob("[0-9]")))
        == batches
    )
    expected_session = (1, at("2024-12-31 23:55"), at("2025-01-01 00:06"), 12)
    assert_same_rows(store.read(monitors.SESSIONS), [expected_session])


def test_ingest_stream_accepts_new_instance_from_next_batch(new_store, deliver):
    store = new_store(
        instances=[(1, "web", [1])],
        metric_parameters=[(1, "cpu", "percent", 0.0, 100.0)],
        project_changes=[(1, 7, 1, "add", at("2025-01-01"))],
    )
    deliver(ingest.MINUTE_INGEST, store, [(1, *sample("2025-01-02 10:00:30", 1.0))])
    publish_snapshot(store)
    deliver(ingest.MINUTE_INGEST, store, [(2, *sample("2025-01-02 10:01:30", 2.0))])
    assert_same_rows(
        store.read(SAMPLES).select("time", "value"), [(at("2025-01-02 10:01"), 2.0)]
    )
    assert_same_rows(store.read(REJECTED_WRITES).select("write_id"), [(1,)])
