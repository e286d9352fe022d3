"""Tests for ingestion, mirroring and purging, using hand-computed results and injected failures."""

import json
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from gaugefold.cli import main
from gaugefold.functions.grains import HOUR
from gaugefold.operators import joins
from gaugefold.plans.ingest.lines import REJECTED_LINES
from gaugefold.plans.maintenance import deliveries, repair
from gaugefold.plans.maintenance.backfill import build_hierarchy
from gaugefold.plans.maintenance.deliveries import ingest_deliveries
from gaugefold.plans.maintenance.refresh import ORPHAN_HOURS
from gaugefold.plans.maintenance.retention import archive_samples
from gaugefold.plans.maintenance.retirement import (
    RETIRED_CELLS,
    RETIRED_SAMPLES,
    purge_retired,
)
from gaugefold.plans.reports.service_levels import service_level_report
from gaugefold.plans.serving.mirror import mirror_cells
from gaugefold.schemas import CELL, SAMPLE
from gaugefold.sources.files import Folder
from gaugefold.sources.tables import CELLS, PROJECTS, SAMPLES, Store
from tests.builders import NAN, at, cell, make_dataframe, sample, write_file
from tests.compare import assert_same_rows

ONES, TWOS = (1.0,) * 4, (2.0,) * 4


def write_sample_lines(path: Path, *readings: tuple) -> None:
    """Write one JSON line per reading plus a synthetic truncated one, with the same received_at."""
    series = {"instanceId": 1, "parameterId": 1, "timePeriod": "1m"}
    payloads = [
        json.dumps({**series, "time": f"{t}:00.000Z", "value": v}) for t, v in readings
    ]
    envelopes = [
        json.dumps(
            {"line_id": n, "received_at": "2025-01-02T10:00:00", "line": payload}
        )
        for n, payload in enumerate([*payloads, '{"instanceId": 1,'])
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(envelopes))


def list_files(directory: str | Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def read_published_cells(directory: str | Path):
    return pq.read_table(directory, columns=CELL.names)


@pytest.fixture
def bare_store(spark, tmp_path):
    write_file(
        tmp_path / "store" / "projects.parquet", PROJECTS.schema, [(1, "lab", [1])]
    )
    return Store(spark, tmp_path / "store")


def test_ingestion_applies_corrections_and_null_overwrites_to_archived_samples(
    spark, bare_store, tmp_path
):
    samples_dir = tmp_path / "samples"
    lines_dir = tmp_path / "lines"
    command = ["take-up", bare_store.path, str(samples_dir), str(lines_dir)]
    old_samples = [sample("2024-12-31 23:00", 7.0), sample("2025-01-01 08:00", 1.0)]
    write_file(
        samples_dir / "0.parquet",
        SAMPLE,
        [*old_samples, sample("2025-01-01 08:00", 1.0, instance=9)],
    )
    main(command, spark)
    archive_samples(bare_store, date(2025, 1, 2))
    assert bare_store.read(SAMPLES).isEmpty()

    stale_row = sample("2025-01-01 08:00", 500.0, written="2025-01-01 07:00")
    tied_row = sample("2025-01-02 10:00", 600.0)
    orphan_row = sample("2025-01-01 08:01", 1.0, instance=9)
    write_file(samples_dir / "1.parquet", SAMPLE, [stale_row, tied_row, orphan_row])
    new_readings = [("2025-01-01T08:01", 2.0), ("2025-01-02T10:00", 4.0)]
    write_sample_lines(
        lines_dir / "0.json",
        ("2024-12-31T23:00", None),
        ("2025-01-02T10:00", 3.0),
        *new_readings,
    )
    main(command, spark)

    latest_df = make_dataframe(
        spark, SAMPLE, [old_samples[1], *[sample(*reading) for reading in new_readings]]
    )
    assert_same_rows(
        bare_store.read(CELLS), build_hierarchy(latest_df, bare_store.read(PROJECTS))
    )
    assert_same_rows(bare_store.read(ORPHAN_HOURS), [(9, 1, at("2025-01-01 08:00"), 2)])
    files_before = list_files(bare_store.path)
    assert ingest_deliveries(bare_store, samples_dir, lines_dir) == 0
    assert list_files(bare_store.path) == files_before


@pytest.mark.parametrize("commit", [4, 5, 7])
def test_interrupted_ingestion_recovers_without_loss_or_duplicates(
    bare_store, tmp_path, stop_at_commit, commit
):
    input_dirs = tmp_path / "samples", tmp_path / "lines"
    write_file(input_dirs[0] / "0.parquet", SAMPLE, [sample("2025-01-02 09:00", 1.0)])
    write_sample_lines(input_dirs[1] / "0.json", ("2025-01-02T09:01", 10.0))
    with stop_at_commit(commit):
        ingest_deliveries(bare_store, *input_dirs, keep_history=False)
    assert ingest_deliveries(bare_store, *input_dirs, keep_history=False)
    assert_same_rows(bare_store.read(CELLS).select("sum_value"), [(11.0,)] * 5)
    assert (
        bare_store.read(SAMPLES).count(),
        bare_store.read(REJECTED_LINES).count(),
    ) == (2, 1)


def test_mirror_syncs_upserts_and_deletes_and_rewrites_only_affected_partitions(
    spark, new_store, tmp_path
):
    unchanged_cells = [
        cell("2025-01-01", "1M", NAN, None, 0.5, 3.0),
        cell("2025-01-01", "1m", *ONES),
    ]
    hourly_cells = [cell(f"2025-01-0{day} 05:00", "1h", *ONES) for day in (1, 2)]
    store = new_store(
        aggregated_data=[
            *unchanged_cells,
            *hourly_cells,
            cell("2025-01-01", "1d", *ONES),
        ]
    )
    main(["mirror", store.path, str(tmp_path)], spark)
    monthly_files = list_files(tmp_path / "cells" / "grain=month")

    daily_cell = cell("2025-01-01", "1d", *TWOS)
    store.cells().drop_before(date(2025, 1, 2), HOUR)
    store.cells().upsert(
        make_dataframe(spark, CELL, [daily_cell]),
        remove=make_dataframe(spark, CELL, hourly_cells[1:]),
    )
    mirror_dir = mirror_cells(store, tmp_path)
    assert_same_rows(read_published_cells(mirror_dir), [*unchanged_cells, daily_cell])
    assert_same_rows(read_published_cells(f"{mirror_dir}/grain=day"), [daily_cell])
    assert monthly_files and list_files(f"{mirror_dir}/grain=month") == monthly_files
    files_before = list_files(mirror_dir)
    assert list_files(mirror_cells(store, tmp_path)) == files_before


@pytest.mark.parametrize("step", [1, 2, 3, 4])
def test_interrupted_publish_keeps_every_cell_readable(
    spark, new_store, tmp_path, monkeypatch, step
):
    periods = {"1h", "1d"}
    store = new_store(
        aggregated_data=[cell("2025-01-01", period, *ONES) for period in periods]
    )
    store.adopt(CELLS)
    mirror_dir = mirror_cells(store, tmp_path)
    updated_cells = [cell("2025-01-01", period, *TWOS) for period in periods]
    store.cells().upsert(make_dataframe(spark, CELL, updated_cells))
    original_publish = Folder.publish
    call_counter = count(1)

    def publish_or_fail(*args):
        if next(call_counter) == step:
            raise OSError("stopped for the test")
        original_publish(*args)

    monkeypatch.setattr(Folder, "publish", publish_or_fail)
    with pytest.raises(OSError, match="stopped for the test"):
        mirror_cells(store, tmp_path)
    assert set(read_published_cells(mirror_dir)["time_period"].to_pylist()) == periods
    assert_same_rows(read_published_cells(mirror_cells(store, tmp_path)), updated_cells)


def test_mirror_rejects_store_without_cells(bare_store, tmp_path):
    with pytest.raises(FileNotFoundError):
        mirror_cells(bare_store, tmp_path / "copy")


@pytest.mark.parametrize("commit", [2, 3, 4])
def test_purge_archives_only_instances_removed_from_their_last_project(
    spark, new_store, stop_at_commit, commit
):
    # Instance 1 is removed, 2 remains in another project, 3 is added and removed at the same
    # timestamp, and 4 never belonged to a project.
    changes = [
        (1, 1, "remove"),
        (1, 2, "remove"),
        (7, 3, "add"),
        (7, 3, "remove"),
        (1, 4, "remove"),
    ]
    samples = {
        n: sample("2025-01-01", NAN, instance=n, period="5m") for n in (1, 2, 3, 4)
    }
    cells = {n: cell("2025-01-01", "1H", *ONES, project=9, instance=n) for n in samples}
    store = new_store(
        projects=[(1, "lab", [1, 2]), (2, "shop", [2])],
        project_changes=[
            (n, *change, at("2025-01-01")) for n, change in enumerate(changes)
        ],
        raw_data=samples.values(),
        aggregated_data=cells.values(),
    )
    store.adopt(SAMPLES, CELLS)
    with stop_at_commit(commit):
        purge_retired(store)
    main(["purge", store.path], spark)
    for rows, live_table, archive_table in (
        (samples, SAMPLES, RETIRED_SAMPLES),
        (cells, CELLS, RETIRED_CELLS),
    ):
        assert_same_rows(store.read(live_table).drop("write_id"), [rows[2], rows[4]])
        assert_same_rows(store.read(archive_table).drop("write_id"), [rows[1], rows[3]])
    files_before = list_files(store.path)
    purge_retired(store)
    assert list_files(store.path) == files_before


def test_service_levels_are_weighted_by_requests_per_minute(spark, new_store):
    readings = {
        "2024-12-30 10:00:00": (9.0, 10.0, 0.5),
        "2024-12-30 10:00:30": (1.0, -1.0, 1.5),
        "2024-12-30 10:01:00": (3.0, 30.0, None),
        "2024-12-30 10:02:00": (NAN, 99.0, 1.0),
        "2024-12-31 10:00:00": (4.0, None, 0.0),
        "2025-01-01 10:00:00": (0.0, 50.0, 1.0),
    }
    samples = [
        sample(time, value, parameter=parameter)
        for time, values in readings.items()
        for parameter, value in enumerate(values)
    ]
    store = new_store(raw_data=samples, projects=[(1, "lab", [1]), (2, "shop", [1])])
    assert_same_rows(
        service_level_report(spark, store.path, rate_id=0, latency_id=1, error_id=2),
        [
            (1, date(2024, 12, 30), 240.0, 25.0, 0.5, 0.5),
            (1, date(2024, 12, 31), 240.0, None, 0.0, 0.1),
            (1, date(2025, 1, 1), 0.0, None, None, None),
        ],
    )


def test_new_samples_are_not_deduplicated_again_for_aggregation(
    bare_store, tmp_path, monkeypatch
):
    merged_counts = []
    original_latest = repair.latest_of_few
    monkeypatch.setattr(
        repair,
        "latest_of_few",
        lambda df, *args: merged_counts.append(df.count())
        or original_latest(df, *args),
    )
    stored_row = (*sample("2025-01-02 09:00", 100.0, written="2025-01-02 08:00"), None)
    bare_store.table(SAMPLES).upsert(
        make_dataframe(bare_store.spark, SAMPLES.schema, [stored_row])
    )
    incoming_rows = [sample(f"2025-01-02 09:{minute:02}", 1.0) for minute in range(60)]
    write_file(tmp_path / "samples" / "0.parquet", SAMPLE, incoming_rows * 2)
    ingest_deliveries(
        bare_store, tmp_path / "samples", tmp_path / "lines", keep_history=False
    )
    assert_same_rows(bare_store.read(CELLS).select("sum_value"), [(60.0,)] * 5)
    assert sum(merged_counts) < 5


def test_new_hours_are_aggregated_once_for_cells_and_orphan_report(
    bare_store, tmp_path, monkeypatch
):
    rows_read = bare_store.spark.sparkContext.accumulator(0)
    lookups = []
    count_rows_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    original_writes = deliveries._delivered_writes
    original_all_samples = Store.all_samples
    monkeypatch.setattr(
        deliveries,
        "_delivered_writes",
        lambda *args: original_writes(*args).filter(count_rows_udf()),
    )
    monkeypatch.setattr(
        Store,
        "all_samples",
        lambda *args, **kwargs: lookups.append(args)
        or original_all_samples(*args, **kwargs),
    )
    incoming_rows = [
        sample(f"2025-01-02 09:0{m}", 1.0, instance=n) for m in range(5) for n in (1, 9)
    ]
    write_file(tmp_path / "samples" / "0.parquet", SAMPLE, incoming_rows)
    ingest_deliveries(
        bare_store, tmp_path / "samples", tmp_path / "lines", keep_history=False
    )
    assert_same_rows(bare_store.read(CELLS).select("sum_value"), [(5.0,)] * 5)
    assert_same_rows(bare_store.read(ORPHAN_HOURS), [(9, 1, at("2025-01-02 09:00"), 5)])
    # The writes are scanned twice: once to aggregate them and once to store them.
    assert (rows_read.value, len(lookups)) == (2 * len(incoming_rows), 1)


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_orphan_hours_count_stored_samples_despite_invalid_and_duplicate_rows(
    bare_store, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    hour_9, hour_10, hour_11 = (at(f"2025-01-02 {hour:02}:00") for hour in (9, 10, 11))
    # Synthetic rows, each with a null key column.
    null_key_rows = [
        sample(hour_9, 1.0, None),
        sample(hour_9, 1.0, 9, None),
        (9, 1, None, "1m", 1.0, hour_9),
    ]
    first_batch = [
        sample(hour_9, 1.0, 9),
        sample(hour_10, 1.0, 9),
        sample(hour_11, 1.0, 9, period=None),
    ]
    tied_row = sample(hour_10, None, 9)
    stale_row = sample(hour_9, None, 9, written="2025-01-01")
    second_batch = [tied_row, stale_row, sample("2025-01-02 09:01", NAN, 9)]
    for n, (rows, counts) in enumerate(
        [(first_batch, (1, 1)), ([], (1, 1)), (second_batch, (2, 0))]
    ):
        write_file(
            tmp_path / "samples" / f"{n}.parquet",
            SAMPLE,
            rows and (rows + null_key_rows) * 2,
        )
        ingest_deliveries(
            bare_store, tmp_path / "samples", tmp_path / "lines", keep_history=False
        )
        expected = [
            (9, 1, hour, sample_count)
            for hour, sample_count in zip((hour_9, hour_10), counts)
        ]
        assert_same_rows(bare_store.read(ORPHAN_HOURS), expected)
    assert bare_store.read(CELLS).isEmpty()
