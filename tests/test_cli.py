"""End-to-end tests of the store lifecycle through the CLI."""

import json
import re
from pathlib import Path

import pytest

from gaugefold.cli import build_parser, main
from gaugefold.plans.ingest.lines import LOADED_LINES
from gaugefold.plans.maintenance.backfill import build_hierarchy
from gaugefold.schemas import ID_LIST, LONG, SAMPLE, SAMPLE_LINE, TEXT, WRITE, schema
from gaugefold.sources.foreign import conform_to_schema
from gaugefold.sources.landing import land_lines
from gaugefold.sources.tables import CELLS, PROJECTS, Store, CalendarMismatchError
from gaugefold.streaming.monitors import SESSIONS
from tests.builders import NAN, at, cell, make_dataframe, sample, write_file
from tests.compare import assert_same_rows

LAB_PROJECTS = [(1, "lab", [1])]
ONES = (1.0,) * 4


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_full_schedule_matches_rebuild(spark, run, tmp_path, capsys):
    store = Store(spark, tmp_path / "store with blank")
    target = tmp_path / "exported"
    store_dir = Path(store.path)
    run_at_args = ("--run-at", "2025-01-02T10:20")
    samples = [sample(f"2025-01-02 09:{n}0", 10.0**n) for n in range(3)]
    write_file(store_dir / "projects.parquet", PROJECTS.schema, LAB_PROJECTS)
    write_file(store_dir / "raw_data.parquet" / "0.parquet", SAMPLE, samples[:1])
    run("cycle", store_dir, *run_at_args)
    run("expire", store_dir, *run_at_args)
    write_file(store_dir / "raw_data.parquet" / "1.parquet", SAMPLE, samples[1:2])
    reading = {"instanceId": 1, "parameterId": 1, "timePeriod": "1m", "value": 100}
    line = json.dumps({**reading, "time": "2025-01-02T09:20:00.000Z"})
    landing_dir = land_lines(
        make_dataframe(spark, SAMPLE_LINE, [(1, at("2025-01-02 09:20"), line)])
    )
    for _ in range(2):
        run("load-lines", store_dir, landing_dir)
        run("cycle", store_dir, *run_at_args)
    assert store.table(LOADED_LINES).version() == 1
    for _ in range(2):
        run("export", store_dir, "--target", target)
    assert len(set(capsys.readouterr().out.splitlines())) == 1
    exported_df = conform_to_schema(spark.read.parquet(str(target)), CELLS)
    assert_same_rows(
        exported_df,
        build_hierarchy(make_dataframe(spark, SAMPLE, samples), store.read(PROJECTS)),
    )


def test_local_calendar_store_rejects_jobs_with_mismatched_calendar(
    run, new_store, tmp_path
):
    store = new_store(
        raw_data=[sample("2025-01-02 09:30", 10.0)], projects=LAB_PROJECTS
    )
    cycle_command = ("cycle", store.path, "--run-at", "2025-01-02T10:20")
    run(*cycle_command, "--zone", "+03:00")
    version = store.table(CELLS).version()
    write_file(tmp_path / "0.parquet", WRITE, [(1, *sample("2025-01-02 09:31", 1.0))])
    rejected_commands = [
        (name, store.path)
        for name in ("rebuild", "repair", "expire", "clean", "reassign")
    ]
    rejected_commands += [
        ("ingest", store.path, tmp_path, "--repair"),
        (*cycle_command, "--zone", "UTC"),
    ]
    for command in rejected_commands:
        with pytest.raises(CalendarMismatchError):
            run(*command)
    assert store.table(CELLS).version() == version
    run("ingest", store.path, tmp_path)
    run(*cycle_command)
    assert_same_rows(store.read(CELLS).select("sum_value"), [(11.0,)] * 5)
    assert store.read(CELLS).filter("hour(time) = 21").count() == 4


def test_single_task_with_lag_rolls_up_delivered_cells(run, new_store):
    hourly_cell = cell("2024-12-26 00:00", "1h", 9.0, 1.0, 24.0, 1440.0)
    store = new_store(aggregated_data=[hourly_cell])
    command = (
        "cycle",
        store.path,
        "--run-at",
        "2025-01-02T10:00",
        "--only",
        "day",
        "--lag",
        "day=7",
    )
    run(*command, "--strict")
    assert_same_rows(store.read(CELLS), [hourly_cell])
    run(*command)
    assert_same_rows(
        store.read(CELLS),
        [hourly_cell, cell("2024-12-26", "1d", 9.0, 1.0, 1.0, 1440.0)],
    )


def test_stream_and_query(spark, run, new_store, tmp_path):
    samples = [sample("2025-01-02 10:00", 1.0), sample("2025-01-02 10:05", 2.0)]
    store = new_store(raw_data=samples)
    write_file(tmp_path / "landing" / "0.parquet", SAMPLE, samples)
    run("stream", store.path, "uptime_sessions", tmp_path / "landing")
    assert store.read(SESSIONS).first().row_count == 2

    output_dir = tmp_path / "board"
    run(
        "query",
        store.path,
        "latest_readings",
        "--run-at",
        "2025-01-02T10:01",
        "--out",
        output_dir,
    )
    assert_same_rows(
        spark.read.parquet(str(output_dir)).select("value", "age_seconds"), [(1.0, 60)]
    )


def test_local_calendar_cycle_starts_days_at_local_midnight(run, new_store):
    # In Oslo: the last hour of 30 March, and the first and last of 31 March (a 23-hour DST day).
    starts = ("2024-03-30 22:00", "2024-03-30 23:00", "2024-03-31 21:00")
    store = new_store(
        aggregated_data=[cell(start, "1h", 9.0, 1.0, 372.0, 5.0) for start in starts]
    )
    grain_args = ("--only", "day", "--only", "month")
    run(
        "cycle",
        store.path,
        "--run-at",
        "2024-03-31T22:10",
        "--zone",
        "Europe/Oslo",
        *grain_args,
    )
    assert_same_rows(
        store.read(CELLS).filter("time_period <> '1h'"),
        [
            cell("2024-03-30 23:00", "1d", 9.0, 1.0, 31.0, 10.0),
            cell("2024-02-29 23:00", "1M", 9.0, 1.0, 1.0, 10.0),
        ],
    )


def test_export_import_round_trip_across_session_time_zones(
    run, spark_abroad, new_store
):
    recent_cells = [
        cell("2025-01-02 09:00", "1h", NAN, None, 0.1, 6.0),
        cell("2025-01-01", "1Y", *ONES),
    ]
    source = new_store(
        aggregated_data=[*recent_cells, cell("2025-01-02 08:00", "1h", *ONES)]
    )
    target = new_store()
    export_dir = f"{source.path}/dump"
    main(
        ["export", source.path, "--since", "2025-01-02T09:30", "--target", export_dir],
        spark_abroad,
    )
    run("import", target.path, "aggregated_data", "--source", export_dir)
    assert_same_rows(target.read(CELLS), recent_cells)


def test_series_is_shown_newest_first(run, new_store, capsys):
    samples = [
        sample(f"2025-01-02 0{hour}:30", 1.0, n)
        for hour in (5, 8, 6, 7)
        for n in (1, 2)
    ]
    store = new_store(raw_data=samples, projects=LAB_PROJECTS)
    run("repair", store.path, "--run-at", "2025-01-02T10:00")
    run("series", store.path, 1, 1, "--until", "2025-01-02T08:30", "--rows", 2)
    run("series", store.path, 1, 1, "--grain", "hour", "--since", "2025-01-02T07:00")
    printed_times = re.findall(
        r"^\|1 .*?(\d\d:\d\d)", capsys.readouterr().out, re.MULTILINE
    )
    assert printed_times == ["07:30", "06:30", "08:00", "07:00"]


def test_misnamed_column_is_rejected_before_any_write(run, tmp_path):
    invalid_schema = schema(project_id=LONG, name=TEXT, machines=ID_LIST)
    write_file(tmp_path / "projects.parquet", invalid_schema, LAB_PROJECTS)
    with pytest.raises(
        ValueError, match="projects.parquet lacks the columns .'instances'"
    ):
        run("cycle", tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["projects.parquet"]


@pytest.mark.parametrize("lag", ["day", "fortnight=1", "day=-1"])
def test_malformed_lag_is_rejected(lag, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["cycle", "store", "--lag", lag])
    assert "expected" in capsys.readouterr().err
