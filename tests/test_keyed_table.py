"""Tests for Parquet upserts: version resolution, affected partitions and failure recovery."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import explode, expr, lit

from gaugefold.functions.grains import DAY, HOUR, MONTH
from gaugefold.operators import joins
from gaugefold.schemas import CELL
from gaugefold.sources.keyed_table import KeyedTable
from gaugefold.sources.scratch import materialize, get_shared_folder
from gaugefold.sources.tables import CELLS, SAMPLES
from tests.builders import at, cell, make_dataframe, sample
from tests.compare import assert_same_rows, get_physical_plan


def make_constant_cell(time, period, value, instance=1):
    return cell(time, period, value, value, value, value, instance=instance)


def get_input_partitions(df):
    return {"/".join(Path(file).parts[-3:-1]) for file in df.inputFiles()}


@pytest.fixture
def cells(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "cells", replace(CELLS, max_layers=3))


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(spark, CELL, records)


@pytest.mark.parametrize("max_broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_random_upserts_and_deletes_match_dict_model(
    cells, rows, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng, expected = Random(3), {}
    keys = [
        (at("2024-12-30") + timedelta(days=day), period, instance)
        for day in range(3)
        for period in ("1h", "1d", "1M", "1m")
        for instance in (1, 2)
    ]
    for step in range(7):
        upserts = {
            key: make_constant_cell(*key[:2], float(step), key[2])
            for key in rng.sample(keys, 12)
        }
        deletes = {key: upserts.pop(key) for key in list(upserts)[:4]}
        cells.upsert(rows(*upserts.values()), remove=rows(*deletes.values()))
        expected = {
            key: row for key, row in expected.items() if key not in deletes
        } | upserts
        assert_same_rows(cells.read(), expected.values())
    filtered_df = cells.read(only=lambda df: df.filter("instance_id = 1"))
    assert_same_rows(filtered_df, [row for key, row in expected.items() if key[2] == 1])
    cells.compact()
    assert_same_rows(cells.read(), expected.values())
    assert "Exchange" not in get_physical_plan(cells.read())


def test_highest_version_wins_regardless_of_write_order(spark, tmp_path):
    samples = KeyedTable(spark, tmp_path, SAMPLES)
    versions = [
        (1.0, "10:05", None),
        (2.0, "10:05", 7),
        (3.0, "10:05", 6),
        (4.0, "10:01", 99),
    ]
    for value, written_at, write_id in versions:
        row = (
            *sample("2025-01-02 10:00", value, written=f"2025-01-02 {written_at}"),
            write_id,
        )
        samples.upsert(make_dataframe(spark, SAMPLES.schema, [row]))
    assert_same_rows(samples.read().select("value"), [(2.0,)])


def test_small_upsert_does_not_shuffle_unchanged_rows(spark, cells, rows, tmp_path):
    cells.replace(
        rows(*[make_constant_cell("2025-01-02", "1h", 1.0, n) for n in range(50)])
    )
    cells.upsert(rows(make_constant_cell("2025-01-02", "1h", 2.0)))
    assert "hashpartitioning" not in get_physical_plan(cells.read())

    samples = KeyedTable(spark, tmp_path / "samples", SAMPLES)
    stored_df = make_dataframe(
        spark, SAMPLES.schema, [(*sample("2025-01-02", 1.0, n), 1) for n in range(50)]
    )
    samples.replace(stored_df)
    samples.upsert(stored_df.limit(1))
    unchanged_plan, merge_plan = get_physical_plan(samples.read()).split(
        "Exchange hashpartitioning"
    )
    assert "LeftAnti" in unchanged_plan and "LeftSemi" in merge_plan


def test_only_hot_partition_is_compacted(cells, rows):
    cold_row = make_constant_cell("2024-12-01", "1h", 1.0)
    deleted_row = make_constant_cell("2025-01-02", "1h", 1.0, instance=2)
    initial_files = cells.upsert(rows(cold_row, deleted_row)).rows.inputFiles()
    cells.remove(rows(deleted_row))
    for value in (2.0, 3.0):
        cells.upsert(rows(hot_row := make_constant_cell("2025-01-02", "1h", value)))
    assert "grain=hour/slice=2025-01-02" in get_input_partitions(cells.read())
    assert set(initial_files) < set(cells.read().inputFiles())
    assert_same_rows(cells.read(), [cold_row, hot_row])


def test_read_prunes_partitions_by_grain_and_day(cells, rows):
    days = ("2024-12-31", "2025-01-01")
    cells.replace(
        rows(
            *[
                make_constant_cell(day, period, 1.0)
                for day in days
                for period in ("1h", "1M", "1m")
            ]
        )
    )
    date_ranges = [(date(2025, 1, 1), date.max)]
    assert get_input_partitions(cells.read(HOUR, date_ranges)) == {
        "grain=hour/slice=2025-01-01"
    }
    assert_same_rows(
        cells.read(MONTH), [make_constant_cell(day, "1M", 1.0) for day in days]
    )
    assert cells.read(DAY).isEmpty()
    cells.drop_before(date(2025, 1, 1), HOUR)
    assert cells.read().count() == 5


def test_multi_day_upsert_stays_in_one_file_until_compaction(cells, rows):
    sparse_rows = [
        make_constant_cell(f"{year}-06-01", "1h", 1.0) for year in range(2000, 2040)
    ]
    assert len(cells.upsert(rows(*sparse_rows).coalesce(1)).rows.inputFiles()) == 1
    date_ranges = [(date(2031, 6, 1), date(2031, 6, 1))]
    assert_same_rows(cells.read(HOUR, date_ranges), [sparse_rows[31]])
    cells.compact()
    assert get_input_partitions(cells.read(HOUR, date_ranges)) == {
        "grain=hour/slice=2031-06-01"
    }
    assert_same_rows(cells.read(), sparse_rows)


@pytest.mark.parametrize("clustered", [True, False])
def test_dropped_partitions_do_not_reappear_from_shared_directory(
    cells, rows, clustered
):
    expired_row = make_constant_cell("2024-12-31", "1h", 1.0)
    retained_row = make_constant_cell("2025-01-01", "1h", 1.0)
    cells.replace(rows(expired_row, retained_row), clustered=clustered)
    cells.upsert(rows(expired_row, retained_row))
    cells.drop_before(date(2025, 1, 1))
    late_row = make_constant_cell("2024-12-31", "1h", 2.0, instance=2)
    cells.upsert(rows(late_row, retained_row))
    assert_same_rows(cells.read(), [late_row, retained_row])


def test_partitioning_supports_extreme_timestamps(cells, rows):
    typical_df = rows(make_constant_cell("2025-01-02", "1h", 1.0))
    days = lit(["-0100-05-01", "1200-05-01", "+12000-05-01"])
    extreme_df = typical_df.withColumn(
        "time", explode(days.cast("array<timestamp_ntz>"))
    )
    cells.upsert(extreme_df.union(typical_df))
    cells.upsert(extreme_df)
    assert cells.read().count() == 4
    cells.compact()
    cells.remove(extreme_df)
    assert cells.read().count() == 1


def test_files_are_sorted_by_series_then_descending_time(cells, rows):
    records = [
        make_constant_cell(f"2025-01-02 0{hour}:00", "1h", 1.0, n)
        for hour in (3, 9, 5)
        for n in (2, 1)
    ]
    for write_result in (cells.replace(rows(*records)), cells.upsert(rows(*records))):
        for file in write_result.rows.inputFiles():
            stored_rows = (
                pq.ParquetFile(file.removeprefix("file://")).read().to_pylist()
            )
            sort_keys = [(row["instance_id"], -row["time"].hour) for row in stored_rows]
            assert sort_keys == sorted(sort_keys)


def test_retried_write_tasks_store_each_row_exactly_once(cells, rows):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, for the test")

    template_df = rows(
        make_constant_cell("2025-01-02", "1d", 1.0),
        make_constant_cell("2025-01-02", "1h", 1.0),
    )
    fleet_df = template_df.withColumn(
        "instance_id", expr("explode(sequence(1L, 20000L))")
    )
    cells.replace(
        fleet_df.mapInArrow(fail_on_first_attempt, fleet_df.schema), clustered=False
    )
    assert cells.read().count() == cells.read().distinct().count() == 40_000


def test_adopt_copies_delivered_table_only_once(new_store, rows):
    store = new_store(aggregated_data=[make_constant_cell("2025-01-02", "1d", 1.0)])
    store.adopt(CELLS)
    store.table(CELLS).upsert(rows(make_constant_cell("2025-01-03", "1d", 2.0)))
    store.adopt(CELLS)
    assert (store.read(CELLS).count(), store.delivered(CELLS).count()) == (2, 1)


def test_intermediate_tables_are_materialized_in_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_large_upsert_avoids_shuffling_most_unchanged_rows(cells, rows, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    existing_rows = [
        make_constant_cell("2025-01-02", "1h", 1.0, n) for n in [None, *range(1999)]
    ]
    updated_rows = [
        make_constant_cell("2025-01-02", "1h", 2.0, n) for n in [None, *range(99)]
    ]
    cells.replace(rows(*existing_rows))
    cells.upsert(rows(*updated_rows), remove=rows(existing_rows[100]))
    merged_counts, original_latest = [], cells._latest
    monkeypatch.setattr(
        cells,
        "_latest",
        lambda df: merged_counts.append(df.count()) or original_latest(df),
    )
    assert_same_rows(cells.read(), updated_rows + existing_rows[101:])
    assert sum(merged_counts) < 400
