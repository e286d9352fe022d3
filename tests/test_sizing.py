"""Test that rows sorted per task and shuffles per row do not grow with table size."""

from datetime import timedelta

import pyarrow.parquet as pq

from gaugefold.operators import ranges, sizing
from gaugefold.plans.serving.reads import series_range_read
from tests.builders import at, sample, write_tables
from tests.compare import assert_same_rows


def test_range_read_ranking_parallelism_scales_with_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    materialized_dfs = []
    original_materialize = ranges.materialize
    monkeypatch.setattr(
        ranges,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    times = [at("2025-01-01") + n * timedelta(minutes=20) for n in range(2000)]
    data_dir = write_tables(
        tmp_path,
        raw_data=[sample(time, 1.0) for time in times],
        read_requests=[(1, 1, 1, 1, "1m", None, None, None)],
    )
    result_df = series_range_read(spark, data_dir).select("row_rank", "time")
    assert_same_rows(result_df, list(enumerate(reversed(times), 1)))
    files = [file.removeprefix("file://") for file in materialized_dfs[-1].inputFiles()]
    assert max(pq.read_metadata(file).num_rows for file in files) < 200
