"""Test span merging, key prefiltering, staging and batch splitting."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import col, lit, nullif

from gaugefold.llm import staging
from gaugefold.llm.documents import total_span_length, merge_span_array, split_batch
from tests.llm.corpus import find_true_runs, assert_rows_equal


def test_merges_overlapping_and_adjacent_spans(spark):
    rng, rows, expected = Random(6), [], []
    for count in range(60):
        spans = [
            (pos, pos + rng.randint(1, 6))
            for pos in rng.choices(range(40), k=count % 12)
        ]
        covered = [
            any(start <= pos < stop for start, stop in spans) for pos in range(50)
        ]
        rows.append((spans,))
        expected.append((find_true_runs(covered), sum(covered)))
    merged = merge_span_array(col("spans"))
    df = spark.createDataFrame(rows, "spans array<struct<start: long, stop: long>>")
    assert_rows_equal(df.select(merged, total_span_length(merged)), expected)


def test_prefilter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(20_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 100 = 0")
    assert (
        staging.prefilter_by_keys(df, keys_df, "key").count() < 1.05 * keys_df.count()
    )
    for power in (1, 20):
        monkeypatch.setattr(staging, "_SCREEN_POWER", power)
        assert keys_df.subtract(staging.prefilter_by_keys(df, keys_df, "key")).isEmpty()


def test_staging_preserves_session_compression_codec(spark):
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert staging.staged(spark.range(3)).count() == 3
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec != "zstd"


def test_split_batch_preserves_rows_and_only_single_rows_exceed_size_limit():
    batch = pa.record_batch(
        {"data": [b"x" * size for size in (10, 5000, 0, *range(100))]}
    )
    chunks = list(split_batch(batch, 1000))
    assert pa.concat_batches(chunks).equals(batch)
    assert all(chunk.nbytes <= 1000 or chunk.num_rows == 1 for chunk in chunks)
