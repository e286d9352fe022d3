"""Test the queries and the corpus pipeline end to end."""

import re
import zlib
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from gaugefold.llm import queries, staging
from gaugefold.llm.learning import is_held_out
from gaugefold.plain_sql import get_plain_sql
from tests.compare import assert_same_rows, get_column_types, get_physical_plan
from tests.llm import test_substring_dedup
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    generate_text,
    assert_rows_equal,
)


def digest(data):
    return sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, corpus_dir):
    return (
        queries.read(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicate_components]
)
def test_query_matches_plain_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(get_plain_sql(query)).to_arrow_table()
    actual = query(spark, corpus_dir).toArrow()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


def test_token_round_trip_digests_match_tiktoken_ids_and_input_text(
    spark, corpus_dir, texts, tiktoken_ids
):
    def build_expected_row(doc_id, text):
        ids = tiktoken_ids(text)
        return (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids)).encode()),
            digest(text.encode()),
        )

    assert_rows_equal(
        queries.token_round_trip(spark, corpus_dir),
        [build_expected_row(*row) for row in texts],
    )


def test_substring_dedup_digests_match_brute_force(spark, corpus_dir, texts):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), digest(retained_bytes))
        for doc_id, n_bytes, spans, n_removed, retained_bytes in test_substring_dedup.brute_force_substring_dedup(
            texts, 400
        )
    ]
    assert_rows_equal(queries.repeated_strings(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_documents(spark, corpus_dir, query, label):
    scored_df = query(spark, corpus_dir).join(
        queries.read(spark, corpus_dir, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [row.predicted == row[label] for row in rows if row.held_out]
    assert sum(correct) >= 0.93 * len(correct)
    assert (
        queries.load_training_labels(spark, corpus_dir, label)
        .where(is_held_out())
        .isEmpty()
    )


@pytest.mark.parametrize(
    "query", [queries.quality_rule_verdicts, queries.deduplicated_lines]
)
def test_native_operator_plans_contain_no_python_stages(
    spark, corpus_dir, monkeypatch, query
):
    plans = []
    original_materialize = staging.materialize
    monkeypatch.setattr(
        staging,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    result = query(spark, corpus_dir)
    assert result.count() == 1000 and plans
    plans.append(get_physical_plan(result))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))


def test_quality_rules_drop_low_quality_and_keep_high_quality_text(spark, corpus_dir):
    labels_df = queries.read(spark, corpus_dir, "labels")
    verdicts_df = queries.quality_rule_verdicts(spark, corpus_dir).join(
        labels_df, "doc_id"
    )
    pass_rates_df = (
        verdicts_df.where("n_words >= 50")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.98


def write_corpus(spark, output_dir, rows, labels, benchmark):
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path, tiktoken_ids):
    # The low-quality documents are synthetic test data.
    high_quality = {n: generate_text(n, 20 + n) for n in range(150)}
    low_quality = {
        n: generate_text(n, 150).upper().replace(" ", "!! ") for n in range(200, 250)
    }
    question = generate_text("question", 30)
    injected = {
        300: f"{high_quality[0]}\n{generate_text('own', 100)}",
        301: high_quality[1],
        302: replace_random_words(high_quality[140], 1, 0).replace(" ", "\n", 60),
        303: f"{generate_text('intro', 100)} {question}",
    }
    labels = [*[(n, 1) for n in high_quality], *[(n, 0) for n in low_quality]]
    rows = [
        *(high_quality | low_quality | injected).items(),
        *EDGE_CASE_DOCS[:2],
        *EDGE_CASE_DOCS[5:],
    ]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, question)])

    docs = queries.read(spark, data_dir, "documents")
    dropped_ids_by_stage = [{*low_quality, 1001, 1002}, {301, 2**63 - 1}, {302}, {303}]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_docs = docs
        docs = staging.staged(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes, name
        dropped_df = input_docs.select("doc_id").subtract(docs.select("doc_id"))
        assert {row.doc_id for row in dropped_df.collect()} == expected, name
    retained_rows = docs.select("doc_id", "text", "n_chars").collect()
    assert (
        300,
        generate_text("own", 100),
        len(generate_text("own", 100)),
    ) in retained_rows
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).select(
        "doc_id", "token_ids"
    )
    assert_rows_equal(
        encoded_df, [(row.doc_id, tiktoken_ids(row.text)) for row in retained_rows]
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_failed_pipeline_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        spark, tmp_path, [(n, generate_text(n, 5)) for n in range(4)], [], []
    )
    started_stages = []

    def make_filter_stage(condition):
        def stage(spark, docs, sf_dir):
            started_stages.append(condition)
            return docs.where(condition)

        return stage

    def run_pipeline(*conditions):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("keep", make_filter_stage(c)) for c in conditions],
        )
        return corpus_pipeline.run_with_checkpoints(spark, data_dir, f"{data_dir}/out")

    failing_condition = "raise_error('stopped for the test') IS NULL"
    with pytest.raises(Exception, match="stopped for the test"):
        run_pipeline("doc_id > 0", failing_condition)
    assert_rows_equal(
        run_pipeline("doc_id > 0", "doc_id < 3").select("doc_id"), [(1,), (2,)]
    )
    assert started_stages == ["doc_id > 0", failing_condition, "doc_id < 3"]
