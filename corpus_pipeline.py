"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gaugefold.llm.byte_bpe import Tokenizer
from gaugefold.llm.decontamination import drop_contaminated
from gaugefold.llm.line_dedup import drop_duplicate_lines
from gaugefold.llm.near_duplicates import drop_near_duplicates
from gaugefold.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from gaugefold.llm.queries import read, round_trip_documents, load_training_labels
from gaugefold.llm.staging import staged, stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty texts."""
    classifier = fit_quality_classifier(
        docs, load_training_labels(spark, sf_dir, "quality")
    )
    return drop_low_quality(docs, classifier)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents with no lines left."""
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from benchmark items."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document to token ids, then decode them for round-trip validation."""
    return round_trip_documents(docs, Tokenizer.from_rank_file())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage under ``out_dir``, e.g. in ``2-line_dedup``.

    An interrupted run resumes after its last completed stage, even across application restarts.
    Because checkpoints are reused, different inputs need a different ``out_dir``.
    """
    docs = read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stored(
            spark, out_dir, f"{number}-{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
