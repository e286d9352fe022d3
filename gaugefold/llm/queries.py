"""Queries that run each operator with its standard parameters on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
When an operator returns ids or bytes, its query reports their digests so runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, sort_array

from gaugefold.llm.byte_bpe import Tokenizer, encode_documents
from gaugefold.llm.decontamination import find_benchmark_overlaps
from gaugefold.llm.learning import is_held_out
from gaugefold.llm.line_dedup import deduplicate_lines
from gaugefold.llm.near_duplicates import find_near_duplicate_groups
from gaugefold.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    fit_quality_classifier,
    score_quality,
)
from gaugefold.llm.quality_rules import apply_quality_rules
from gaugefold.llm.substring_dedup import remove_repeated_strings
from gaugefold.llm.token_shards import write_token_shards
from gaugefold.llm.toxicity import fit_toxicity_model, score_toxicity
from gaugefold.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    label_by_lists,
    mine_url_rules,
)
from gaugefold.sources.scratch import new_folder

TOXICITY_THRESHOLD = 0.5

SITE_RULES = (
    SiteRule(ALLOW, "org/"),
    SiteRule(BLOCK, "example.org/es/"),
    SiteRule(BLOCK, "example.org/en/1"),
    SiteRule(ALLOW, "com/fr/"),
    SiteRule(BLOCK, "com/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` from ``labels`` as ``label``, excluding held-out documents."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def round_trip_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded bytes."""
    return encode_documents(docs, tokenizer, decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
        "token_ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items match."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_benchmark_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity model and predict the probability that each document is toxic."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests."""
    docs = read(spark, data_dir, "documents")
    return round_trip_documents(docs, Tokenizer.from_rank_file()).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from the crawl."""
    pages = read(spark, data_dir, "pages")
    return classify_urls(
        pages, SITE_RULES, mine_url_rules(label_by_lists(pages, SITE_RULES))
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and the IQR fences for its language and source."""
    return apply_quality_rules(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken", ",").alias("broken"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier and predict the probability that each document is high quality."""
    docs = read(spark, data_dir, "documents")
    classifier = fit_quality_classifier(
        docs, load_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(score_quality(docs, classifier), MIN_QUALITY_SCORE)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line anywhere in the corpus."""
    deduplicated = deduplicate_lines(read(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "text")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards to a session-scoped shared folder and return the index."""
    docs = read(spark, data_dir, "documents")
    folder = new_folder(spark, "shards", temporary=True)
    return write_token_shards(docs, Tokenizer.from_rank_file(), folder)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate substrings, returning counts and a digest of the remaining bytes."""
    return remove_repeated_strings(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )
