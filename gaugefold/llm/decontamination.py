"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted by the minimum k-gram hash in each window of words
(Schleimer et al., "Winnowing", 2003). Identical windows select the same k-gram, so a join on
fingerprints finds every shared window. Each fingerprint stores its context words, and matches are
extended over them word by word, so the result is exact even when hashes collide.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bitmap_construct_agg,
    coalesce,
    col,
    collect_set,
    floor,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    zip_with,
)

from gaugefold.llm.documents import (
    total_span_length,
    document_key,
    map_data,
    merge_span_array,
    pack_rows,
    text_bytes,
)
from gaugefold.llm.hashing import (
    hash_byte_strings,
    rolling_hashes,
    winnow,
    build_translation_table,
)
from gaugefold.llm.staging import staged

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD_TRANSLATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# The prefilter uses about this many bits per benchmark fingerprint, capped at 64 MB in total.
_PREFILTER_BITS_PER_KEY = 1024
_MAX_PREFILTER_BITS = 1 << 29
_BITMAP_BITS = 1 << 15

_FINGERPRINT_SCHEMA = (
    "n_words long, prints array<struct<"
    "hash: long, window: int, at: long, gram: binary, before: array<binary>, after: array<binary>>>"
)


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for flagging a document as contaminated.

    A word matches if it is part of ``window`` consecutive words shared with a benchmark item;
    shorter items must match in full. A document is contaminated if at least ``percent`` percent of
    its words match. ``gram`` only affects performance: longer k-grams produce more fingerprints but
    fewer false-positive candidates.
    """

    window: int = 13
    percent: int = 5
    gram: int = 8

    def fingerprints(
        self,
        words: list[bytes],
        window_sizes: Sequence[int],
        prefilter: np.ndarray | None = None,
    ) -> Iterator[tuple]:
        """Yield the winnowed k-grams and their context words for each window size."""
        word_hashes = hash_byte_strings(words)
        for window_size in window_sizes:
            gram_size = min(self.gram, window_size)
            context_size = window_size - gram_size
            hashes = rolling_hashes(word_hashes, gram_size)
            positions, _ = winnow(hashes, context_size + 1)
            if prefilter is not None:
                bit_indices = hashes[positions] & 8 * len(prefilter) - 1
                positions = positions[
                    prefilter[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1
                ]
            for pos in positions.tolist():
                before = words[max(pos - context_size, 0) : pos][::-1]
                after = words[pos + gram_size : pos + window_size]
                yield int(hashes[pos]), window_size, pos, b" ".join(
                    words[pos : pos + gram_size]
                ), before, after


def _fingerprint_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    def fingerprint_item(data: bytes) -> tuple:
        words = data.translate(_WORD_TRANSLATION_TABLE).split()
        window_sizes = [min(rule.window, len(words))] if words else []
        return len(words), list(rule.fingerprints(words, window_sizes))

    items_df = map_data(
        benchmark.select("item_id", text_bytes()), fingerprint_item, _FINGERPRINT_SCHEMA
    )
    return items_df.select("item_id", inline("prints")).drop("at").distinct()


def _screen(item_fingerprints_df: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a size-capped prefilter bitmap with a bit set for each benchmark fingerprint.

    This avoids shuffling fingerprints that cannot join. Saturation only adds false positives.
    """
    num_bits = min(
        max(
            1 << (num_fingerprints * _PREFILTER_BITS_PER_KEY).bit_length(), _BITMAP_BITS
        ),
        _MAX_PREFILTER_BITS,
    )
    bit_index = pmod("hash", lit(num_bits))
    bitmaps_df = item_fingerprints_df.groupBy(floor(bit_index / _BITMAP_BITS)).agg(
        bitmap_construct_agg(bit_index % _BITMAP_BITS)
    )
    prefilter = np.zeros((num_bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for bucket, bitmap in bitmaps_df.collect():
        prefilter[bucket] = np.frombuffer(bitmap, np.uint8)
    return prefilter.ravel()


def _fingerprint_documents(
    docs: DataFrame, item_fingerprints_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    counts = dict(item_fingerprints_df.groupBy("window").count().collect())
    window_sizes = sorted(counts)
    prefilter = docs.sparkSession.sparkContext.broadcast(
        _screen(item_fingerprints_df, sum(counts.values()))
    )

    def fingerprint_document(data: bytes) -> tuple:
        words = data.translate(_WORD_TRANSLATION_TABLE).split()
        return len(words), list(rule.fingerprints(words, window_sizes, prefilter.value))

    return map_data(
        docs.select(document_key(), text_bytes()),
        fingerprint_document,
        _FINGERPRINT_SCHEMA,
    )


def _count_matching_words(side: str) -> Column:
    """Count consecutive words shared by the document and item on one side of their k-gram."""
    matches = zip_with(
        f"text.{side}",
        f"item.{side}",
        lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
    )
    return array_position(array_append(matches, False), False) - 1


def _extend_matches(
    doc_fingerprints_df: DataFrame, item_fingerprints_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    exploded_df = doc_fingerprints_df.select("doc", inline("prints")).alias("text")
    candidates_df = exploded_df.join(
        item_fingerprints_df.alias("item"), ["hash", "window", "gram"]
    )
    start = col("at") - _count_matching_words("before")
    stop = col("at") + least("window", lit(rule.gram)) + _count_matching_words("after")
    spans_df = candidates_df.withColumn(
        "span", struct(start.alias("start"), stop.alias("stop"))
    )
    return spans_df.filter(col("span.stop") - col("span.start") >= col("window"))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    item_fingerprints_df = staged(_fingerprint_items(benchmark, rule))
    doc_fingerprints_df = staged(
        _fingerprint_documents(docs, item_fingerprints_df, rule)
    )
    matches_df = (
        _extend_matches(doc_fingerprints_df, item_fingerprints_df, rule)
        .groupBy("doc")
        .agg(
            collect_set("span").alias("spans"), collect_set("item_id").alias("item_ids")
        )
    )
    n_hit = col("n_hit")
    return (
        doc_fingerprints_df.join(matches_df, "doc", "left")
        .select(
            "doc",
            "doc.doc_id",
            "n_words",
            coalesce(merge_span_array(col("spans")), array()).alias("spans"),
            coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        )
        .withColumn("n_hit", total_span_length(col("spans")))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= rule.percent * col("n_words"))
        )
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find each document's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, the matching word ``spans``, the matched ``item_ids``,
    ``n_hit`` and ``contaminated``. Texts are never truncated. Null and empty texts have no words
    and match nothing. Each row is evaluated on its own text, even if its id is null or duplicated.
    Duplicate items count once, and items with a null id still match but are omitted from
    ``item_ids``. Extra columns are ignored. An empty benchmark flags no documents.
    """
    return _compute_overlaps(docs, benchmark, rule).drop("doc")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that ``find_benchmark_overlaps`` flags as contaminated, preserving all columns."""
    contaminated_df = (
        _compute_overlaps(docs, benchmark, rule)
        .filter("contaminated")
        .select("doc")
        .distinct()
    )
    return pack_rows(docs).join(staged(contaminated_df), "doc", "anti").select("row.*")
