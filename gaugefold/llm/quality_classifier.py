"""Score text quality by how well it compresses with dictionaries trained on good and bad text.

A zstandard dictionary best compresses text that resembles its training data. The bytes that the
good dictionary saves over the bad one, per byte of text, are calibrated into a probability. That
difference shrinks for very short or very repetitive texts, so the calibration also uses inverse
length and compression ratio as features.

A dictionary overfits its training examples. To avoid leakage, one pair is trained on each of two
folds, and each example's calibration features come from the pair trained on the other fold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, length, lit, pmod, substring

from gaugefold.llm.documents import text_bytes, iter_column_values
from gaugefold.llm.learning import MAX_EXAMPLES, Calibration, sample_labelled_examples

MIN_QUALITY_SCORE = 0.3

_COMPRESSION_LEVEL = 3
_MAX_DICTIONARY_BYTES = 110_000
# Dictionaries are trained on excerpts of the examples, split into small samples for the trainer.
_MAX_EXCERPTS, _EXCERPT_BYTES = 4000, 2048
_MIN_SAMPLES, _SAMPLE_BYTES = 8, 512
# Compress in chunks, or back-references within a long text would outweigh the dictionary.
_PASSAGE_BYTES = 1024
# Smoothing term added to every length, so a byte or two cannot swing a very short text's score.
_PRIOR_BYTES = 64


def _split_chunks(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _train_dictionary(excerpts: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little to train on."""
    if sum(map(len, excerpts)) < _MIN_SAMPLES * _SAMPLE_BYTES:
        return b"".join(excerpts)
    samples = [
        sample
        for excerpt in excerpts
        for sample in _split_chunks(excerpt, _SAMPLE_BYTES)
    ]
    dictionary = zstandard.train_dictionary(
        size, samples, k=200, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


@dataclass(frozen=True)
class DictionaryPair:
    """Two compression dictionaries, one trained on good text and one on bad."""

    good: bytes
    bad: bytes

    @classmethod
    def build(cls, good: list[bytes], bad: list[bytes]) -> "DictionaryPair":
        """Train both dictionaries with the same size limit to avoid majority class bias."""
        minority_bytes = min(sum(map(len, good)), sum(map(len, bad)))
        size = min(max(minority_bytes, _PASSAGE_BYTES), _MAX_DICTIONARY_BYTES)
        return cls(_train_dictionary(good, size), _train_dictionary(bad, size))

    def meter(self) -> Callable[[bytes], np.ndarray]:
        """Return a feature extractor for size difference, compression ratio and inverse length."""
        compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content) if content else None,
                write_content_size=False,
                write_dict_id=False,
            )
            for content in (self.good, self.bad)
        ]

        def extract_features(data: bytes) -> np.ndarray:
            chunks = _split_chunks(data, _PASSAGE_BYTES)
            good_size, bad_size = (
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            )
            sizes = np.array(
                [bad_size - good_size, good_size + _PRIOR_BYTES, _PRIOR_BYTES]
            )
            return sizes / (len(data) + _PRIOR_BYTES)

        return extract_features


@dataclass(frozen=True)
class QualityClassifier:
    """Two dictionary pairs and their calibration, under half a megabyte in total."""

    pairs: tuple[DictionaryPair, ...]
    calibration: Calibration

    def score(self) -> Column:
        """Return the probability that the ``text`` column is good, or 0 if it is null or empty."""

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractors = [pair.meter() for pair in self.pairs]

            def score_text(data: bytes) -> float:
                return self.calibration(
                    sum(extractor(data) for extractor in extractors) / len(extractors)
                )

            for texts in batches:
                yield pa.array(
                    [
                        score_text(data) if data else 0.0
                        for data in iter_column_values(texts)
                    ],
                    "f8",
                )

        return quality(text_bytes())


def _build_dictionary_pairs(examples: DataFrame) -> tuple[DictionaryPair, ...]:
    n_offsets = greatest(length("data") - _EXCERPT_BYTES + 1, lit(1))
    start = pmod(F.hash("text_hash"), n_offsets) + 1
    excerpt = substring("data", start, _EXCERPT_BYTES).alias("excerpt")

    def collect_excerpts(fold: int, label: int) -> list[bytes]:
        subset = examples.filter((col("half") == fold) & (col("label") == label))
        sampled = (
            subset.select("text_hash", excerpt)
            .orderBy("text_hash")
            .limit(_MAX_EXCERPTS)
        )
        return [bytes(row.excerpt) for row in sampled.collect()]

    return tuple(
        DictionaryPair.build(collect_excerpts(fold, 1), collect_excerpts(fold, 0))
        for fold in (0, 1)
    )


def _calibrate(examples: DataFrame, pairs: tuple[DictionaryPair, ...]) -> Calibration:
    def featurise_holdout(fold: int, pair: DictionaryPair) -> DataFrame:
        @arrow_udf("array<double>")
        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = pair.meter()
            for texts in batches:
                yield pa.array(
                    list(map(extractor, iter_column_values(texts))),
                    pa.list_(pa.float64()),
                )

        holdout = examples.filter(col("half") != fold)
        return holdout.select(
            "text_hash", "label", extract_features("data").alias("measures")
        )

    rows = sorted(
        featurise_holdout(0, pairs[0]).union(featurise_holdout(1, pairs[1])).collect()
    )
    features = np.array([row.measures for row in rows]).reshape(-1, 3)
    return Calibration.fit(features, np.array([row.label for row in rows]))


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Fit on at most ``max_examples`` of the documents that ``labels`` marks good (1) or bad (0).

    See ``sample_labelled_examples`` for null, duplicate and conflicting labels. At most 8 MB of
    text is collected for each dictionary. With no examples, every text scores 0.5.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    examples = examples.withColumn("half", pmod("text_hash", lit(2)))
    pairs = _build_dictionary_pairs(examples)
    return QualityClassifier(pairs, _calibrate(examples, pairs))


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add or replace the ``score`` column, without a shuffle.

    The score depends only on the full text, so duplicates score the same and ids may be null or
    repeated. Null and empty texts score 0. Empty input produces empty output.
    """
    return docs.withColumn("score", classifier.score())


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, with all columns unchanged."""
    return docs.filter(classifier.score() >= min_score)
