"""Training data sampling and probability calibration shared by the classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, xxhash64

from gaugefold.llm.documents import text_bytes
from gaugefold.llm.staging import staged

# Default maximum number of labelled rows used to fit a classifier.
MAX_EXAMPLES = 20_000


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts, returning ``data``, ``label`` and ``text_hash``.

    ``labels`` has ``doc_id`` and ``label`` columns. Ids are sampled by hash, so the result is
    deterministic. Null ids, labels other than 0 and 1, empty texts, and ids or texts with
    conflicting labels are excluded. If an id has multiple texts, the first in byte order is used.
    """

    def drop_label_conflicts(df: DataFrame, key: str) -> DataFrame:
        label_range_df = df.groupBy(key).agg(
            F.min("label").alias("label"), F.max("label").alias("most")
        )
        return label_range_df.filter(col("label") == col("most")).drop("most")

    valid_labels_df = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    matched_labels_df = drop_label_conflicts(valid_labels_df, "doc_id").join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_df = matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = docs.select("doc_id", text_bytes()).join(broadcast(sampled_df), "doc_id")
    deduplicated_df = texts_df.groupBy("doc_id", "label").agg(
        F.min("data").alias("data")
    )
    examples_df = drop_label_conflicts(
        deduplicated_df.filter(length("data") > 0), "data"
    )
    return staged(examples_df.withColumn("text_hash", xxhash64("data")))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps raw scores to the probability of label 1."""

    slopes: tuple[float, ...]
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(scores @ np.array(self.slopes) + self.intercept)

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit using Platt scaling. Smoothed targets keep the fit stable for separable classes."""
        if not len(labels):
            return cls((0.0,) * scores.shape[1], 0.0)
        num_positive = np.sum(labels == 1)
        num_negative = np.sum(labels == 0)
        targets = np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        mean = scores.mean(axis=0)
        scale = scores.std(axis=0) + 1e-9
        design_matrix = np.column_stack([(scores - mean) / scale, np.ones(len(labels))])
        l2_reg = 1e-3

        def compute_loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            penalty = l2_reg / 2 * weights @ weights
            return np.sum(np.logaddexp(0, logits) - targets * logits) + penalty

        weights = np.zeros(design_matrix.shape[1])
        while True:
            probs = _sigmoid(design_matrix @ weights)
            gradient = design_matrix.T @ (probs - targets) + l2_reg * weights
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + l2_reg * np.eye(len(weights))
            step = np.linalg.solve(hessian, gradient)
            prev_loss = compute_loss(weights)
            while compute_loss(weights - step) > prev_loss:
                step /= 2
            weights = weights - step
            if prev_loss - compute_loss(weights) < 1e-9:
                slopes = weights[:-1] / scale
                return cls(tuple(slopes.tolist()), float(weights[-1] - slopes @ mean))
