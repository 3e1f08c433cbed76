"""Linear quality classifier trained on hashed features with weak supervision.

The label model from ``weak_labels`` is fitted on the whole corpus. Its posteriors on a bounded
sample are the soft labels for a logistic regression on hashed words and word shapes. The resulting
scorer also covers texts on which the labellers abstain or disagree, and is cheaper to run.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import add_columns, map_batches
from rollbook.llm.rows import TEXT_SQL, sample_texts
from rollbook.llm.signals import TextSignals
from rollbook.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    fit_label_model,
    sigmoid,
)

# Words and shapes use separate hash buckets, followed by the repeated-pair ratio and the bias term.
_WORD_SLOTS, _SHAPE_SLOTS = 4096, 1024
_NUM_FEATURES = _WORD_SLOTS + _SHAPE_SLOTS + 2
_REPEATED_BYTE_PATTERN = re.compile(rb"(.)(?=\1)")
_UPDATES = 40_000
_MAX_EPOCHS = 500
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class QualityScorer:
    """Trained weights for the hashed features, and the label model used to train them."""

    weights: np.ndarray
    label_model: LabelModel

    def score(self, docs: DataFrame, column: str = "quality") -> DataFrame:
        """Add or overwrite ``column`` with the probability that the text is good (0 if no words)."""
        return add_columns(
            docs,
            TEXT_SQL,
            lambda texts: {column: list(map(self._probability, texts.to_pylist()))},
            f"{column} double",
        )

    def _probability(self, text: str) -> float:
        signals = TextSignals(text)
        return (
            sigmoid(self.weights @ _extract_features(signals))
            if signals.n_words
            else 0.0
        )


def classify_quality(docs: DataFrame, threshold: float = 0.5, **training) -> DataFrame:
    """Train a scorer on ``docs``, then add a ``quality`` score and a ``kept`` flag.

    Extra keyword arguments are passed to ``train_scorer``. Rows are scored whole and independently,
    so null or duplicate ids pass through and duplicate rows get the same score. The threshold is
    inclusive. Null, empty or blank text scores 0. Existing ``quality`` and ``kept`` columns are
    overwritten; other columns are preserved. Empty input gives empty output.
    """
    scored_df = train_scorer(docs, **training).score(docs)
    return scored_df.withColumn("kept", F.col("quality") >= threshold)


def train_scorer(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_rows: int = 5000,
) -> QualityScorer:
    """Fit the label model on all documents and the scorer on at most ``max_training_rows``."""
    label_model = fit_label_model(docs, labellers)

    def build_examples(batch: pa.RecordBatch) -> list[dict]:
        examples = []
        for row in batch.to_pylist():
            signals = TextSignals(row["text"])
            if signals.n_words:
                features = _extract_features(signals)
                indices = np.flatnonzero(features)
                label = label_model.posterior(
                    np.array([labeller.vote(signals) for labeller in labellers])
                )
                examples.append(
                    {
                        "lot": row["lot"],
                        "good": label,
                        "slots": indices,
                        "shares": features[indices],
                    }
                )
        return examples

    schema = "lot double, good double, slots array<smallint>, shares array<float>"
    examples_df = map_batches(
        sample_texts(docs, max_training_rows), build_examples, schema
    )
    weights = _fit_sgd(examples_df.orderBy("lot").limit(max_training_rows).toArrow())
    return QualityScorer(weights, label_model)


def _extract_features(text: TextSignals) -> np.ndarray:
    """Return relative word and shape frequencies by bucket, the repeated-pair ratio and a bias."""
    word_buckets = (
        np.fromiter(map(zlib.crc32, text.word_counts), np.int64) % _WORD_SLOTS
    )
    counts = np.fromiter(text.word_counts.values(), float)
    features = np.bincount(word_buckets, counts / text.n_words, _NUM_FEATURES)
    for shape, count in text.shape_counts.items():
        bucket = (
            _WORD_SLOTS
            + zlib.crc32(_REPEATED_BYTE_PATTERN.sub(b"", shape)) % _SHAPE_SLOTS
        )
        features[bucket] += count / text.n_words
    features[-2:] = text.repeated_pair_share, 1
    return features


def _fit_sgd(examples: pa.Table) -> np.ndarray:
    """Fit weights by stochastic gradient descent on the cross-entropy with the soft labels."""
    rows = [
        (indices.values.to_numpy(), features.values.to_numpy(), label.as_py())
        for indices, features, label in zip(
            examples["slots"], examples["shares"], examples["good"]
        )
    ]
    weights = np.zeros(_NUM_FEATURES)
    n_steps = min(max(_UPDATES, len(rows)), _MAX_EPOCHS * len(rows))
    for step in range(n_steps):
        indices, features, label = rows[step % len(rows)]
        error = label - sigmoid(weights[indices] @ features)
        weights[indices] += _LEARNING_RATE * (1 - step / n_steps) * error * features
    return weights
