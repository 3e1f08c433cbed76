"""Weak supervision: combine overlapping heuristics into one label without labelled data.

Each labelling function votes good or junk, or abstains. Expectation-maximisation (Dawid and Skene,
1979) estimates each function's per-class accuracy from their agreement. It needs only the count of
each vote pattern, so Spark aggregates a corpus of any size into a small table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rollbook.llm.batches import map_batches
from rollbook.llm.rows import select_texts
from rollbook.llm.signals import TextSignals

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Limits the vote pattern table to 3 ** 12 rows.
_MAX_LABELLERS = 12
# Priors and their weight as a pseudo-count of documents. Each labeller detects only one kind of
# junk, so its prior accuracy on junk is low.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_JUNK = 0.4
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes on a metric using two thresholds and abstains between them.

    If ``junk_from`` is less than ``good_until``, higher values are better.
    """

    name: str
    measure: Callable[[TextSignals], float]
    good_until: float
    junk_from: float
    min_words: int = 1

    def vote(self, text: TextSignals) -> int:
        """Return ``GOOD``, ``JUNK`` or ``ABSTAIN``."""
        if text.n_words < self.min_words:
            return ABSTAIN
        junk_score = (self.measure(text) - self.good_until) / (
            self.junk_from - self.good_until
        )
        return GOOD if junk_score <= 0 else JUNK if junk_score >= 1 else ABSTAIN


LABELLERS = (
    Labeller("symbols", lambda text: text.per_word(text.n_symbols), 0.03, 0.2),
    Labeller(
        "punctuation", lambda text: text.punctuation_share, 0.35, 0.5, min_words=20
    ),
    Labeller("plain_words", lambda text: text.plain_share, 0.8, 0.6),
    Labeller(
        "letterless_words", lambda text: text.letterless_share, 0.15, 0.35, min_words=20
    ),
    Labeller("capitals", lambda text: text.capital_share, 0.15, 0.4),
    Labeller("stop_words", lambda text: text.stop_word_share, 0.08, 0.03, min_words=40),
    Labeller(
        "repeated_passages", lambda text: text.per_word(text.n_repeat_words), 0.2, 0.7
    ),
    Labeller("repeated_pairs", lambda text: text.repeated_pair_share, 0.25, 0.5),
    Labeller(
        "vocabulary",
        lambda text: len(set(text.words)) / text.n_words**0.8,
        1.2,
        0.9,
        20,
    ),
    Labeller("stuttering", lambda text: text.stutter_share, 0.1, 0.3, min_words=10),
)


@dataclass(frozen=True)
class LabelModel:
    """The proportion of good texts and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD)
            @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
            + (votes == JUNK)
            @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_junk)
        )
        return sigmoid(log_odds)


def sigmoid(log_odds):
    """Convert log-odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    docs_df: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> LabelModel:
    """Estimate the labellers' accuracies from their votes on all documents."""
    if not 0 < len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"Between 1 and {_MAX_LABELLERS} labellers are needed.")

    def label_batch(batch):
        signals = map(TextSignals, batch["text"].to_pylist())
        return {
            "votes": [
                [labeller.vote(text) for labeller in labellers] for text in signals
            ]
        }

    votes_df = map_batches(
        select_texts(docs_df).select("text"), label_batch, "votes array<tinyint>"
    )
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in patterns]).reshape(-1, len(labellers))
    return expectation_maximisation(votes, np.array([row["count"] for row in patterns]))


def expectation_maximisation(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the maximum a posteriori model to the patterns in ``votes``, weighted by ``counts``."""

    def smooth_rate(successes, trials, prior):
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    voted = votes != ABSTAIN
    ones = np.ones(votes.shape[1])
    model = LabelModel(_PRIOR_GOOD_SHARE, _PRIOR_ON_GOOD * ones, _PRIOR_ON_JUNK * ones)
    for _ in range(500):
        posterior = model.posterior(votes)
        n_good = counts * posterior
        n_junk = counts * (1 - posterior)
        sensitivity = smooth_rate(
            n_good @ (votes == GOOD), n_good @ voted, _PRIOR_ON_GOOD
        )
        specificity = smooth_rate(
            n_junk @ (votes == JUNK), n_junk @ voted, _PRIOR_ON_JUNK
        )
        good_share = smooth_rate(n_good.sum(), counts.sum(), _PRIOR_GOOD_SHARE)
        # Clamp each labeller to at least chance accuracy to prevent label switching.
        model = LabelModel(
            float(good_share), sensitivity, np.maximum(specificity, 1 - sensitivity)
        )
        if np.allclose(model.posterior(votes), posterior, rtol=0, atol=1e-9):
            break
    return model
