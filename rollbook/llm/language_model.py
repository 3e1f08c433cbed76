"""Text scoring with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(its class | previous word's class) * P(word | its class)

Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Exchange
clustering assigns every word a class: the most frequent words seed the classes, then clustering
extends to the full vocabulary. The end token and out-of-vocabulary (OOV) words each have a
dedicated class. Emission probabilities use add-one smoothing over exact word counts, with one extra
entry for OOV words. Transitions are counted over all bigrams and smoothed toward the class sizes.

The vocabulary grows with the corpus, so it stays distributed, as do its class assignments. Only the
seed words and the class transition matrix, whose sizes are configurable, are sent to every task.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import flat, deserialize_batch
from rollbook.llm.vocabulary import (
    END,
    UNSEEN_WORD,
    Corpus,
    Run,
    Vocabulary,
    count_words,
    encode_runs,
    map_rows,
    get_training_tokens,
)
from rollbook.llm.vocabulary_classes import cluster_vocabulary
from rollbook.llm.word_classes import cluster_words
from rollbook.operators.frames import project, aggregate_by
from rollbook.session import drop_materialized

_MAX_SEED_WORD_BYTES = 64
_TRANSITION_PRIOR_WEIGHT = 50


@dataclass(frozen=True)
class ClassBigramModel:
    """A trained class bigram model. The last two classes are for OOV words and the end token."""

    words: Vocabulary
    n_tokens: int
    n_types: int
    # Indexed by [previous class, token class]: the token's log10 probability - log10(count + 1).
    steps: np.ndarray

    @property
    def vocabulary(self) -> DataFrame:
        """Each ``word`` with its count ``n`` and its ``word_class``."""
        return self.words.map_shards(
            _to_column_dict, "word string, n long, word_class int"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the likelihood of its full, untruncated text.

        ``score`` is the log10 probability, and ``perplexity`` is derived from it and ``n_tokens``.
        ``n_known`` counts the tokens seen in training, and ``unigram_score`` is the add-one unigram
        baseline without classes. A null or empty text consists of the end token only. Every input
        row produces an output row, including duplicate rows and null or duplicate ids. Other
        columns are ignored, and empty input returns no rows.
        """
        return self.score_located(self.words.locate(encode_runs(docs)))

    def score_located(self, corpus: Corpus) -> DataFrame:
        """Like ``score``, for texts whose words have already been looked up in the vocabulary."""
        sums = self.words.map_runs(
            corpus,
            ("n", "word_class"),
            partial(_sum_log_terms, steps=self.steps),
            "doc_id long, n_tokens long, n_known long, word_logs double, step_logs double",
        )
        log_normalizer = math.log10(self.n_tokens + self.n_types + 1)
        scored = project(
            sums,
            "doc_id",
            "n_tokens",
            "n_known",
            unigram_score=f"word_logs - n_tokens * {log_normalizer!r}D",
            score="word_logs + step_logs",
        )
        return project(scored, "*", perplexity="pow(10, -score / n_tokens)")


def train_class_model(docs: DataFrame, **training) -> ClassBigramModel:
    """Train a model on all tokens in ``docs``. Extra arguments are passed to ``train_on_runs``."""
    model, corpus = train_on_runs(encode_runs(docs), **training)
    drop_materialized(*corpus)
    return model


def score_corpus(
    docs: DataFrame, held_out: str, **training
) -> tuple[ClassBigramModel, DataFrame]:
    """Train on rows not matching the SQL predicate ``held_out``, then score all rows.

    Returns the model and the scores. Texts are read and tokenized only once. Extra arguments are
    passed to ``train_on_runs``.
    """
    runs = encode_runs(docs, training=f"({held_out}) IS NOT TRUE")
    model, corpus = train_on_runs(runs, **training)
    return model, model.score_located(corpus)


def train_on_runs(
    runs: DataFrame,
    n_classes: int = 64,
    seed_words: int = 5000,
    exchange_steps: int = 8,
    vocabulary_steps: int = 2,
) -> tuple[ClassBigramModel, Corpus]:
    """Train a model with ``n_classes`` word classes on the training texts in ``runs``.

    The ``seed_words`` most frequent words are clustered first, for ``exchange_steps`` iterations.
    Each remaining word is then assigned to its best class, followed by ``vocabulary_steps``
    iterations over the full vocabulary. Word frequency ties are broken lexicographically and class
    ties by class index, so the model does not depend on partitioning. Every row contributes its
    full text, including duplicates and rows with a null id, and null text is treated as empty. With
    no training rows, all tokens are OOV.
    """
    word_counts = count_words(runs)
    top_words = _get_top_words(word_counts, seed_words)
    partial_counts = map_rows(
        runs, partial(_count_seed_bigrams, top_words), "left int, right int, n long"
    )
    bigrams = aggregate_by(partial_counts, ["left", "right"], n="sum(n)")
    seeds = cluster_words(bigrams, len(top_words), 2, n_classes, exchange_steps)
    corpus = word_counts.locate(runs)
    words, transitions = cluster_vocabulary(
        corpus,
        word_counts,
        pa.concat_arrays([top_words, pa.array([END])]),
        seeds._replace(classes=np.delete(seeds.classes, -2)),
        vocabulary_steps,
    )
    drop_materialized(word_counts.shards)
    type_counts = np.zeros(len(transitions))
    class_sizes = words.map_shards(_count_class_sizes, "word_class int, types long")
    for row in aggregate_by(class_sizes, ["word_class"], types="sum(types)").collect():
        type_counts[row.word_class] = row.types
    log_transitions = _smooth_transitions(transitions, type_counts)
    return (
        ClassBigramModel(
            words, int(transitions.sum()), int(type_counts.sum()), log_transitions
        ),
        corpus,
    )


def _get_top_words(vocabulary: Vocabulary, limit: int) -> pa.Array:
    def get_shard_top_words(words: pa.RecordBatch) -> dict:
        byte_lengths = pc.binary_length(words["word"]).to_numpy()
        eligible = words.filter(
            (byte_lengths > 0) & (byte_lengths <= _MAX_SEED_WORD_BYTES)
        )
        return _to_column_dict(
            eligible.sort_by([("n", "descending"), ("word", "ascending")])[:limit]
        )

    ranked = vocabulary.map_shards(get_shard_top_words, "word string, n long").orderBy(
        F.desc("n"), "word"
    )
    return pa.array([row.word for row in ranked.take(limit)], pa.string())


def _to_column_dict(words: pa.RecordBatch) -> dict:
    return dict(zip(words.schema.names, words.columns))


def _count_class_sizes(words: pa.RecordBatch) -> dict:
    classes, sizes = np.unique(words["word_class"].to_numpy(), return_counts=True)
    return {"word_class": classes, "types": sizes}


def _smooth_transitions(counts: np.ndarray, type_counts: np.ndarray) -> np.ndarray:
    """Return smoothed log10 transition weights.

    OOV words have no observed transitions, so they get their add-one probability after any class.
    """
    emissions = counts.sum(0) + np.r_[type_counts[:-2], 0, 1]
    prior = _TRANSITION_PRIOR_WEIGHT / emissions.sum()
    oov_prob = 1 / (emissions.sum() + 1)
    context_totals = counts.sum(1, keepdims=True) + _TRANSITION_PRIOR_WEIGHT
    weights = (
        (1 - oov_prob) * (counts / np.maximum(emissions, 1) + prior) / context_totals
    )
    weights[:, -2] = oov_prob
    return np.log10(weights)


def _count_seed_bigrams(seeds: pa.Array, run: pa.StructScalar) -> dict:
    """Count bigrams, mapping all non-seed words to a single placeholder symbol."""
    words = deserialize_batch(run["words"])["word"]
    n_symbols = len(seeds) + 2
    ranks = pc.index_in(words, seeds).fill_null(n_symbols - 2)
    symbols = (
        pc.if_else(pc.equal(words, END), n_symbols - 1, ranks)
        .to_numpy()
        .astype(np.int64)
    )
    token_symbols = symbols[get_training_tokens(deserialize_batch(run["texts"]))]
    bigram_keys, counts = np.unique(
        np.roll(token_symbols, 1) * n_symbols + token_symbols, return_counts=True
    )
    return {
        "left": bigram_keys // n_symbols,
        "right": bigram_keys % n_symbols,
        "n": counts,
    }


def _sum_log_terms(run: Run, steps: np.ndarray) -> dict:
    """Sum the log word counts and log class transition weights for each text."""
    tokens = flat(run.texts["tokens"])
    lengths = run.texts["tokens"].value_lengths().to_numpy()
    is_known = run.entries["n"] != UNSEEN_WORD
    starts = np.cumsum(lengths) - lengths
    token_classes = np.where(is_known, run.entries["word_class"], len(steps) - 2)[
        tokens
    ]
    token_classes[starts - 1] = len(steps) - 1
    terms = {
        "n_known": is_known.astype(np.int64)[tokens],
        "word_logs": np.log10(np.where(is_known, run.entries["n"], 0) + 1)[tokens],
        "step_logs": steps[np.roll(token_classes, 1), token_classes],
    }
    sums = {name: np.add.reduceat(values, starts) for name, values in terms.items()}
    return {"doc_id": run.texts["doc_id"], "n_tokens": lengths, **sums}
