"""Exchange clustering: find word classes that maximise a class bigram model's likelihood.

The exchange algorithm (Kneser and Ney, 1993) moves each word to the class that maximises the corpus
likelihood. Here executors evaluate moves for many words in parallel against the same class counts.
These moves can conflict, so each step moves only a subset of the words (Uszkoreit and Brants,
2008), and a step that lowers the likelihood is rolled back.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.batches import map_batches
from rollbook.llm.rows import save
from rollbook.operators.frames import project, aggregate_by
from rollbook.session import drop_materialized

_FOLLOWING, _PRECEDING, _ITSELF = range(3)


class Clustering(NamedTuple):
    """Word-to-class assignments and the matrix of class transition counts."""

    classes: np.ndarray
    transitions: np.ndarray

    def log_likelihood(self) -> float:
        """Return the class-dependent part of the corpus log-likelihood."""
        return log_likelihood(self.transitions)


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the part of the corpus log-likelihood that depends on the class ``transitions``."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(1)).sum()


def cluster_words(
    bigrams_df: DataFrame, n_words: int, n_fixed: int, n_classes: int, steps: int
) -> Clustering:
    """Assign the words in ``bigrams_df`` (``left``, ``right``, ``n``) to classes.

    Words 0 to ``n_words`` - 1 share ``n_classes`` classes. Each of the next ``n_fixed`` words gets
    an additional singleton class. Every word must have equal left and right counts, which holds
    when each text is padded with a boundary token.
    """
    edges_df = project(
        bigrams_df,
        f"""stack(2, left, IF(left = right, {_ITSELF}, {_FOLLOWING}), right,
                     right, IF(left = right, NULL, {_PRECEDING}), left) AS (word, side, other)""",
        "n",
    ).filter("side IS NOT NULL")
    # Each adjacency list has at most two entries per vocabulary word, regardless of corpus size.
    entries_sql = "collect_list(struct(side, other, n))"
    neighbours_df = save(
        aggregate_by(edges_df.repartition("word"), ["word"], entries=entries_sql)
    )

    total_classes = n_classes + n_fixed
    initial_classes = np.r_[
        np.arange(n_words) % n_classes, np.arange(n_classes, total_classes)
    ]
    best = _count_transitions(neighbours_df, initial_classes, total_classes)
    word_offsets = np.random.default_rng(0).permutation(n_words)
    n_groups = 2
    for step in range(steps if n_words else 0):
        active_mask = np.r_[
            (word_offsets + step) % n_groups == 0, np.zeros(n_fixed, bool)
        ]
        classes = _run_exchange_step(neighbours_df, best, active_mask, n_classes)
        if (classes != best.classes).any():
            candidate = _count_transitions(neighbours_df, classes, total_classes)
            if candidate.log_likelihood() > best.log_likelihood():
                best = candidate
            else:
                n_groups *= 2
    drop_materialized(neighbours_df)
    return best


def sum_counts_to_matrix(counts_df: DataFrame, size: int) -> np.ndarray:
    """Sum ``n`` by ``cell``, a row-major index, and return the totals as a square matrix."""
    cells = aggregate_by(counts_df, ["cell"], n="sum(n)").toArrow()
    matrix = np.zeros((size, size))
    matrix.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return matrix


def compute_move_gains(
    transitions: np.ndarray, src_class: int, context: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood change from moving one word from ``src_class`` to each class.

    ``context`` holds per-class counts of the word's successors, predecessors and self-transitions.
    """
    following = context[_FOLLOWING]
    preceding = context[_PRECEDING]
    n_self = context[_ITSELF].sum()
    word_count = following.sum() + n_self
    remaining = transitions.copy()
    class_counts = transitions.sum(1)
    remaining[src_class] -= following
    remaining[:, src_class] -= preceding
    remaining[src_class, src_class] -= n_self
    class_counts[src_class] -= word_count

    next_ids = np.flatnonzero(following)
    prev_ids = np.flatnonzero(preceding)
    diagonal = remaining.diagonal()
    gains = (
        _x_log_x_delta(remaining[:, next_ids], following[next_ids]).sum(1)
        + _x_log_x_delta(remaining[prev_ids].T, preceding[prev_ids]).sum(1)
        # Correct the diagonal, where all three counts must be added together, not separately.
        + _x_log_x_delta(diagonal + following, preceding + n_self)
        - _x_log_x_delta(diagonal, preceding)
        - 2 * _x_log_x_delta(class_counts, word_count)
    )
    return gains - gains[src_class]


def compute_batch_move_gains(
    transitions: np.ndarray, src_classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return one row of gains per word, as a vectorised ``compute_move_gains``.

    Each row of ``contexts`` holds successor counts by class, then predecessor counts by class, then
    the self-transition count.
    """
    total_classes = len(transitions)
    words = np.arange(len(src_classes))
    following = contexts[:, :total_classes]
    preceding = contexts[:, total_classes:-1]
    n_self = contexts[:, -1]
    to_src = following[words, src_classes]
    from_src = preceding[words, src_classes]
    # For each context column, the transition count it increments for each target class.
    stacked = np.r_[transitions.T, transitions]
    class_counts = transitions.sum(1)
    diagonal = transitions.diagonal()

    # Most words are rare and share the same small counts, so compute each distinct term once.
    word_counts = following.sum(1) + n_self
    distinct, inverse = np.unique(word_counts, return_inverse=True)
    gains = (-2 * _x_log_x_delta(class_counts, distinct[:, None]))[inverse]
    rows, cols = np.nonzero(contexts[:, :-1])
    is_other_class = cols % total_classes != src_classes[rows]
    rows = rows[is_other_class]
    cols = cols[is_other_class]
    deltas = contexts[rows, cols]
    distinct, inverse = np.unique(
        deltas.astype(np.int64) * len(stacked) + cols, return_inverse=True
    )
    terms = _x_log_x_delta(
        stacked[distinct % len(stacked)], (distinct // len(stacked))[:, None]
    )
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    gains[rows[row_starts]] += np.add.reduceat(terms[inverse], row_starts)

    # Transition counts to and from the source class decrease when the word is removed from it.
    for src_counts, stacked_idx, opposite in (
        (to_src, src_classes, preceding),
        (from_src, total_classes + src_classes, following),
    ):
        affected = np.flatnonzero(src_counts)
        gains[affected] += _x_log_x_delta(
            stacked[stacked_idx[affected]] - opposite[affected],
            src_counts[affected, None],
        )
    affected, targets = np.nonzero(following * preceding + n_self[:, None])
    to_target = following[affected, targets]
    from_target = preceding[affected, targets]
    gains[affected, targets] += _x_log_x_delta(
        diagonal[targets] + to_target, from_target + n_self[affected]
    )
    gains[affected, targets] -= _x_log_x_delta(diagonal[targets], from_target)

    baseline = (
        2 * _x_log_x_delta(class_counts[src_classes], -word_counts)
        - _x_log_x_delta(diagonal[src_classes], -(to_src + from_src + n_self))
        - np.bincount(
            rows,
            _x_log_x_delta(stacked[cols, src_classes[rows]], -deltas),
            len(src_classes),
        )
    )
    gains[words, src_classes] = baseline
    return gains - baseline[:, None]


def _run_exchange_step(
    neighbours_df: DataFrame,
    current: Clustering,
    active_mask: np.ndarray,
    n_classes: int,
) -> np.ndarray:
    """Return the assignments after moving each word in ``active_mask`` to its best class."""

    def find_best_moves(batch: pa.RecordBatch) -> list[dict]:
        batch = batch.filter(active_mask[batch["word"].to_numpy()])
        contexts = _count_contexts(batch, current.classes, len(current.transitions))
        moves = []
        for word, context in zip(batch["word"].to_pylist(), contexts):
            gains = compute_move_gains(
                current.transitions, current.classes[word], context
            )[:n_classes]
            if gains.max() > 1e-6:
                moves.append({"word": word, "target": gains.argmax()})
        return moves

    moves = map_batches(
        neighbours_df, find_best_moves, "word int, target int"
    ).toArrow()
    classes = current.classes.copy()
    classes[moves["word"].to_numpy()] = moves["target"].to_numpy()
    return classes


def _count_transitions(
    neighbours_df: DataFrame, classes: np.ndarray, total_classes: int
) -> Clustering:
    def count_batch(batch: pa.RecordBatch) -> dict:
        contexts = _count_contexts(batch, classes, total_classes)
        counts = np.zeros((total_classes, total_classes))
        src_classes = classes[batch["word"].to_numpy()]
        np.add.at(counts, src_classes, contexts[:, _FOLLOWING] + contexts[:, _ITSELF])
        return {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    counts_df = map_batches(neighbours_df, count_batch, "cell long, n double")
    return Clustering(classes, sum_counts_to_matrix(counts_df, total_classes))


def _count_contexts(
    batch: pa.RecordBatch, classes: np.ndarray, total_classes: int
) -> np.ndarray:
    """Count each word's neighbours by side and class."""
    rows = pc.list_parent_indices(batch["entries"]).to_numpy()
    side, neighbour, n = (
        field.to_numpy() for field in batch["entries"].flatten().flatten()
    )
    cells = (rows * 3 + side) * total_classes + classes[neighbour]
    return np.bincount(cells, n, len(batch) * 3 * total_classes).reshape(
        -1, 3, total_classes
    )


def _x_log_x_delta(counts: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + deltas) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
