"""Exact inner-product search using a vertical scan with branch and bound (de Vries et al., 2002).

A block of vectors is stored as one column per dimension. Columns are scanned a few at a time, in
descending order of the query's component magnitudes. The min and max of the remaining columns bound
their contribution, so each partial score gives bounds on the final score. A row is pruned from the
candidate bitmap once its bounds fall outside a score range or it can no longer reach the top k.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Scores and their bounds stay within this limit if len(v) * max(v ** 2) does for every vector v.
SCORE_LIMIT = 2**60
FULL_SCORE_RANGE = (-4 * SCORE_LIMIT, 4 * SCORE_LIMIT)

_STEPS = 8


class Hits(NamedTuple):
    """The top ``rows`` and their ``scores`` for each score range, and the number of cells read."""

    rows: list[np.ndarray]
    scores: list[np.ndarray]
    cells_read: int


class ColumnBlock:
    """A block of integer vectors in columnar layout. Shorter vectors are zero-padded at the end."""

    def __init__(self, components: np.ndarray, lengths: np.ndarray) -> None:
        self.columns = np.zeros((lengths.max(initial=0), len(lengths)), np.int64)
        self.columns.T[np.arange(len(self.columns)) < lengths[:, None]] = components
        self._extremes = np.stack([self.columns.min(1), self.columns.max(1)])

    def search(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        score_ranges: Sequence[tuple],
        k: int,
    ) -> Hits:
        """Return the ``k`` highest-scoring ``eligible`` rows within each score range.

        Each range is an inclusive ``(min, max)`` pair. Ties go to the lower row index.
        """
        weights = query[: len(self.columns)]
        order = np.argsort(-np.abs(weights), kind="stable")[: np.count_nonzero(weights)]
        contributions = np.sort(self._extremes[:, order] * weights[order], axis=0)
        remaining_bounds = contributions.sum(1)
        min_scores, max_scores = np.array(score_ranges, np.int64).T[:, :, None]

        rows, cells_read = np.flatnonzero(eligible), 0
        scores, bitmap = np.zeros(len(rows), np.int64), np.ones(
            (len(score_ranges), len(rows)), bool
        )
        for step_indices in np.array_split(np.arange(len(order)), _STEPS):
            for dimension in order[step_indices]:
                scores += weights[dimension] * self.columns[dimension].take(rows)
            cells_read += len(step_indices) * len(rows)
            remaining_bounds -= contributions[:, step_indices].sum(1)
            lower, upper = scores + remaining_bounds[:, None]
            bitmap &= (upper >= min_scores) & (lower <= max_scores)
            in_range = bitmap & (lower >= min_scores) & (upper <= max_scores)
            for range_index in np.flatnonzero(np.count_nonzero(in_range, axis=1) >= k):
                bitmap[range_index] &= (
                    upper >= np.partition(lower[in_range[range_index]], -k)[-k]
                )
            is_candidate = bitmap.any(0)
            if not is_candidate.all():
                rows, scores, bitmap = (
                    rows[is_candidate],
                    scores[is_candidate],
                    bitmap[:, is_candidate],
                )

        ranking = np.argsort(-scores, kind="stable")
        top_k = [ranking[mask[ranking]][:k] for mask in bitmap]
        return Hits(
            [rows[indices] for indices in top_k],
            [scores[indices] for indices in top_k],
            cells_read,
        )
