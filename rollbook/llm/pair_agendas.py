"""BPE merging of adjacent symbols, ordered by the score of the merged piece.

The merge candidates of a segment are its adjacent pairs that form a vocabulary piece. The
highest-scoring pair is merged first (leftmost on ties), and the pairs it creates become new
candidates. Long segments use a priority queue. The many short segments of a batch are concatenated
into arrays and vectorized, so each iteration merges the best pair of every segment.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

# The vectorized path scans the whole segment for every merge, so it only suits short segments.
_MAX_SHORT_SEGMENT = 64


def merge_pairs(text: str, scores: Mapping[str, float]) -> list[str]:
    """Merge adjacent symbols of ``text`` until no pair is in ``scores``, and return the symbols."""
    # Each symbol is stored at the index of its first character, so index + length is the next one.
    symbols = [*text, ""]
    prev_index = list(range(-1, len(text)))
    pairs = (text[left : left + 2] for left in range(len(text) - 1))
    heap = [
        (-scores[pair], left, pair) for left, pair in enumerate(pairs) if pair in scores
    ]
    heapq.heapify(heap)
    while heap:
        _, left, piece = heapq.heappop(heap)
        right = left + len(symbols[left])
        end = left + len(piece)
        if not left < right < end or right + len(symbols[right]) != end:
            continue
        symbols[left], symbols[right], prev_index[end] = piece, "", left
        if left and (pair := symbols[prev_index[left]] + piece) in scores:
            heapq.heappush(heap, (-scores[pair], prev_index[left], pair))
        if symbols[end] and (pair := piece + symbols[end]) in scores:
            heapq.heappush(heap, (-scores[pair], left, pair))
    return list(filter(None, symbols))


class MergeTable:
    """Lookup table from a pair of piece ``ids`` to the merged piece and its rank by ``scores``."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]) -> None:
        # Sentinel id that terminates each segment and marks out-of-vocabulary values. Ranks last.
        self._none = max(ids.values()) + 1
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._letters = np.full(max(char_ids, default=0) + 2, self._none, np.int32)
        self._letters[list(char_ids)] = list(char_ids.values())

        costs = np.full(self._none + 1, np.inf)
        costs[list(ids.values())] = [-scores[piece] for piece in ids]
        self._ranks = np.unique(costs, return_inverse=True)[1]
        merges = [
            (self._pair(ids[piece[:split]], ids[piece[split:]]), piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        sentinel = (self._pair(self._none, self._none), self._none)
        self._pairs, self._pieces = np.array(sorted([*merges, sentinel])).T.copy()

    def merge_short(self, segments: Sequence[str]) -> list[list[int]]:
        """Return each segment's token ids, or ``[]`` if it is too long or has unknown characters."""
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        code_points = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
        symbols = self._letters[np.minimum(code_points, len(self._letters) - 1)].astype(
            np.int64
        )
        indices = np.arange(len(segments))
        is_short = lengths <= _MAX_SHORT_SEGMENT
        is_short[np.repeat(indices, lengths)[symbols == self._none]] = False

        segment_ids = np.repeat(indices, lengths + 1)
        terminated = np.insert(symbols, np.cumsum(lengths), self._none)
        ids, segment_ids = self._merge(
            terminated[is_short[segment_ids]], segment_ids[is_short[segment_ids]]
        )
        ids, offsets = (
            ids.tolist(),
            segment_ids.searchsorted(np.arange(len(segments) + 1)).tolist(),
        )
        return [ids[start:stop] for start, stop in pairwise(offsets)]

    def _merge(
        self, symbols: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the resulting token ids in order, with their segment ids."""
        finished = [(symbols[:0], segment_ids[:0])]
        candidates = self._formed(symbols, np.roll(symbols, -1))
        while count := len(symbols):
            starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
            priorities = self._ranks[candidates] * count + np.arange(count)
            best = np.minimum.reduceat(priorities, starts) % count
            can_merge = candidates[best] != self._none
            active = np.repeat(can_merge, np.diff(starts, append=count))
            is_final = ~active & (symbols != self._none)
            finished.append((symbols[is_final], segment_ids[is_final]))

            best = best[can_merge]
            symbols[best], active[best + 1] = candidates[best], False
            positions = np.cumsum(active)[best] - 1
            symbols = symbols[active]
            segment_ids = segment_ids[active]
            candidates = candidates[active]
            for left in (positions - 1, positions):
                candidates[left] = self._formed(symbols[left], symbols[left + 1])
        ids, segment_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(segment_ids, kind="stable")
        return ids[order], segment_ids[order]

    def _pair(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * (self._none + 1) + right

    def _formed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = self._pair(left, right)
        positions = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[positions] == pair_keys, self._pieces[positions], self._none
        )
