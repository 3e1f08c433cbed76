"""Re-Pair compression (Larsson and Moffat, 1999) of multiple sequences with a shared grammar."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BOUNDARY = -1


class Grammar(NamedTuple):
    """Compressed ``sequences`` and their ``rules``. Nonterminals are numbered after the terminals.

    Each rule expands to two previously defined symbols, so the rules can be evaluated in order.
    """

    rules: list[tuple[int, int]]
    sequences: list[list[int]]


def compress(sequences: Sequence[Sequence[int]], n_terminals: int) -> Grammar:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Ties go to the smallest pair. Pairs never cross sequence boundaries.
    """
    text = np.array(
        [symbol for seq in sequences for symbol in (*seq, _BOUNDARY)], np.int64
    )
    rules: list[tuple[int, int]] = []
    while len(positions := _find_pair_positions(text)):
        n_symbols = n_terminals + len(rules)
        pair_keys = text[positions] * n_symbols + text[positions + 1]
        distinct_keys, counts = np.unique(pair_keys, return_counts=True)
        if counts.max() < 2:
            break
        most_frequent = int(distinct_keys[counts.argmax()])
        rules.append(divmod(most_frequent, n_symbols))
        match_positions = positions[pair_keys == most_frequent]
        text[match_positions] = n_symbols
        text = np.delete(text, match_positions + 1)
    ends = np.flatnonzero(text == _BOUNDARY)
    return Grammar(
        rules, [part[:-1].tolist() for part in np.split(text, ends + 1)[:-1]]
    )


def _find_pair_positions(text: np.ndarray) -> np.ndarray:
    """Return the start index of each pair, skipping overlapping pairs in runs of one symbol."""
    positions = np.arange(len(text) - 1)
    equals_next = text[:-1] == text[1:]
    run_offsets = positions - np.maximum.accumulate(
        np.where(equals_next, -1, positions)
    )
    within_sequence = (text[:-1] != _BOUNDARY) & (text[1:] != _BOUNDARY)
    return positions[within_sequence & (~equals_next | (run_offsets % 2 == 1))]
