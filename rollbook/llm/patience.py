"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence


def find_common_blocks(new: Sequence[Hashable], old: Sequence[Hashable]) -> list[range]:
    """Return the index ranges in ``new`` of aligned blocks that are contiguous in both sequences."""
    blocks, expected = [], None
    for new_pos, old_pos in sorted(_align_positions(new, old)):
        start = blocks.pop().start if (new_pos, old_pos) == expected else new_pos
        blocks.append(range(start, new_pos + 1))
        expected = new_pos + 1, old_pos + 1
    return blocks


def _align_positions(new: Sequence, old: Sequence) -> list[tuple[int, int]]:
    aligned = []
    gaps = [(range(len(new)), range(len(old)))]
    while gaps:
        new_span, old_span = gaps.pop()
        for edge, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while new_span and old_span and new[new_span[edge]] == old[old_span[edge]]:
                aligned.append((new_span[edge], old_span[edge]))
                new_span, old_span = new_span[rest], old_span[rest]
        anchors = _longest_increasing_subsequence(
            _find_anchors([new[i] for i in new_span], [old[i] for i in old_span])
        )
        new_start = old_start = 0
        for new_pos, old_pos in anchors:
            aligned.append((new_span[new_pos], old_span[old_pos]))
            gaps.append((new_span[new_start:new_pos], old_span[old_start:old_pos]))
            new_start, old_start = new_pos + 1, old_pos + 1
        if anchors:
            gaps.append((new_span[new_start:], old_span[old_start:]))
    return aligned


def _find_anchors(new: list, old: list) -> list[tuple[int, int]]:
    """Return the index pairs of items that are unique on both sides.

    If there are none, fall back to the first occurrences of the least frequent shared items.
    """
    common = set(new) & set(old)
    counts = Counter(item for item in new + old if item in common)
    min_count = min(counts.values(), default=0)
    new_index, old_index = (
        {item: i for i, item in reversed(list(enumerate(s)))} for s in (new, old)
    )
    return sorted(
        (new_index[item], old_index[item])
        for item, count in counts.items()
        if count == min_count
    )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
