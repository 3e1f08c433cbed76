"""Find the minimum-cost edits that make turns alternate, using min-plus transfer matrices.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
A four-state automaton recognises this. Each segment of turns has a *transfer matrix* holding the
minimum-cost edit script for every pair of start and end states. The matrix of two consecutive
segments is the min-plus product of their matrices, so each grammar rule is evaluated only once.

Cost ties are broken by lexicographic order. Two tied scripts for the same turns are never prefixes
of one another, so the optimal script is the concatenation of the optimal scripts of its segments.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from rollbook.llm.pair_grammar import compress

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Each turn is encoded as the initial of its role (system, user, assistant, other), in uppercase if
# its text is truncated, or as x if it must be deleted.
SYMBOLS = "suaoSUAOx"
# Scripts use one letter per edit. Audits report both inserts as I and both role changes as R.
DELETE, INSERT_USER, INSERT_ASSISTANT, KEEP, MAKE_USER, MAKE_ASSISTANT = "DIJKRS"

_LEAF_LETTERS = 64


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the penalty for keeping a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Rope:
    """A lazy concatenation of two edit scripts, held by reference and flattened on demand."""

    __slots__ = ("left", "right")

    def __init__(self, left: "Rope | str", right: "Rope | str") -> None:
        self.left, self.right = left, right

    def __str__(self) -> str:
        return "".join(_iter_leaves(self))


class Repair(NamedTuple):
    """An edit script and its cost."""

    cost: int
    script: Rope | str


# The best repair for a segment, indexed by start state and then by end state.
Matrix = list[dict[int, Repair]]


class Route(NamedTuple):
    """A transfer matrix cell. ``rank`` is its script's lexicographic rank within the matrix."""

    before: int
    after: int
    cost: int
    rank: int


def build_transfer_matrices(sequences: Sequence[str], costs: EditCosts) -> list[Matrix]:
    """Build a transfer matrix for each sequence of ``SYMBOLS``, using one shared grammar."""
    grammar = compress([[*map(SYMBOLS.index, seq)] for seq in sequences], len(SYMBOLS))
    matrices = [_build_terminal_matrix(symbol, costs) for symbol in SYMBOLS]
    for left, right in grammar.rules:
        matrices.append(_multiply_matrices(matrices[left], matrices[right]))
    return [
        reduce(_multiply_matrices, (matrices[symbol] for symbol in seq))
        for seq in grammar.sequences
    ]


def routes_and_scripts(matrix: Matrix) -> tuple[list[Route], list[str]]:
    """Flatten a matrix into routes and their edit scripts, both ordered by rank."""
    cells = sorted(
        (str(repair.script), start_state, end_state, repair.cost)
        for start_state, row in enumerate(matrix)
        for end_state, repair in row.items()
    )
    return [Route(*cell[1:], rank) for rank, cell in enumerate(cells)], [
        cell[0] for cell in cells
    ]


def find_best_routes(
    segments: Sequence[Sequence[Route]], costs: EditCosts
) -> tuple[list[Route], Repair]:
    """Return the optimal route for each segment and the inserts that complete the conversation."""
    final_inserts = {
        AFTER_SYSTEM: INSERT_USER + INSERT_ASSISTANT,
        AFTER_USER: INSERT_ASSISTANT,
    }
    suffixes = [final_inserts.get(state, "") for state in STATES]
    cost_to_go, choices = [len(suffix) * costs.insert for suffix in suffixes], []
    for routes in reversed(segments):
        ranked = sorted(
            routes, key=lambda route: (route.cost + cost_to_go[route.after], route.rank)
        )
        best = {route.before: route for route in reversed(ranked)}
        cost_to_go = [
            best[state].cost + cost_to_go[best[state].after] for state in STATES
        ]
        choices.append(best)
    state, path = START, []
    for best in reversed(choices):
        path.append(best[state])
        state = best[state].after
    return path, Repair(len(suffixes[state]) * costs.insert, suffixes[state])


def _build_terminal_matrix(symbol: str, costs: EditCosts) -> Matrix:
    """Build the matrix for one turn: up to two inserts followed by an edit of the turn itself.

    Two inserts are enough to reach every state that is reachable by insertion.
    """
    matrix: Matrix = [{} for _ in STATES]
    for start_state in STATES:
        state, inserts = start_state, ""
        for _ in range(3):
            for end_state, edit, cost in _iter_edits(symbol, state, costs):
                _update_if_better(
                    matrix[start_state],
                    end_state,
                    len(inserts) * costs.insert + cost,
                    inserts,
                    edit,
                )
            inserts += INSERT_ASSISTANT if state == AFTER_USER else INSERT_USER
            state = _next_state(state)
    return matrix


def _iter_edits(
    symbol: str, state: int, costs: EditCosts
) -> Iterator[tuple[int, str, int]]:
    yield state, DELETE, costs.delete
    if symbol == "x":
        return
    role = symbol.lower()
    penalty = costs.truncated * symbol.isupper()
    expected_role, role_edit = (
        ("a", MAKE_ASSISTANT) if state == AFTER_USER else ("u", MAKE_USER)
    )
    if role == expected_role:
        yield _next_state(state), KEEP, penalty
    else:
        yield _next_state(state), role_edit, costs.rerole + penalty
    if role == "s" and state == START:
        yield AFTER_SYSTEM, KEEP, penalty


def _next_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _multiply_matrices(left: Matrix, right: Matrix) -> Matrix:
    matrix: Matrix = [{} for _ in STATES]
    for row, left_row in zip(matrix, left):
        for mid_state, first in left_row.items():
            for end_state, second in right[mid_state].items():
                _update_if_better(
                    row,
                    end_state,
                    first.cost + second.cost,
                    first.script,
                    second.script,
                )
    return matrix


def _update_if_better(
    row: dict[int, Repair],
    end_state: int,
    cost: int,
    left: Rope | str,
    right: Rope | str,
) -> None:
    """Store the concatenation of ``left`` and ``right`` unless the cell has a better repair."""
    current = row.get(end_state)
    if current is None or cost <= current.cost:
        both_strings = isinstance(left, str) and isinstance(right, str)
        fits_in_leaf = both_strings and len(left) + len(right) <= _LEAF_LETTERS
        script = left + right if fits_in_leaf else Rope(left, right)
        if current is None or cost < current.cost or str(script) < str(current.script):
            row[end_state] = Repair(cost, script)


def _iter_leaves(script: Rope | str) -> Iterator[str]:
    stack = [script]
    while stack:
        node = stack.pop()
        if isinstance(node, Rope):
            stack += node.right, node.left
        else:
            yield node
