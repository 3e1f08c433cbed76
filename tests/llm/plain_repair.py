"""Turn-by-turn Python reference for conversation repair, without grammars or transfer matrices."""

import re
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"
# Maps a role prefix to the state that determines which roles may follow.
REDUCED_ROLE_PREFIXES = {"": "", "s": "s", "u": "u", "su": "u", "ua": "ua", "uau": "u"}


def find_turn_errors(turns: list[tuple[str, str]]) -> list[str | None]:
    """Return the first error for each (role, text) turn, or None if it has none."""
    errors, seen = [], set()
    for role, text in turns:
        if not text.strip(WHITESPACE):
            errors.append("blank")
        elif (role, text) in seen:
            errors.append("duplicate")
        else:
            errors.append(None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def find_min_cost_repair(
    turns: list[tuple[str, str]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the cost, edit script and resulting turns of the minimum-cost repair."""
    inserts = [(0, "", []), *((2, "I", [(role, "")]) for role in ("user", "assistant"))]
    steps = [inserts] * 2
    for (role, text), error in zip(turns, find_turn_errors(turns)):
        options, penalty = [(3, "D", [])], error == "truncated"
        if error in (None, "truncated"):
            options += [(penalty, "K", [(role, text)])]
            options += [
                (2 + penalty, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        steps += [options, inserts, inserts]
    best = {"": (0, "", [])}
    for options in steps:
        next_best = {}
        for roles, (cost, script, repaired) in best.items():
            for edit_cost, edit_code, added in options:
                state = REDUCED_ROLE_PREFIXES.get(
                    roles + "".join(role[:1] or "?" for role, _ in added)
                )
                if state is not None:
                    candidate = (cost + edit_cost, script + edit_code, repaired + added)
                    next_best[state] = min(next_best.get(state, candidate), candidate)
        best = next_best
    return min(
        repair for roles, repair in best.items() if re.fullmatch("(s?(ua)+)?", roles)
    )


def report(rows: list[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """Return the metrics and repaired turns for one conversation's (turn, role, text) rows."""
    ordered = sorted(
        (n is not None, n, role or "", text or "") for n, role, text in rows
    )
    turns = [row[2:] for row in ordered]
    turn_numbers = {n for n, _, _ in rows if n is not None}
    n_missing = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    error_counts = map(
        find_turn_errors(turns).count, ("blank", "duplicate", "truncated")
    )
    n_illegal = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    cost, script, repaired = find_min_cost_repair(turns)
    return (n_missing, *error_counts, n_illegal, cost, script), repaired
