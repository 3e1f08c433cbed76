"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import turn_edits
from rollbook.llm.conversation_repair import repair_conversations
from rollbook.llm.pair_grammar import compress
from rollbook.llm.turn_edits import EditCosts
from tests.llm import plain_repair
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.staged import values

SCHEMA = pa.schema(
    dict(conv_id=pa.int64(), turn=pa.int64(), role=pa.utf8(), text=pa.utf8())
)
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def make_conversations_df(spark, rows, **extra):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).selectExpr(
        "*", *(f"{v} AS {k}" for k, v in extra.items())
    )


def solve(chunks: list[str]) -> tuple[int, str]:
    matrices = turn_edits.build_transfer_matrices(chunks, EditCosts())
    routes, scripts = zip(*map(turn_edits.routes_and_scripts, matrices))
    best_routes, ending = turn_edits.find_best_routes(routes, EditCosts())
    script = (
        "".join(
            chunk_scripts[route.rank]
            for chunk_scripts, route in zip(scripts, best_routes)
        )
        + ending.script
    )
    cost = sum(route.cost for route in best_routes) + ending.cost
    return cost, script.replace("J", "I").replace("S", "R")


def generate_messy_rows(seed: int = 3) -> list[tuple]:
    rng, rows = random.Random(seed), []
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "admin", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"Line {n}{end}" for n in range(400) for end in (".", "?\n", "!", "")),
    ]
    for conv_id, size in [
        (None, 5),
        (-1, 1500),
        *((n, rng.randint(1, 9)) for n in range(150)),
    ]:
        for _ in range(size):
            turn_number = rng.choice([None, *range(size + 2)])
            rows.append(
                (
                    conv_id,
                    turn_number,
                    rng.choice(roles),
                    rng.choice(texts[: 10 + 2 * size]),
                )
            )
    return [*rows, *rows[-40:], (900, 0, "user", generate_text(100_000, 1))]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=6))
def test_compression_round_trips_and_leaves_no_repeated_pairs(sequences):
    rules, compressed = compress(sequences, 3)
    expansions = [[0], [1], [2]]
    for left, right in rules:
        expansions.append(expansions[left] + expansions[right])
    assert [
        sum((expansions[symbol] for symbol in seq), []) for seq in compressed
    ] == sequences
    pairs = [(a, b) for seq in compressed for a, b in pairwise(seq) if a != b]
    assert len(pairs) == len(set(pairs))


def test_grammar_rules_are_shared_across_conversations():
    rules, compressed = compress([[1, 2] * 512, [0] + [1, 2] * 512], 3)
    assert len(rules) == 10 and compressed == [[12], [0, 12]]


def test_short_conversations_match_exhaustive_search():
    inserts = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    for symbols in [*product("suaUOx", repeat=2), *product("suA", repeat=3)]:
        steps = [inserts]
        for symbol in symbols:
            truncated = symbol.isupper()
            keep_or_relabel = [
                (truncated, "K", symbol.lower()),
                (2 + truncated, "R", "u"),
                (2 + truncated, "R", "a"),
            ]
            steps += [
                [(3, "D", ""), *(keep_or_relabel if symbol != "x" else [])],
                inserts,
            ]
        expected = min(
            (sum(costs), "".join(edit_codes))
            for costs, edit_codes, roles in (zip(*script) for script in product(*steps))
            if re.fullmatch("(s?(ua)+)?", "".join(roles))
        )
        assert solve(["".join(symbols)]) == expected


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.text("uuaasoUAx", min_size=1), st.integers(1, 40)), min_size=1
    )
)
def test_transfer_matrices_match_reference_for_any_chunks(patterns):
    chunks = [pattern * repeats for pattern, repeats in patterns[:4]]
    turns = [
        (ROLES[symbol.lower()], "" if symbol == "x" else f"{n}{'.' * symbol.islower()}")
        for n, symbol in enumerate("".join(chunks))
    ]
    assert solve(chunks) == plain_repair.find_min_cost_repair(turns)[:2]


def test_repair_matches_hand_computed_example(spark):
    input_turns = [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (2, "user", "Why?"),
        (3, "assistant", " "),
        (6, "assistant", "Because"),
        (7, "user", "Go on!"),
    ]
    extra = dict.fromkeys(
        ["place", "stretch", "conversation", "script", "cost"], "'mine'"
    )
    turns_df, report_df = repair_conversations(
        make_conversations_df(spark, [(1, *row) for row in input_turns], **extra)
    )
    assert values(report_df) == [(1, 2, 1, 1, 1, 2, 9, "KKDDKKI")]
    assert values(turns_df, "turn", "role", "text", "edit", "source_turn") == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Why?", "K", 1),
        (2, "assistant", "Because", "K", 6),
        (3, "user", "Go on!", "K", 7),
        (4, "assistant", "", "I", None),
    ]


@pytest.mark.parametrize("stretch_turns", [1, 3, 256])
def test_edge_cases_and_long_conversation_match_reference_for_any_chunk_size(
    spark, stretch_turns
):
    rows = generate_messy_rows()
    conversations = defaultdict(list)
    repaired = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    turns_df, report_df = repair_conversations(
        make_conversations_df(spark, rows), stretch_turns=stretch_turns
    )
    metrics = {row[0]: row[1:] for row in report_df.collect()}
    for conv_id, turn_number, *turn in values(
        turns_df, "conv_id", "turn", "role", "text"
    ):
        assert turn_number == len(repaired[conv_id])
        repaired[conv_id].append(tuple(turn))
    assert metrics.keys() == conversations.keys()
    for conv_id, conv_rows in conversations.items():
        assert (metrics[conv_id], repaired[conv_id]) == plain_repair.report(conv_rows)


def test_custom_edit_costs_are_applied_and_validated(spark):
    single_turn_df = make_conversations_df(spark, [(1, 0, "user", "Hello?")])
    assert values(
        repair_conversations(single_turn_df, EditCosts(insert=5)).report, "audit"
    ) == ["D"]
    with pytest.raises(ValueError, match="insert"):
        repair_conversations(single_turn_df, EditCosts(insert=0))


def test_empty_input_returns_no_rows(spark):
    assert [
        df.collect() for df in repair_conversations(make_conversations_df(spark, []))
    ] == [[], []]
