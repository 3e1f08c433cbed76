"""Detect defects in conversations and repair their structure with minimum-cost edits.

Turns are range-partitioned and sorted, so even one huge conversation is spread over many tasks.
Each turn is encoded as a symbol for its role and defect, and each conversation is split into
bounded chunks of symbols (the ``stretch`` column). A task compresses all chunks in a batch with one
grammar and computes their transfer matrices; see ``turn_edits``. Only those small matrices are
grouped by conversation, to select a route through each chunk. Texts are never sent to Python: they
are joined to their edits at the end.
"""

from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm import turn_edits as edits
from rollbook.llm.batches import add_columns
from rollbook.llm.rows import tune_shuffle_partitions, save
from rollbook.llm.turn_edits import EditCosts, Route
from rollbook.operators.frames import with_columns, project, aggregate_by
from rollbook.session import drop_materialized

_WHITESPACE_CHARS = r"' \t\n\u000B\u000C\r'"
_DEFECT_TYPES = ("blank", "duplicate", "truncated")
_INSERTS = edits.INSERT_USER + edits.INSERT_ASSISTANT
_STRETCH = ["conversation", "stretch"]
_SAID = ["conversation", "content"]


class RepairResult(NamedTuple):
    """The result of ``repair_conversations``.

    Attributes:
        turns: The repaired conversations: ``conv_id``, ``turn`` (consecutive from 0), ``role``,
            ``text``, the ``edit`` that produced the turn, and ``source_turn`` (null if inserted).
        report: One row per ``conv_id``, with counts of ``gaps`` in its turn numbers, of ``blank``,
            ``duplicate`` and ``truncated`` turns and of ``illegal`` role transitions, the repair
            ``cost``, and an ``audit`` string with the initial of each edit in order.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_turns: int = 256
) -> RepairResult:
    """Repair each conversation into an optional system turn followed by user/assistant pairs.

    ``turns`` has a ``conv_id``, a ``turn`` number, a ``role`` (only the first letter is checked)
    and a ``text``. Only a turn's first matching defect counts: *blank* if its text is all ASCII
    whitespace, *duplicate* if an earlier turn has the same role and text, and *truncated* if its
    text does not end in a full stop, an exclamation mark or a question mark. An edit can Keep,
    Rerole or Delete a turn, or Insert an empty one. Blank and duplicate turns are always deleted.
    The minimum-cost edit script is applied, with ties broken alphabetically.

    Null turn numbers sort first, and ties are ordered by role and text, so a repeated row is a
    duplicate. A null role or text is treated as empty, and rows with a null id form one
    conversation. Texts are never truncated, other columns are ignored, and empty input returns no
    rows. ``stretch_turns`` is the maximum number of turns per chunk and does not affect the result.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError("No cost may be negative, and an insert must cost something.")
    tune_shuffle_partitions(turns)
    indexed_turns = save(_with_turn_positions(turns, stretch_turns))
    # Materialize so that adaptive execution can split a join skewed by a heavily repeated turn.
    content_counts = aggregate_by(
        indexed_turns, _SAID, first_said="min(place)", uses="count(*)"
    )
    duplicates = save(content_counts.filter("uses > 1"))
    chunks = save(
        add_columns(
            _aggregate_chunks(indexed_turns, duplicates),
            "symbols",
            partial(_compute_edit_paths, costs=costs),
            "routes array<array<int>>, scripts array<string>",
        )
    )
    chunk_edits = save(_attach_edit_scripts(chunks, costs))
    drop_materialized(duplicates, chunks)
    return RepairResult(
        _apply_repairs(indexed_turns, chunk_edits), _build_repair_report(chunk_edits)
    )


def _with_turn_positions(turns: DataFrame, stretch_turns: int) -> DataFrame:
    """Sort the turns and add an increasing position, ``place``, consecutive within each chunk."""
    normalized = project(
        turns,
        # Wrapping the id in a struct makes it a null-safe join key.
        conversation="struct(conv_id AS conv_id)",
        turn="bigint(turn)",
        role="coalesce(string(role), '')",
        text="coalesce(string(text), '')",
    )
    indexed_turns = with_columns(
        normalized.orderBy(*normalized.columns), place="monotonically_increasing_id()"
    )
    return with_columns(
        indexed_turns,
        stretch=f"place div {stretch_turns:d}",
        content="unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))",
        last_character=f"right(trim(TRAILING {_WHITESPACE_CHARS} FROM text), 1)",
    )


def _aggregate_chunks(indexed_turns: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one row per chunk with its turn ``symbols``, role ``initials`` and defect counts."""
    classified = with_columns(
        indexed_turns.join(duplicates, _SAID, "left"),
        initial="IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')",
        fault="""CASE WHEN last_character = '' THEN 'blank' WHEN place > first_said THEN 'duplicate'
            WHEN last_character NOT IN ('.', '!', '?') THEN 'truncated' ELSE 'none' END""",
    )
    symbol = "CASE fault WHEN 'none' THEN initial WHEN 'truncated' THEN upper(initial) ELSE 'x' END"
    grouped = aggregate_by(
        classified,
        _STRETCH,
        letters=f"sort_array(collect_list(struct(place, initial, {symbol} AS symbol)))",
        numbers="collect_set(turn)",
        **{defect: f"count_if(fault = '{defect}')" for defect in _DEFECT_TYPES},
    )
    return project(
        grouped,
        *_STRETCH,
        *_DEFECT_TYPES,
        first_place="letters[0].place",
        symbols="array_join(letters.symbol, '')",
        initials="array_join(letters.initial, '')",
        first_number="array_min(numbers)",
        last_number="array_max(numbers)",
        n_numbers="size(numbers)",
    )


def _compute_edit_paths(symbols: pa.Array, costs: EditCosts) -> dict:
    encoded = symbols.dictionary_encode()
    matrices = edits.build_transfer_matrices(encoded.dictionary.to_pylist(), costs)
    paths = [edits.routes_and_scripts(matrix) for matrix in matrices]
    indices = encoded.indices.to_pylist()
    return {
        "routes": [paths[i][0] for i in indices],
        "scripts": [paths[i][1] for i in indices],
    }


def _attach_edit_scripts(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each chunk's ``script`` and ``cost`` from the optimal repair of its conversation."""
    sorted_routes = "sort_array(collect_list(struct(stretch, routes)))"
    best_routes = add_columns(
        aggregate_by(chunks, ["conversation"], parts=sorted_routes),
        "parts.routes",
        partial(_select_best_routes, costs=costs),
        "taken array<struct<rank: int, cost: long, ending: string>>",
    )
    chunk_routes = project(
        best_routes,
        "conversation",
        "inline(arrays_zip(parts.stretch, taken)) AS (stretch, taken)",
    )
    return with_columns(
        chunks.join(chunk_routes, _STRETCH),
        script="concat(scripts[taken.rank], taken.ending)",
        cost="taken.cost",
        without=["symbols", "routes", "scripts", "taken"],
    )


def _select_best_routes(conversations: pa.Array, costs: EditCosts) -> dict:
    @cache
    def select_routes(chunks: tuple[tuple[Route, ...], ...]) -> list[tuple]:
        (*preceding, last), suffix = edits.find_best_routes(chunks, costs)
        final = last.rank, last.cost + suffix.cost, suffix.script
        return [*((route.rank, route.cost, "") for route in preceding), final]

    return {
        "taken": [
            select_routes(
                tuple(tuple(map(Route._make, routes)) for routes in conversation)
            )
            for conversation in conversations.to_pylist()
        ]
    }


def _build_repair_report(chunk_edits: DataFrame) -> DataFrame:
    window = "OVER (PARTITION BY conversation ORDER BY stretch)"
    roles = f"concat_ws('', lag(right(initials, 1)) {window}, initials)"
    chunk_stats = with_columns(
        chunk_edits,
        illegal=f"regexp_count({roles}, '(?!su|ua|au).(?=.)')",
        new_numbers=f"n_numbers - IF(first_number = lag(last_number) {window}, 1, 0)",
    )
    script = "array_join(sort_array(collect_list(struct(stretch, script))).script, '')"
    totals = aggregate_by(
        chunk_stats,
        ["conversation"],
        gaps="""coalesce(try_cast(CAST(max(last_number) AS decimal(20)) - min(first_number) + 1
            - sum(new_numbers) AS bigint), 0)""",
        **{metric: f"sum({metric})" for metric in (*_DEFECT_TYPES, "illegal", "cost")},
        audit=_to_audit_script(script),
    )
    return totals.selectExpr("conversation.conv_id", "* EXCEPT (conversation)")


def _apply_repairs(indexed_turns: DataFrame, chunk_edits: DataFrame) -> DataFrame:
    """Split the scripts into per-turn edits, including any preceding inserts, and apply them."""
    n_output = f"length(replace(script, '{edits.DELETE}'))"
    chunk_offset = f"sum({n_output}) OVER (PARTITION BY conversation ORDER BY stretch) - {n_output}"
    turn_scripts = f"regexp_extract_all(script, '[{_INSERTS}]*.(?:[{_INSERTS}]+$)?', 0)"
    turn_edits = project(
        with_columns(chunk_edits, earlier=chunk_offset).repartition(*_STRETCH),
        *_STRETCH,
        "first_place",
        "earlier",
        f"posexplode({turn_scripts}) AS (step, script)",
    )
    turn_offset = f"sum({n_output}) OVER (PARTITION BY conversation, stretch ORDER BY step) - {n_output}"
    edit_plan = project(
        turn_edits,
        "script",
        place="first_place + step",
        number=f"earlier + {turn_offset}",
    )
    edit_codes = f"regexp_extract_all(script, '[^{edits.DELETE}]', 0)"
    edited = project(
        indexed_turns.join(edit_plan, "place"),
        "*",
        f"posexplode({edit_codes}) AS (step, letter)",
    )
    is_insert = f"contains('{_INSERTS}', letter)"
    return project(
        edited,
        "conversation.conv_id",
        turn="number + step",
        role=f"""CASE WHEN letter = '{edits.KEEP}' THEN role
            WHEN letter IN ('{edits.INSERT_USER}', '{edits.MAKE_USER}') THEN 'user'
            ELSE 'assistant' END""",
        text=f"IF({is_insert}, '', text)",
        edit=_to_audit_script("letter"),
        source_turn=f"IF({is_insert}, NULL, turn)",
    )


def _to_audit_script(script: str) -> str:
    return (
        f"translate({script}, '{edits.INSERT_ASSISTANT}{edits.MAKE_ASSISTANT}', 'IR')"
    )
