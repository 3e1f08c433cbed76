"""Tests for line alignment and the removal of duplicate blocks from later documents."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.line_dedup import remove_common_blocks
from rollbook.llm.patience import find_common_blocks
from rollbook.llm.queries import line_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    generate_text,
)
from tests.staged import values


def lines(*seeds: int) -> str:
    return "\n".join(generate_text(12, seed) for seed in seeds)


def test_alignment_anchors_on_unique_lines_and_extends_over_repeated_lines():
    assert find_common_blocks("x}ab}ycd", "}ab}}zcdw") == [range(1, 5), range(6, 8)]
    assert find_common_blocks("ab", "axb") == [range(0, 1), range(1, 2)]
    assert find_common_blocks("", "a") == find_common_blocks("a", "b") == []


@settings(deadline=None, derandomize=True)
@given(st.permutations(range(9)))
def test_distinct_lines_align_as_longest_common_subsequence(order):
    lengths = []
    for pos, item in enumerate(order):
        lengths.append(
            1 + max((lengths[i] for i in range(pos) if order[i] < item), default=0)
        )
    aligned = [
        order[pos] for block in find_common_blocks(order, range(9)) for pos in block
    ]
    assert aligned == sorted(aligned) and len(aligned) == max(lengths)


def test_removes_duplicate_blocks_from_later_documents(spark, tmp_path):
    cases = [
        (f"{lines(1, 2)}\n\nok\n{lines(3, 4)}\nEnd", None),
        (f"{lines(10, 2)}\r\n\n  ok\n{lines(3, 11)}", lines(10, 11)),
        (lines(4, 12, 1), lines(12)),
        (lines(13, 10, 12, 14, 10), lines(13, 14)),
        (f"{lines(15)}\nEnd", None),
        (lines(16, 17, 16), None),
        (lines(16, 17, 16), ""),
        (lines(*range(100, 2600)), None),
        (lines(18, *range(600, 2600), 19), lines(18, 19)),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    corpus = write_corpus(
        tmp_path, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)][::-1]
    )
    rows = sorted(line_dedup(spark, corpus).collect())
    assert [row.text for row in rows] == [
        text if expected is None else expected for text, expected in cases
    ]
    assert [row.n_removed_lines for row in rows[:9]] == [0, 4, 2, 3, 0, 0, 3, 0, 2000]


def test_deduplicates_frequent_lines_passages_and_documents(spark):
    phrase = lines(1)
    passage = lines(2, 3, 4, 5, 6)
    duplicate = lines(7)
    texts = [
        *(f"{lines(100 + n)}\n{phrase}" for n in range(150)),
        *(f"{lines(300 + n)}\n{passage}" for n in range(150)),
        *[duplicate] * 150,
    ]
    result = sorted(
        remove_common_blocks(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in result] == [
        texts[0],
        *map(lines, range(101, 250)),
        texts[150],
        *map(lines, range(301, 450)),
        duplicate,
        *[""] * 149,
    ]


def test_removed_lines_are_independent_of_corpus_size(spark):
    for n_docs in (30, 350):
        texts = [f"{lines(1, 100 + n)}\nok" for n in range(n_docs)]
        result = sorted(
            remove_common_blocks(make_documents_df(spark, enumerate(texts))).collect()
        )
        deduplicated = [f"{lines(100 + n)}\nok" for n in range(1, n_docs)]
        assert [row.text for row in result] == [texts[0], *deduplicated]


def test_removes_duplicate_line_reordered_around_short_lines(spark):
    texts = [f"a\nb\n{lines(1)}", f"{lines(1)}\na\nb"]
    result = sorted(
        remove_common_blocks(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in result] == [texts[0], "a\nb"]


def test_removes_duplicate_whose_short_lines_first_occur_in_other_documents(spark):
    items = [f"item {i}" for i in range(40)]
    texts = [
        *(f"{lines(n)}\n{item}" for n, item in enumerate(items)),
        *["\n".join(items)] * 2,
    ]
    result = sorted(
        remove_common_blocks(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in result] == [*texts[:-1], ""]


def test_removes_duplicate_block_spanning_section_boundary(spark):
    block = "twelve chars\nand some more"
    prefixes = [
        lines(*range(10_000 * size, 10_001 * size)) for size in (998, 999, 1000)
    ]
    texts = [block, *(f"{prefix}\n{block}" for prefix in prefixes)]
    result = sorted(
        remove_common_blocks(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in result] == [block, *prefixes]


def brute_force_deduplicate(texts: list[str], min_chars: int) -> list[str]:
    """Remove line blocks of at least ``min_chars`` characters that occur in an earlier text."""
    seen, deduplicated = set(), []
    for text in texts:
        stripped, blocks, dup_indices = (
            [line.strip() for line in text.split("\n")],
            set(),
            set(),
        )
        for start, stop in combinations(range(len(stripped) + 1), 2):
            block = tuple(
                stripped[n]
                for n in range(start, stop)
                if n == start or stripped[n] or stripped[n - 1]
            )
            if sum(map(len, block)) >= min_chars:
                blocks.add(block)
                dup_indices.update(range(start, stop) if block in seen else ())
        seen |= blocks
        retained_lines = (
            line for i, line in enumerate(text.split("\n")) if i not in dup_indices
        )
        deduplicated.append("\n".join(retained_lines))
    return deduplicated


@pytest.mark.parametrize("section_lines", [1, 4, 1000])
def test_matches_brute_force_for_any_section_size(spark, section_lines):
    rng, texts = random.Random(5), []
    boilerplate = [
        "",
        " ",
        "ok",
        "Home",
        " Home\r",
        "Contact us",
        "Sign in",
        "Terms of use",
        lines(1),
    ]
    for doc_id in range(80):
        doc_lines = rng.choices(
            [*boilerplate, lines(100 + doc_id)], k=rng.randint(1, 25)
        )
        source_lines = rng.choice(texts or [""]).split("\n")
        copied_lines = source_lines[rng.randint(0, 9) :][: rng.randint(0, 9)]
        texts.append("\n".join([*doc_lines[:5], *copied_lines, *doc_lines[5:]]))
    docs_df = make_documents_df(spark, enumerate(texts))
    result = sorted(
        remove_common_blocks(docs_df, section_lines=section_lines).collect()
    )
    assert [row.text for row in result] == brute_force_deduplicate(texts, 20)


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [
        (None, lines(1, 2)),
        (5, lines(1)),
        (5, lines(1)),
        (7, lines(1, 3)),
        (7, lines(4)),
    ]
    extra_columns = dict.fromkeys(
        ["lines", "document", "n_removed_lines", "n_removed_lines_at"], "mine"
    )
    result_df = remove_common_blocks(make_documents_df(spark, rows, **extra_columns))
    assert result_df.columns == ["doc_id", "text", *extra_columns]
    assert values(
        result_df, "doc_id", "n_removed_lines", "text", "n_removed_lines_at"
    ) == [
        (None, 1, lines(2), "mine"),
        (5, 0, lines(1), "mine"),
        (5, 0, lines(1), "mine"),
        (7, 0, lines(4), "mine"),
        (7, 1, lines(3), "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_common_blocks(make_documents_df(spark, [])).collect() == []
