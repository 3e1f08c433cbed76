"""Tests comparing connected components of Jaccard-similar documents with brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm.fragment_join import find_similar_components
from rollbook.llm.jaccard import drop_near_duplicates, jaccard_components
from rollbook.llm.queries import jaccard_join
from rollbook.llm.shingles import signature
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    run_reference_sql,
    generate_text,
    find_connected_components,
    words,
)
from tests.staged import values


def generate_near_duplicates(
    count: int, length: int, max_edits: int, seed: int
) -> list[str]:
    """Generate variants of one base text, each with one or more words replaced or removed."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        tokens = words(length, seed)
        for _ in range(rng.randint(1, max_edits)):
            tokens[rng.randrange(length)] = rng.choice(["", f"new{rng.randrange(40)}"])
        texts.append(" ".join(tokens))
    return texts


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_query_matches_reference_sql(spark, tmp_path):
    texts = [
        make_numbered_words(0, 12),
        make_numbered_words(0, 11).upper(),
        make_numbered_words(100, 111),
        make_numbered_words(100, 110),
        *(make_numbered_words(200 + shift, 240 + shift) for shift in range(12)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["a b", "A\tb", "a b a", "b a", "É", "é"],
        generate_text(30_000, 1),
        generate_text(28_000, 1),
        *generate_near_duplicates(40, 150, 3, 2),
    ]
    corpus_dir = write_corpus(tmp_path, enumerate(texts))
    rows = sorted(jaccard_join(spark, corpus_dir).collect())
    assert rows == sorted(run_reference_sql(corpus_dir, "jaccard_components"))
    assert [row.component_id for row in rows[:16]] == [0, 0, 2, 3, *[4] * 12]


def test_large_clusters_near_threshold_match_brute_force(spark):
    texts = [
        *generate_near_duplicates(260, 70, 2, 3),
        *generate_near_duplicates(30, 25, 1, 4),
        *(generate_text(40, n) for n in range(9, 20)),
    ]
    shingle_sets = [
        set(zip(*(text.split()[shift:] for shift in range(5)))) for text in texts
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    expected = find_connected_components(len(texts), edges)
    assert 20 < len(set(expected)) < 200
    rows = sorted(
        jaccard_components(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert rows == list(zip(range(len(texts)), map(len, shingle_sets), expected))


def make_late_merging_clusters(start: int) -> list[set[int]]:
    """Build a small cluster that merges early and a large one that merges late, joined by one edge.

    The first set best represents the shingles the clusters share, but is similar to neither.
    """
    unused_ids = iter(range(start, start + 10_000))

    def new_shingles(count: int) -> set[int]:
        return {next(unused_ids) for _ in range(count)}

    representative = new_shingles(70)
    core = representative | new_shingles(30)
    small_base = core | new_shingles(16)
    large_cluster = [
        core | new_shingles(9),
        *(core | new_shingles(10) for _ in range(125)),
    ]
    return [
        representative,
        small_base,
        *(small_base | new_shingles(1) for _ in range(4)),
        *large_cluster,
    ]


def test_no_edge_is_lost_when_large_cluster_merges_late(spark):
    # Processing order depends on the ID hashes, so each family is processed in a different order.
    shingle_sets = [
        shingles
        for family in range(12)
        for shingles in make_late_merging_clusters(10_000 * family)
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    expected = find_connected_components(len(shingle_sets), edges)
    assert len(set(expected)) == 2 * 12
    rows = [
        (
            set_id,
            len(shingles),
            signature(np.array(sorted(shingles))).tolist(),
            sorted(shingles),
        )
        for set_id, shingles in enumerate(shingle_sets)
    ]
    schema = "set_id long, size long, signature array<long>, shingles array<long>"
    components_df = find_similar_components(
        spark.createDataFrame(rows, schema), Fraction(4, 5)
    )
    assert values(components_df, "set_id", "component") == list(enumerate(expected))


EDGE_CASE_ROWS = [
    *[(4, generate_text(60, 1))] * 2,
    (None, generate_text(61, 1)),
    (None, generate_text(62, 2)),
    (7, generate_text(63, 1)),
    (7, generate_text(640, 3)),
    (8, None),
]
CONFLICTING_COLUMNS = dict.fromkeys(["document", "size", "row", "component_id"], "mine")


def test_compares_rows_with_null_or_duplicate_ids(spark):
    assert values(
        jaccard_components(
            make_documents_df(spark, EDGE_CASE_ROWS, **CONFLICTING_COLUMNS)
        )
    ) == [
        (None, 57, 4),
        (None, 58, None),
        *[(4, 56, 4)] * 2,
        (7, 59, 4),
        (7, 636, 7),
        (8, 0, 8),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS, **CONFLICTING_COLUMNS)
    )
    assert values(deduplicated_df) == [
        (*EDGE_CASE_ROWS[i], *CONFLICTING_COLUMNS.values()) for i in (3, 0, 5, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(make_documents_df(spark, []), threshold=0)
