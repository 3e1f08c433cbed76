"""Tests for hard negative mining against brute force, and for vertical scan pruning."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.hard_negatives import mine_hard_negatives
from rollbook.llm.queries import hard_negatives
from rollbook.llm.vertical_scan import FULL_SCORE_RANGE, ColumnBlock

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
VECTORS = st.lists(st.integers(-4, 4), max_size=12)
WINDOWS = st.lists(
    st.tuples(st.integers(-30, 30), st.integers(-30, 60)), min_size=1, max_size=3
)


def make_embeddings_df(spark, rows, **extra):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).selectExpr(
        "*", *(f"{v} AS {k}" for k, v in extra.items())
    )


def dot_product(left, right) -> int:
    return sum(a * b for a, b in zip(left, right))


def brute_force_triplets(rows, is_anchor) -> list[tuple]:
    valid_by_id = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in filter(is_anchor, valid_by_id):
        anchor_vector, anchor_label = valid_by_id[anchor]
        ranked = sorted(
            (-dot_product(anchor_vector, v), n, label)
            for n, (v, label) in valid_by_id.items()
        )
        positives = [
            (n, -s) for s, n, label in ranked if label == anchor_label and n != anchor
        ]
        negatives = [(n, -s) for s, n, label in ranked if label != anchor_label]
        for positive, pos_score in positives[:5]:
            in_band = [
                (n, score)
                for n, score in negatives
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            for rank, (negative, score) in enumerate(in_band[:3], 1):
                triplets.append((anchor, positive, rank, negative, pos_score, score))
    return sorted(triplets)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(VECTORS, st.booleans()), min_size=1, max_size=30),
    VECTORS,
    WINDOWS,
)
def test_vertical_scan_matches_brute_force(rows, anchor, windows):
    vectors, eligible = zip(*rows)
    block = ColumnBlock(
        np.array(sum(vectors, []), np.int64), np.array([*map(len, vectors)])
    )
    result = block.search(np.array(anchor, np.int64), np.array(eligible), windows, 2)
    ranked = sorted(
        (-dot_product(anchor, vector), row) for row, vector in enumerate(vectors)
    )
    for (low, high), indices, scores in zip(
        windows, result.rows, result.scores, strict=True
    ):
        in_window = [
            (row, -score)
            for score, row in ranked
            if eligible[row] and low <= -score <= high
        ]
        assert list(zip(indices, scores)) == in_window[:2]


def test_scan_prunes_most_cells_when_few_dimensions_dominate_anchor():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 100, (5000, 64))
    anchor = rng.permutation(
        np.maximum(2000 * 0.7 ** np.arange(64), 1).astype(np.int64)
    )
    block = ColumnBlock(vectors.ravel(), np.full(5000, 64))
    result = block.search(
        anchor, np.ones(5000, bool), [FULL_SCORE_RANGE, (0, 200_000)], 3
    )
    assert result.rows[0].tolist() == np.argsort(-vectors @ anchor)[:3].tolist()
    assert result.cells_read < vectors.size / 4


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(
        data_dir / "sf0.1" / "embeddings.parquet", columns=SCHEMA.names
    )
    rows = [
        (vec_id, vector, label if vec_id % 7 else (label + 1) % 10)
        for vec_id, vector, label in zip(*table.to_pydict().values())
    ]
    triplets_df = hard_negatives(spark, str(data_dir / "sf0.1"))
    assert [dtype for _, dtype in triplets_df.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3
    assert (
        sorted(triplets_df.collect())
        == brute_force_triplets(rows, lambda vec_id: vec_id % 50 == 0)
        != []
    )


@pytest.mark.parametrize("block_cells", [150, 2**20])
def test_handles_ties_duplicates_and_edge_cases_for_any_block_size(spark, block_cells):
    rng = np.random.default_rng(2)
    rows = [
        (n, (rng.integers(-2, 4, 4) / 4).tolist(), int(rng.integers(3)))
        for n in range(80)
    ]
    rows += [(n, [0.5, 0.25, 0.0, 0.5], n % 2) for n in range(80, 120)]
    rows += [
        (-3, [], 0),
        (123, [0.0] * 4, 1),
        (126, [0.5], 2),
        (129, [0.3] * 900, 0),
        *rows[:5],
    ]
    rows += [
        (132, [0.5] * 4, 77),
        (None, [1.0] * 4, 0),
        (135, None, 0),
        (138, [1.0] * 4, None),
    ]
    rows += [
        (141 + n, [1.0, invalid], 0)
        for n, invalid in enumerate([None, math.nan, -math.inf])
    ]
    extra = dict.fromkeys(["score", "vector", "scaled", "is_anchor", "x"], "'mine'")
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows, **extra),
        "vec_id % 3 = 0",
        block_cells=block_cells,
    )
    assert sorted(triplets_df.collect()) == brute_force_triplets(
        rows, lambda vec_id: vec_id % 3 == 0
    )


def test_band_is_inclusive_and_ids_are_deduplicated(spark):
    scored = [
        (1, 1, 0),
        (2, 100, 0),
        (3, 96, 1),
        (4, 95, 1),
        (4, 99, 1),
        (5, 50, 1),
        (6, 49, 1),
    ]
    rows = [(vec_id, [score / 256], label) for vec_id, score, label in scored] + [
        (7, [1e30], 0)
    ]
    triplets_df = mine_hard_negatives(make_embeddings_df(spark, rows), "vec_id = 1")
    assert sorted(triplets_df.collect()) == [
        (1, 2, 1, 4, 100, 95),
        (1, 2, 2, 5, 100, 50),
    ]


def test_handles_empty_input_and_rejects_reversed_band(spark):
    assert mine_hard_negatives(make_embeddings_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="band"):
        mine_hard_negatives(make_embeddings_df(spark, []), band=(0.9, 0.5))
