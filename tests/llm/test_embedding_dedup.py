"""Tests for embedding deduplication, comparing dual cover tree traversal with brute force."""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook import session
from rollbook.llm.cover_tree import build_tree, find_similar_groups
from rollbook.llm.embedding_dedup import find_near_duplicates, find_similar_pairs
from rollbook.llm.queries import embedding_dedup
from rollbook.sources.folders import Folder
from tests.llm.corpus import find_connected_components
from tests.plans import get_plan_text
from tests.staged import values


def generate_unit_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate random unit vectors, a third of which form one dense cluster."""
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions))
    vectors[::3] = 1 + vectors[::3] / 6
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def close_pairs(similarities: np.ndarray) -> list[tuple]:
    return list(map(tuple, np.argwhere(similarities >= 0.95).tolist()))


def table(rows) -> pa.Table:
    rows = list(rows)
    return pa.table(
        {
            "vec_id": pa.array([row[0] for row in rows], pa.int64()),
            "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
            **dict.fromkeys(
                ["unit", "x", "kept"], pa.array(["old"] * len(rows), pa.string())
            ),
        }
    )


def test_tree_levels_are_nested_with_halving_radii():
    tree, order = build_tree(generate_unit_vectors(500, 3, 0))
    assert sorted(order) == list(range(500)) and len(tree.levels[-1].radii) == 500
    for depth, (bounds, radii) in enumerate(tree.levels[1:], 1):
        radius = tree.levels[0].radii[0] / 2**depth
        centres = tree.points[bounds[:-1]]
        assert (
            set(tree.levels[depth - 1].bounds) <= set(bounds)
            and radii.max() <= radius + 1e-9
        )
        distances = np.linalg.norm(
            tree.points - np.repeat(centres, np.diff(bounds), axis=0), axis=1
        )
        assert (distances <= np.repeat(radii, np.diff(bounds))).all()


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
def test_traversal_finds_each_similar_pair_once(dimensions):
    left_tree, right_tree = (
        build_tree(generate_unit_vectors(600, dimensions, seed))[0] for seed in (1, 2)
    )
    for other_tree, similarities in (
        (right_tree, left_tree.points @ right_tree.points.T),
        (left_tree, np.triu(left_tree.points @ left_tree.points.T, 1)),
    ):
        groups = find_similar_groups(left_tree, other_tree, 0.95)
        pairs = [
            (i, j)
            for left, right in groups
            for i in left.tolist()
            for j in right.tolist()
        ]
        assert sorted(pairs) == close_pairs(similarities) != []


def test_degrees_and_components_match_brute_force_across_cells(spark):
    vectors = generate_unit_vectors(400, 6, 3)
    vectors[300:] = vectors[[5, 6] * 50]
    edges = close_pairs(vectors @ vectors.T)
    degrees = np.bincount([src for src, _ in edges]) - 1
    components = find_connected_components(400, edges)
    result_df = find_near_duplicates(
        spark.createDataFrame(table(enumerate(vectors))), cell_points=16
    )
    assert sorted(result_df.collect()) == [
        (n, degrees[n], components[n], components[n] == n) for n in range(400)
    ]


def test_similar_pairs_match_brute_force(spark):
    vectors = generate_unit_vectors(90, 4, 4)
    pairs_df = find_similar_pairs(
        spark.createDataFrame(table(enumerate(vectors))), cell_points=60
    )
    assert sorted(pairs_df.collect()) == close_pairs(np.triu(vectors @ vectors.T, 1))


def test_handles_edge_case_vectors_and_ids(spark, tmp_path):
    invalid_vectors = [None, [], [0, 0], [0, 0], [1, None], [1, np.nan], [1, np.inf]]
    rows = [
        *enumerate(invalid_vectors),
        *[(10, [1, 0])] * 2,
        (11, [1e300, -0.0]),
        (12, [1, 0, 0]),
        (13, [0.9501, (1 - 0.9501**2) ** 0.5]),
        (14, [0.9499, -((1 - 0.9499**2) ** 0.5)]),
        (None, [1e-300, 0]),
    ]
    pq.write_table(table(rows), tmp_path / "embeddings.parquet")
    assert values(embedding_dedup(spark, str(tmp_path))) == [
        (None, 4, 10, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(10, 4, 10, True)] * 2,
        (11, 4, 10, False),
        (12, 0, 12, True),
        (13, 4, 10, False),
        (14, 0, 14, True),
    ]


def test_cosine_threshold_is_inclusive(spark):
    df = spark.createDataFrame(table(enumerate([[1, 0, 0, 0], [1, 1, 1, 1]])))
    assert values(find_near_duplicates(df, min_cosine=0.5), "n_links") == [1, 1]
    assert values(find_near_duplicates(df, min_cosine=0.5 + 2**-53), "n_links") == [
        0,
        0,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(spark.createDataFrame(table([]))).collect() == []


def test_trees_with_many_candidates_are_joined_without_shuffle(spark):
    vectors = generate_unit_vectors(150, 64, 5)
    pairs_df = find_similar_pairs(
        spark.createDataFrame(table(enumerate(vectors))), cell_points=40
    )
    join_plan = (
        get_plan_text(pairs_df).partition("MapInArrow")[2].partition("FileScan")[0]
    )
    assert "CartesianProduct" in join_plan and "Exchange" not in join_plan
    assert (
        sorted(pairs_df.collect()) == close_pairs(np.triu(vectors @ vectors.T, 1)) != []
    )


def test_temporary_vector_files_are_cleaned_up(spark, tmp_path, monkeypatch):
    def fake_scratch_folder(spark):
        folder = Folder(spark, str(tmp_path)) / uuid.uuid4().hex
        folder.make_temporary()
        return folder

    monkeypatch.setattr(session, "scratch_folder", fake_scratch_folder)
    vectors = generate_unit_vectors(600, 256, 6)
    result_df = find_near_duplicates(
        spark.createDataFrame(table(enumerate(vectors))), cell_points=500
    )
    assert result_df.count() == 600
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < vectors.nbytes / 2
    )
