"""Exact near-duplicate search over embeddings, using dual-tree traversal of cover trees.

Identical unit vectors are first deduplicated into one weighted point. Spark then recursively
partitions the points around centres until every cell fits in one task, pruning cell pairs by their
covering radii at each level. A cover tree is built for each cell, and traversal continues inside
the tasks for the remaining pairs. If many pairs remain, tasks read the materialized trees in place,
so disk usage scales with the input size rather than the number of pairs.

No pair is missed, but pruning depends on the data: the work is near linear for clustered vectors,
and quadratic, at matrix multiplication speed, for vectors spread evenly over many dimensions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import map_batches, map_partitions
from rollbook.llm.cover_tree import (
    MARGIN,
    CoverTree,
    Level,
    build_tree,
    find_similar_groups,
    cosine_to_distance,
)
from rollbook.llm.rows import tune_shuffle_partitions, let, save
from rollbook.operators.frames import project, union_by_name, aggregate_by, top_per_key
from rollbook.operators.graphs import connected_components
from rollbook.session import drop_materialized

_MAX_CHILDREN = 32
# Up to this average number of pairs per cell, a copy of each tree is shuffled for each pair.
_MAX_SHUFFLED_COPIES = 2


class _Cell(NamedTuple):
    """A cell's cover tree, with each point's id (``numbers``) and row count (``copies``)."""

    tree: CoverTree
    numbers: np.ndarray
    copies: np.ndarray


def find_near_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.95, cell_points: int = 4096
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    A connected component is identified by its smallest id, which is the one that is kept. Links are
    counted and reduced to a spanning forest inside the tasks, so the pairs of a dense cluster are
    never materialized. A task processes two trees at a time, each of up to ``cell_points`` vectors.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors
    of different dimensions are never linked. Every row is counted, even if it repeats or shares an
    id. A row with a null id is linked like any other, but never identifies a component and is never
    kept. Other columns are ignored, and empty input returns an empty result.
    """
    tune_shuffle_partitions(embeddings)
    rows, points, vectors = _normalize_and_deduplicate(embeddings)
    trees = _build_cell_trees(vectors, min_cosine, cell_points)
    edges = save(
        map_partitions(
            _join_tree_pairs(trees),
            lambda batches: (
                _count_links(*pair, min_cosine) for pair in _iter_cell_pairs(batches)
            ),
            "point long, links long, joined long",
        )
    )
    drop_materialized(trees)
    components = connected_components(project(edges, left="point", right="joined"))
    linked_points = points.join(
        aggregate_by(edges, ["point"], links="sum(links)"), "point", "left"
    ).join(project(components, "smallest", point="node"), "point", "left")
    point_components = save(
        project(
            linked_points,
            "digest",
            "first_id",
            n_links="copies - 1 + coalesce(links, 0)",
            component="coalesce(smallest, point)",
        )
    )
    component_ids = save(
        aggregate_by(point_components, ["component"], component_id="min(first_id)")
    )
    valid_rows = rows.join(point_components.join(component_ids, "component"), "digest")
    invalid_rows = project(
        rows.filter("digest IS NULL"), "vec_id", n_links="0L", component_id="vec_id"
    )
    result = union_by_name([invalid_rows, valid_rows.select(*invalid_rows.columns)])
    return project(result, "*", kept="coalesce(vec_id = component_id, false)")


def find_similar_pairs(
    embeddings: DataFrame, min_cosine: float = 0.95, cell_points: int = 4096
) -> DataFrame:
    """Return the similar pairs of distinct unit vectors, with ``left_id`` <= ``right_id``.

    Rows with the same unit vector are represented by their smallest id. The output is quadratic in
    the size of a dense cluster, so prefer ``find_near_duplicates``, which uses the same links,
    unless the pairs themselves are needed.
    """

    def iter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for left, right in _iter_cell_pairs(batches):
            for left_idx, right_idx in find_similar_groups(
                left.tree, right.tree, min_cosine
            ):
                for point_id in left.numbers[left_idx]:
                    yield {
                        "left": np.full(len(right_idx), point_id),
                        "right": right.numbers[right_idx],
                    }

    tune_shuffle_partitions(embeddings)
    _, points, vectors = _normalize_and_deduplicate(embeddings)
    tree_pairs = _join_tree_pairs(_build_cell_trees(vectors, min_cosine, cell_points))
    id_pairs = (
        map_partitions(tree_pairs, iter_pairs, "left long, right long")
        .join(project(points, left="point", one="first_id"), "left")
        .join(project(points, right="point", other="first_id"), "right")
    )
    return project(
        id_pairs,
        left_id="IF(one > other, other, one)",
        right_id="IF(one > other, one, other)",
    )


def _normalize_and_deduplicate(
    embeddings: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row with its unit vector's ``digest``, and each distinct vector as a ``point``.

    The points are returned twice, without and with ``unit``, so the vectors can be dropped early.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_valid = f"{is_finite} AND exists(embedding, x -> x <> 0)"
    # Scale by the largest absolute value first so that the squares do not overflow or underflow.
    max_abs = "array_max(transform(embedding, x -> abs(double(x))))"
    scaled = let("largest", max_abs, "transform(embedding, x -> x / largest)")
    norm = "sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x))"
    unit = let(
        "scaled", scaled, let("norm", norm, "transform(scaled, x -> x / norm + 0D)")
    )
    normalized = project(
        embeddings, vec_id="bigint(vec_id)", unit=f"IF({is_valid}, {unit}, NULL)"
    )
    hashed = save(
        project(normalized, "*", digest="unhex(left(sha2(string(unit), 256), 32))")
    )
    deduplicated = aggregate_by(
        hashed.filter("unit IS NOT NULL"),
        ["digest", "unit"],
        copies="count(*)",
        first_id="min(vec_id)",
    )
    vectors = save(project(deduplicated, "*", point="monotonically_increasing_id()"))
    rows = save(hashed.drop("unit"))
    drop_materialized(hashed)
    return rows, save(vectors.drop("unit")), vectors


def _build_cell_trees(
    vectors: DataFrame, min_cosine: float, cell_points: int
) -> DataFrame:
    """Return each ``cell`` with its ``tree`` and candidate cells (``partners``), each pair once.

    Each partitioning level replaces the previous one on disk, starting with ``vectors``.
    """
    if cell_points < 1:
        raise ValueError("A cell must hold at least one point.")
    max_distance = float(cosine_to_distance(min_cosine)) + MARGIN
    assignments = project(
        vectors, "point", "copies", "unit", "digest", cell="bigint(size(unit))"
    )
    cells = save(aggregate_by(assignments, ["cell"], size="count(*)"))
    pairs = project(cells, our_cell="cell", their_cell="cell")
    while not cells.filter(f"size > {cell_points:d}").isEmpty():
        assignments = save(_split_cells(assignments, cells, cell_points))
        drop_materialized(vectors)
        vectors = assignments
        cell_stats = aggregate_by(
            assignments, ["parent", "cell"], size="count(*)", radius="max(gap)"
        )
        cells = save(
            cell_stats.join(
                project(assignments.filter("point = cell"), "cell", "unit"), "cell"
            )
        )
        pairs = _expand_cell_pairs(pairs, cells, max_distance)

    members = aggregate_by(
        assignments.repartition("cell"),
        ["cell"],
        members="sort_array(collect_list(struct(digest, point, copies, unit)))",
    )
    candidates = aggregate_by(
        project(pairs, "their_cell", cell="our_cell"),
        ["cell"],
        partners="collect_list(their_cell)",
    )
    schema = """cell long, partners array<long>, tree struct<numbers: array<long>,
        copies: array<long>, points: binary, bounds: array<array<long>>,
        radii: array<array<double>>>"""
    trees = save(
        map_batches(members.join(candidates, "cell"), _build_cover_trees, schema)
    )
    drop_materialized(vectors)
    return trees


def _join_tree_pairs(trees: DataFrame) -> DataFrame:
    """Join each tree (``ours``) to its candidate trees (``theirs``, null for a self-pair).

    When little is pruned, shuffling a tree for every pair would need disk space quadratic in the
    input. In that case a nested loop join reads two partitions of the materialized trees per task.
    """
    left = project(trees, "cell", "partners", ours="tree")
    right = project(trees, partner="cell", theirs="tree")
    avg_copies = (
        aggregate_by(trees, [], copies="coalesce(avg(size(partners)), 0)")
        .first()
        .copies
    )
    if avg_copies <= _MAX_SHUFFLED_COPIES:
        exploded = project(left, "cell", "ours", partner="explode(partners)")
        pairs = exploded.join(right.hint("merge"), "partner")
    else:
        is_candidate = F.expr("array_contains(partners, partner)")
        pairs = left.join(right.hint("shuffle_replicate_nl"), is_candidate)
    return project(pairs, "ours", theirs="IF(cell = partner, NULL, theirs)")


def _distance_sql(left: str, right: str) -> str:
    squared_diffs = f"zip_with({left}, {right}, (x, y) -> (x - y) * (x - y))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"


def _split_cells(
    assignments: DataFrame, cells: DataFrame, cell_points: int
) -> DataFrame:
    """Assign each point to the nearest new centre in its cell; small cells are not split.

    Centres are the points with the smallest digests, so a cell shares its centre with one of its
    children, and dense regions get the most children.
    """
    n_centres = f"IF(size <= {cell_points:d}, 1, ceil(2 * size / {cell_points:d}))"
    candidates = top_per_key(assignments, ["cell"], "digest", _MAX_CHILDREN)
    selected = candidates.join(cells.select("cell", "size"), "cell").filter(
        f"position <= {n_centres}"
    )
    centres = save(
        aggregate_by(selected, ["cell"], centres="collect_list(struct(point, unit))")
    )
    sort_key = f"""struct({_distance_sql("centre.unit", "unit")} AS gap, centre.point <> point AS elsewhere,
        xxhash64(centre.point, point) AS lot, centre.point AS cell)"""
    nearest = project(
        assignments.join(centres, "cell"),
        "point",
        "copies",
        "unit",
        "digest",
        "cell AS parent",
        f"inline(array(array_min(transform(centres, centre -> {sort_key}))))",
    )
    return nearest.drop("elsewhere", "lot")


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand ``pairs`` into the child pairs whose covering balls are within ``max_distance``."""
    children = pairs.toDF("our_parent", "their_parent")
    for side in ("our", "their"):
        aliases = {
            f"{side}_{name}": name for name in ("parent", "cell", "unit", "radius")
        }
        children = children.join(project(cells, **aliases), f"{side}_parent")
    is_canonical_pair = "our_parent <> their_parent OR our_cell <= their_cell"
    is_in_range = f"{_distance_sql('our_unit', 'their_unit')} - our_radius - their_radius <= {max_distance!r}D"
    return (
        children.filter(is_canonical_pair)
        .filter(is_in_range)
        .select("our_cell", "their_cell")
    )


def _build_cover_trees(batch: pa.RecordBatch) -> list[dict]:
    trees = []
    for cell, members in zip(
        batch.drop_columns("members").to_pylist(), batch["members"]
    ):
        _, point_ids, row_counts, vectors = members.values.flatten()
        tree, order = build_tree(vectors.flatten().to_numpy().reshape(len(vectors), -1))
        serialized = {
            "numbers": point_ids.to_numpy()[order],
            "copies": row_counts.to_numpy()[order],
            "points": tree.points.tobytes(),
            "bounds": [level.bounds for level in tree.levels],
            "radii": [level.radii for level in tree.levels],
        }
        trees.append({**cell, "tree": serialized})
    return trees


def _iter_cell_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Cell, _Cell]]:
    for batch in batches:
        for left, right in zip(batch["ours"], batch["theirs"]):
            cell = _read_cell(left)
            yield cell, _read_cell(right) if right.is_valid else cell


def _read_cell(serialized: pa.StructScalar) -> _Cell:
    point_ids, row_counts = (
        serialized[name].values.to_numpy() for name in ("numbers", "copies")
    )
    levels = [
        Level(bounds.values.to_numpy(), radii.values.to_numpy())
        for bounds, radii in zip(serialized["bounds"], serialized["radii"])
    ]
    points = np.frombuffer(serialized["points"].as_buffer()).reshape(len(point_ids), -1)
    return _Cell(CoverTree(points, levels), point_ids, row_counts)


def _count_links(left: _Cell, right: _Cell, min_cosine: float) -> dict:
    """Return each linked ``point`` with its ``links`` count and local component (``joined``)."""
    offset = 0 if left is right else len(left.numbers)
    point_ids = np.r_[left.numbers[:offset], right.numbers]
    n_links = np.zeros(len(point_ids), np.int64)
    labels = point_ids.copy()
    for left_idx, right_idx in find_similar_groups(left.tree, right.tree, min_cosine):
        n_links[left_idx] += right.copies[right_idx].sum()
        n_links[right_idx + offset] += left.copies[left_idx].sum()
        group_labels = labels[np.r_[left_idx, right_idx + offset]]
        if group_labels.min() < group_labels.max():
            labels[np.isin(labels, group_labels)] = group_labels.min()
    return {
        "point": point_ids[n_links > 0],
        "links": n_links[n_links > 0],
        "joined": labels[n_links > 0],
    }
