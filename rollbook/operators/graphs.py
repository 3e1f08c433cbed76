"""Graph traversal to arbitrary depth in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, which truncates the lineage and lets a job
recover from executor loss without starting over.
"""

from pyspark.sql import DataFrame

from rollbook.operators.frames import project, union_by_name, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.session import materialize

_JUMPS_PER_PASS = 3


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Follow ``parent`` links to find each ``node``'s root (``origin``) and depth (``hops``).

    Both are null if the path leads to a cycle. Each parent must be null or itself a node. Uses
    pointer jumping, so each iteration multiplies the distance covered.
    """
    paths_df = materialize(
        project(
            edges_df,
            "node",
            target="coalesce(parent, node)",
            hops="IF(parent IS NULL, 0L, 1L)",
            arrived="parent IS NULL",
        )
    )
    # A path has a node at every depth up to its length, so once an iteration resolves no new
    # nodes, none of the remaining nodes can reach a root.
    pending_count = paths_df.filter("NOT arrived").count()
    previous_count = None
    while pending_count not in (0, previous_count):
        paths_df = materialize(
            union_by_name([paths_df.filter("arrived"), _jump_pointers(paths_df)])
        )
        pending_count, previous_count = (
            paths_df.filter("NOT arrived").count(),
            pending_count,
        )
    root_exprs = {
        "origin": "IF(arrived, target, NULL)",
        "hops": "IF(arrived, hops, NULL)",
    }
    return project(paths_df, "node", **root_exprs)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``smallest`` in its component, omitting the smallest itself.

    Edges are (``left``, ``right``) pairs. Alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). Neighbourhoods are aggregated to
    their minimum and never collected into lists.
    """
    links_df = project(
        edges_df, node="greatest(left, right)", smallest="least(left, right)"
    )
    links_df = materialize(links_df.filter("node <> smallest").distinct())
    while not _is_star_forest(links_df):
        links_df = materialize(_small_star(_large_star(links_df)))
    return links_df


def _jump_pointers(paths_df: DataFrame) -> DataFrame:
    next_df = project(
        paths_df, "node", next_target="target", next_hops="hops", next_arrived="arrived"
    )
    pending_df = paths_df.filter("NOT arrived")
    for _ in range(_JUMPS_PER_PASS):
        pending_df = project(
            lookup(pending_df, next_df, {"node": "target"}, "inner"),
            "node",
            target="next_target",
            hops="hops + next_hops",
            arrived="next_arrived",
        )
    return pending_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_by(edges_df, ["node"], lowest="min(smallest)")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df), {"node": "smallest"})
    return project(joined_df, "node", smallest="coalesce(lowest, smallest)")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df), ["node"], "inner")
    relinked_df = project(
        joined_df, node="IF(smallest = lowest, node, smallest)", smallest="lowest"
    )
    return relinked_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = project(
        edges_df, "stack(2, node, true, smallest, false) AS (vertex, larger)"
    )
    vertices_df = aggregate_by(
        endpoints_df, ["vertex"], unsettled="any(larger) AND count(*) > 1"
    )
    return vertices_df.filter("unsettled").isEmpty()
