"""Cover tree construction and dual-tree traversal for bounded sets of unit vectors.

Each level covers the points with balls of half the radius of the level above, and a node shares its
centre with its first child (Beygelzimer, Kakade and Langford, 2006). Points are stored in
depth-first order, so a node is a contiguous range of points that begins with its centre.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Distances computed from cosines have an error of up to 1e-7, so bound checks need this tolerance.
MARGIN = 1e-6
_CHUNK_ROWS = 256


class Level(NamedTuple):
    """Node i holds points ``bounds[i]:bounds[i + 1]``, all within ``radii[i]`` of the first."""

    bounds: np.ndarray
    radii: np.ndarray


class CoverTree(NamedTuple):
    """A cover tree's points and its levels, from the root down to single-point leaves."""

    points: np.ndarray
    levels: list[Level]

    def level(self, depth: int) -> Level:
        """Return the level at ``depth``, clamped to the leaf level."""
        return self.levels[min(depth, len(self.levels) - 1)]

    def members(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points in ``nodes`` at ``depth``."""
        bounds = self.level(depth).bounds
        return _concat_ranges(bounds[nodes], bounds[nodes + 1])

    def children(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the children of ``nodes`` at ``depth``."""
        bounds = self.level(depth).bounds
        child_bounds = self.level(depth + 1).bounds
        return _concat_ranges(
            child_bounds.searchsorted(bounds[nodes]),
            child_bounds.searchsorted(bounds[nodes + 1]),
        )


def cosine_to_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree from non-empty ``points`` and return it with their storage order."""
    nodes, levels, radius = [np.arange(len(points))], [], None
    while True:
        order = np.concatenate(nodes)
        sizes = [len(node) for node in nodes]
        bounds = np.r_[0, np.cumsum(sizes)]
        centres = np.repeat(order[bounds[:-1]], sizes)
        distances = np.linalg.norm(points[order] - points[centres], axis=1)
        levels.append(Level(bounds, np.maximum.reduceat(distances, bounds[:-1])))
        if len(nodes) == len(points):
            return CoverTree(points[order], levels), order
        radius = (radius or distances.max()) / 2
        nodes = [child for node in nodes for child in _split_node(points, node, radius)]


def find_similar_groups(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of left and right point indices in which every left-right pair is similar.

    Every pair with similarity of at least ``min_cosine`` is in exactly one group. A node pair is
    pruned if its lower distance bound exceeds the threshold, and yielded whole if its upper bound
    is within it. In a self-join (``left is right``), a pair appears only with its lower index on
    the left.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, int)
    stack = [(0, root, root)]
    while stack:
        depth, siblings, right_nodes = stack.pop()
        (left_bounds, left_radii), (right_bounds, right_radii) = left.level(
            depth
        ), right.level(depth)
        left_nodes = siblings[:_CHUNK_ROWS]
        siblings = siblings[_CHUNK_ROWS:]
        if len(siblings):
            stack.append((depth, siblings, right_nodes))
        left_is_leaf = left_bounds[left_nodes + 1] - left_bounds[left_nodes] == 1
        right_is_leaf = right_bounds[right_nodes + 1] - right_bounds[right_nodes] == 1
        cosines = (
            left.points[left_bounds[left_nodes]]
            @ right.points[right_bounds[right_nodes]].T
        )
        if left is right:
            cosines[right_nodes < (left_nodes + left_is_leaf)[:, None]] = -np.inf
        max_radius_sums = left_radii[left_nodes] + right_radii[right_nodes].max()
        for row in np.flatnonzero(
            cosine_to_distance(cosines.max(1)) - max_radius_sums
            <= max_distance + MARGIN
        ):
            node = left_nodes[row : row + 1]
            distances = cosine_to_distance(cosines[row])
            radius_sums = left_radii[node] + right_radii[right_nodes]
            both_leaves = left_is_leaf[row] & right_is_leaf
            is_match = np.where(
                both_leaves,
                cosines[row] >= min_cosine,
                distances + radius_sums < max_distance - MARGIN,
            )
            if left is right:
                is_match[right_nodes == node] = False
            should_descend = (
                ~is_match
                & ~both_leaves
                & (distances - radius_sums <= max_distance + MARGIN)
            )
            if is_match.any():
                yield left.members(depth, node), right.members(
                    depth, right_nodes[is_match]
                )
            if should_descend.any():
                children = left.children(depth, node), right.children(
                    depth, right_nodes[should_descend]
                )
                stack.append((depth + 1, *children))


def _split_node(
    points: np.ndarray, node: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Split a node greedily into balls of ``radius`` with centres more than ``radius`` apart."""
    if len(node) == 1 or radius < MARGIN:
        yield from node[:, None]
        return
    members = points[node]
    unassigned = np.ones(len(node), bool)
    for centre in range(len(node)):
        if unassigned[centre]:
            within_radius = members[centre:] @ members[centre] >= 1 - radius**2 / 2
            ball = centre + np.flatnonzero(within_radius & unassigned[centre:])
            unassigned[ball] = False
            yield node[ball]


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
