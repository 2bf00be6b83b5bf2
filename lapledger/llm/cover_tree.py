"""Cover trees over unit vectors, with a dual-tree traversal to find all pairs within a distance.

A node's children cover its points with balls of at most half the radius, whose centres lie further
apart than that radius. The first child keeps its parent's centre, so the levels are nested. On the
unit sphere, the Euclidean distance between two vectors is ``sqrt(2 - 2 * cosine)``.
"""

from collections.abc import Iterator
from itertools import pairwise, product
from math import isqrt
from typing import NamedTuple

import numpy as np

from lapledger.llm.arrays import concat_ranges, find_run_offsets, slices_by_weight

# Tolerance for distance bounds: each distance derived from a cosine can be off by about 1e-8.
SLACK = 1e-6

_MATRIX_PAIRS = 1 << 18
_GATHERED_PAIRS = 1 << 12
_FEW_POINTS = 16


class CoverTree(NamedTuple):
    """Array-backed cover tree: ``points`` in tree order, plus per-node arrays with the root first.

    A node covers ``points[start:stop]`` and is centred on the first of them. Its ``radius`` is the
    distance to the furthest. A leaf has one point and is treated as its own only child.
    """

    points: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.start[nodes]]

    def sizes(self, nodes: np.ndarray) -> np.ndarray:
        return self.stop[nodes] - self.start[nodes]

    def opened(self, node: int, limit: float) -> np.ndarray:
        """Return a node's children, recursively expanding the sparse ones.

        A node is sparse if it has few points and a radius over ``limit``. Such nodes are rarely
        pruned, and pruning them saves little work.
        """
        frontier, descendants = np.array([node]), []
        while len(frontier):
            nodes = concat_ranges(self.first_child[frontier], self.n_children[frontier])
            is_sparse = (self.radius[nodes] > limit) & (
                self.sizes(nodes) <= _FEW_POINTS
            )
            descendants.append(nodes[~is_sparse])
            frontier = nodes[is_sparse]
        return np.concatenate(descendants)


def distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``, or make it a new centre."""
    assignments = np.full(len(points), -1)
    unassigned = np.ones(len(points), bool)
    for start in range(0, len(points), 128):
        batch = start + np.flatnonzero(unassigned[start : start + 128])
        for point, in_radius in zip(
            batch, points[batch] @ points.T >= 1 - radius**2 / 2
        ):
            if unassigned[point]:
                in_radius[point] = True
                covered = np.flatnonzero(in_radius & unassigned)
                assignments[covered], unassigned[covered] = point, False
    return assignments


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree from one or more unit vectors; return it with the point permutation."""
    order = np.arange(len(points))
    spans = [(0, len(points))]
    nodes = []
    for node_id, (start, stop) in enumerate(spans):
        if stop - start == 1:
            nodes.append((0.0, start, stop, node_id, 1))
            continue
        members = points[order[start:stop]]
        radius = distance((members @ members[0]).min())
        if radius > 2 * SLACK:
            # Skip levels at which the node would be its own only child.
            assignments = _assign_centres(
                members, 2 ** np.floor(np.log2(radius - SLACK))
            )
        else:
            assignments = np.arange(len(members))
        by_centre = np.argsort(assignments, kind="stable")
        order[start:stop] = order[start:stop][by_centre]
        child_offsets = (start + find_run_offsets(assignments[by_centre])).tolist()
        nodes.append((radius, start, stop, len(spans), len(child_offsets) - 1))
        spans.extend(pairwise(child_offsets))
    return CoverTree(points[order], *map(np.array, zip(*nodes))), order


def _filter_close_node_pairs(
    left: CoverTree,
    right: CoverTree,
    rows: np.ndarray,
    columns: np.ndarray,
    limit: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs from two large node lists whose balls are within ``limit``, with their cosines.

    Let ``u`` be the limit plus one radius and ``v`` the other radius. Two balls are in range if
    ``cosine + (u + v) ** 2 / 2 - 1`` is non-negative, which is a dot product of the centres
    augmented with three extra components. A single-precision pass with a rounding tolerance prunes
    most nodes, and the remaining candidates are verified in double precision.
    """
    u = limit + left.radius[rows]
    v = right.radius[columns]
    lhs = np.column_stack([left.centres(rows), u, u**2 / 2 - 1, np.ones_like(u)])
    rhs = np.column_stack([right.centres(columns), v, np.ones_like(v), v**2 / 2])
    lhs = lhs.astype(np.float32)
    rhs = rhs.astype(np.float32)
    tolerance = (
        (lhs.shape[1] + 2)
        * np.finfo(np.float32).eps
        * (2 + (u.max() + v.max()) ** 2 / 2)
    )
    tile_size = isqrt(_MATRIX_PAIRS)
    for row, col in product(
        range(0, len(rows), tile_size), range(0, len(columns), tile_size)
    ):
        candidates = lhs[row : row + tile_size] @ rhs[
            col : col + tile_size
        ].T >= np.float32(-tolerance)
        if candidates.any():
            a = rows[row : row + tile_size][candidates.any(axis=1)]
            b = columns[col : col + tile_size][candidates.any(axis=0)]
            cosines = left.centres(a) @ right.centres(b).T
            i, j = np.nonzero(
                distance(cosines) - right.radius[b] <= limit + left.radius[a, None]
            )
            yield a[i], b[j], cosines[i, j]


def _find_close_child_pairs(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray, limit: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield child pairs of ``a`` and ``b`` whose balls are within ``limit``, with their cosines."""
    n_pairs = left.n_children[a] * right.n_children[b]
    high_fanout = n_pairs > _GATHERED_PAIRS // 16
    for left_parent, right_parent in zip(a[high_fanout], b[high_fanout]):
        rows = left.opened(left_parent, limit)
        columns = right.opened(right_parent, limit)
        yield from _filter_close_node_pairs(left, right, rows, columns, limit)
    a = a[~high_fanout]
    b = b[~high_fanout]
    n_pairs = n_pairs[~high_fanout]
    for batch in slices_by_weight(n_pairs, _GATHERED_PAIRS):
        left_parent = np.repeat(a[batch], n_pairs[batch])
        right_parent = np.repeat(b[batch], n_pairs[batch])
        i, j = np.divmod(
            concat_ranges(0, n_pairs[batch]), right.n_children[right_parent]
        )
        i = left.first_child[left_parent] + i
        j = right.first_child[right_parent] + j
        cosines = np.einsum("ij,ij->i", left.centres(i), right.centres(j))
        is_close = distance(cosines) <= limit + left.radius[i] + right.radius[j]
        yield i[is_close], j[is_close], cosines[is_close]


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs whose point pairs all have similarity of at least ``min_cosine``.

    The output covers every matching point pair exactly once, including self-pairs when the same
    tree is passed twice. Using the covering radii as bounds, a node pair is pruned if its minimum
    distance exceeds the threshold, and accepted outright if its maximum distance is within it.
    """
    limit = distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [_find_close_child_pairs(left, right, root, root, limit + SLACK)]
    while stack:
        if (batch := next(stack[-1], None)) is None:
            stack.pop()
            continue
        a, b, cosines = batch
        are_leaves = (left.sizes(a) == 1) & (right.sizes(b) == 1)
        similar = (cosines >= min_cosine) | ((a == b) & (left is right))
        max_distance = distance(cosines) + left.radius[a] + right.radius[b]
        accepted = np.where(are_leaves, similar, max_distance <= limit - SLACK)
        if accepted.any():
            yield a[accepted], b[accepted]
        if (undecided := ~accepted & ~are_leaves).any():
            stack.append(
                _find_close_child_pairs(
                    left, right, a[undecided], b[undecided], limit + SLACK
                )
            )
