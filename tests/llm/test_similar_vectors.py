from itertools import combinations

import numpy as np
import pytest

from lapledger.llm import cover_tree
from lapledger.llm.cover_tree import build_tree, find_similar_node_pairs
from lapledger.llm.similar_vectors import find_similar_vector_groups
from tests.llm.corpus import find_connected_components, table, with_conflicting_columns
from tests.rows import NAN, collect_sorted_rows, sort_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(n, dimensions, seed):
    """Generate unit vectors in six clusters, ranging from exact duplicates to outliers."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(6, dimensions))[rng.integers(6, size=n)]
    points += rng.choice([0, 1e-9, 0.05, 0.25, 2], (n, 1)) * rng.normal(
        size=points.shape
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, _ = build_tree(generate_clustered_vectors(500, 4, seed=1))
    for node in np.flatnonzero(tree.radius > 1e-5):
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        members = tree.points[tree.start[node] : tree.stop[node]]
        max_child_radius = 2 ** np.ceil(np.log2(tree.radius[node])) / 2
        assert (
            np.linalg.norm(members - members[0], axis=1).max()
            <= tree.radius[node] + 1e-7
        )
        assert tree.start[children[0]] == tree.start[node]
        assert (
            tree.sizes(children).sum() == len(members)
            and tree.radius[children].max() <= max_child_radius
        )
        assert all(
            np.linalg.norm(a - b) > max_child_radius
            for a, b in combinations(tree.centres(children), 2)
        )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(2, 0.999), (5, 0.93), (64, 0.93), (8, -0.2)]
)
def test_traversal_yields_each_similar_pair_once(dimensions, min_cosine):
    points = generate_clustered_vectors(900, dimensions, seed=2)
    (left, _), (right, _) = build_tree(points[:500]), build_tree(points[500:])
    for other in (left, right):
        pair_counts = np.zeros((500, len(other.points)), int)
        for nodes in find_similar_node_pairs(left, other, min_cosine):
            for a, b in zip(*nodes):
                pair_counts[
                    left.start[a] : left.stop[a], other.start[b] : other.stop[b]
                ] += 1
        assert (pair_counts == (left.points @ other.points.T >= min_cosine)).all()


@pytest.mark.parametrize("dimensions", [64, 768])
def test_pairs_near_threshold_are_compared_in_double_precision(dimensions):
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.normal(size=(1200, dimensions, 2))).Q
    cosines = 0.93 + rng.choice([-1e-12, 1e-12], (1200, 1))
    rotated = cosines * axes[..., 0] + np.sqrt(1 - cosines**2) * axes[..., 1]
    (left, left_order), (right, right_order) = build_tree(axes[..., 0]), build_tree(
        rotated
    )
    a, b = map(np.concatenate, zip(*find_similar_node_pairs(left, right, 0.93)))
    assert (left_order[left.start[a]] == right_order[right.start[b]]).all()
    assert sorted(left_order[left.start[a]]) == np.flatnonzero(cosines > 0.93).tolist()


def test_pruning_skips_most_distance_computations_in_low_dimensions(monkeypatch):
    tree, _ = build_tree(generate_clustered_vectors(3000, 3, seed=3))
    batch_sizes = []
    original_distance = cover_tree.distance
    monkeypatch.setattr(
        cover_tree,
        "distance",
        lambda x: batch_sizes.append(np.size(x)) or original_distance(x),
    )
    list(find_similar_node_pairs(tree, tree, 0.999))
    assert sum(batch_sizes) < 3000**2 / 10


def test_groups_across_many_blocks_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = generate_clustered_vectors(700, 6, 4)
    labels = rng.choice([0, 0, 1, 2], 700)
    ids = rng.permutation(700)
    adjacency = (points @ points.T >= 0.93) & (labels == labels[:, None])
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    scaled = points * rng.choice([1e-200, 1, 7, 1e200], (700, 1))
    vectors_df = table(
        spark, zip(ids.tolist(), scaled.tolist(), labels.tolist()), SCHEMA
    )
    assert collect_sorted_rows(
        find_similar_vector_groups(with_conflicting_columns(vectors_df), block_size=40)
    ) == sorted(
        (n, n_matches - 1, roots[n], roots[n] == n)
        for n, n_matches in zip(ids, adjacency.sum(axis=1))
    )


def test_invalid_rows_are_unmatched_and_duplicate_rows_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [float("inf"), 1.0],
    ]
    unmatched_rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)
    ]
    unmatched_rows += [(30, [1.0, 0], None), (31, [1.0, 0], None)]
    unmatched_rows += [(32, [1.0, 0, 0], 1), (None, [1.0, 0], 1)]
    rows = [(2, [1.0, 0], 1), (2, [1.0, 0], 1), (1, [3.0, 0.1], 1), *unmatched_rows]
    assert collect_sorted_rows(
        find_similar_vector_groups(table(spark, rows, SCHEMA))
    ) == sort_rows(
        [
            *[(2, 2, 1, False)] * 2,
            (1, 2, 1, True),
            *((n, 0, n, True) for n, *_ in unmatched_rows),
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_similar_vector_groups(table(spark, [], SCHEMA)).isEmpty()
