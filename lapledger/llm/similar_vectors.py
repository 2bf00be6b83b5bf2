"""Exact grouping of near-duplicate embeddings using dual-tree traversal of cover trees.

Vectors are sorted along a space-filling curve within each label and split into blocks of bounded
size, which spreads a skewed label across many tasks. Each block is indexed as a cover tree. A Spark
join handles the top of the traversal by pairing roots whose bounding balls are close enough, and
tasks then traverse each pair of trees. Edges are reported as counts and a spanning forest, never as
a full list of pairs.

Pruning depends on the data. If a label's vectors are spread evenly across many dimensions, no bound
can separate its blocks, and the cost for that label is quadratic in its size.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, posexplode

from lapledger.llm.arrays import (
    flatten_lists,
    lists_to_matrix,
    find_run_offsets,
    to_struct,
)
from lapledger.llm.batches import make_arrow_udf, flat_map
from lapledger.llm.components import connected_components, union_sets, with_component_id
from lapledger.llm.cover_tree import (
    SLACK,
    CoverTree,
    build_tree,
    distance,
    find_similar_node_pairs,
)
from lapledger.llm.frames import store, working_tables
from lapledger.llm.hashing import random_uint64
from lapledger.operators.joins import join_on

_VALID_VECTOR_SQL = """coalesce(
    vec_id IS NOT NULL AND label IS NOT NULL
    AND forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x != 0),
    false)"""

_TREE_SCHEMA = """label string, centre array<double>, reach double,
    body struct<vec_ids: array<long>, points: binary, radius: binary, nodes: binary>"""

_CURVE_AXES, _CURVE_BITS = 9, 7
_BLOCK_BYTES = 16 << 20


def find_similar_vector_groups(
    vectors: DataFrame, min_cosine: float = 0.93, block_size: int = 5000
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Two rows match if they have the same label and dimension and their cosine similarity, in double
    precision, is at least ``min_cosine``. ``component_id`` is the smallest id in the connected
    component, and that row is kept. A row matches nothing if its id or label is null, or its vector
    is null, empty, zero or has a null or non-finite element. Duplicate rows match each other, and
    rows that share an id share a component. Other columns are ignored; empty input gives an empty
    result.
    """
    vectors = vectors.selectExpr(
        "cast(vec_id AS long)", "cast(label AS string)", "embedding"
    )
    with working_tables(vectors.sparkSession) as save:
        trees = save(_build_block_trees(vectors.where(_VALID_VECTOR_SQL), block_size))
        matches = save(_traverse_tree_pairs(trees, min_cosine))
        components = connected_components(matches.select("vec_id", "root_id"), save)
        counts = matches.groupBy("tree", "place").agg(F.sum("n_links").alias("n_links"))
        valid_ids = trees.select(
            "tree", posexplode("body.vec_ids").alias("place", "vec_id")
        )
        degrees = valid_ids.join(counts, ["tree", "place"], "left").select(
            "vec_id", "n_links"
        )
        invalid_ids = vectors.where(f"NOT {_VALID_VECTOR_SQL}").select("vec_id")
        df = degrees.unionByName(invalid_ids, allowMissingColumns=True).fillna(
            {"n_links": 0}
        )
        df = with_component_id(df, "vec_id", components)
        return store(df.withColumn("kept", expr("vec_id <=> component_id")))


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = lists_to_matrix(embeddings).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_z_order_keys(embeddings: pa.Array) -> pa.Array:
    """Compute each vector's Z-order key from a few random projections."""
    dims = np.diff(flatten_lists(embeddings)[1])
    keys = np.zeros(len(embeddings), np.int64)
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        axes = random_uint64(dim * _CURVE_AXES, seed=0).view(np.int64).reshape(dim, -1)
        projected = np.tanh(
            _normalize_vectors(embeddings.take(rows)) @ (axes / 2.0**63)
        )
        quantized = (
            ((projected + 1) / 2 * ((1 << _CURVE_BITS) - 1)).round().astype(np.int64)
        )
        for bit in reversed(range(_CURVE_BITS)):
            for coords in quantized.T:
                keys[rows] = keys[rows] << 1 | coords >> bit & 1
    return pa.array(keys)


def _build_block_trees(vectors: DataFrame, block_size: int) -> DataFrame:
    """Return one row per block: its ``tree`` id, root bounding ball and serialized ``body``."""

    def build(
        vec_ids: pa.Array, labels: pa.Array, embeddings: pa.Array
    ) -> Iterator[pa.Array]:
        dims = np.diff(flatten_lists(embeddings)[1])
        for start, stop in pairwise(
            find_run_offsets(labels.to_numpy(zero_copy_only=False), dims)
        ):
            for rows in np.array_split(
                np.arange(start, stop), ceil((stop - start) / block_size)
            ):
                tree, order = build_tree(_normalize_vectors(embeddings.take(rows)))
                body = to_struct(
                    vec_ids=pa.array([vec_ids.to_numpy()[rows[order]]]),
                    points=pa.array([tree.points.tobytes()]),
                    radius=pa.array([tree.radius.tobytes()]),
                    nodes=pa.array([np.array(tree[2:], np.int64).tobytes()]),
                )
                centre = pa.array([tree.points[0]])
                label = labels[start : start + 1]
                yield to_struct(
                    label=label, centre=centre, reach=tree.radius[:1], body=body
                )

    z_order_key = make_arrow_udf(lambda: _compute_z_order_keys, "long")("embedding")
    sort_cols = ["label", F.size("embedding"), "position", "vec_id"]
    sorted_df = vectors.withColumn("position", z_order_key).repartitionByRange(
        *sort_cols
    )
    sorted_df = sorted_df.sortWithinPartitions(*sort_cols).drop("position")
    trees = flat_map(sorted_df, build, _TREE_SCHEMA, _BLOCK_BYTES)
    return trees.withColumn("tree", monotonically_increasing_id())


def _find_candidate_tree_pairs(trees: DataFrame, min_cosine: float) -> DataFrame:
    """Return the ``tree, other`` pairs that cannot be pruned by their root bounding balls."""
    roots = trees.select(
        "label", F.size("centre").alias("length"), "tree", "centre", "reach"
    )
    other_roots = roots.toDF("label", "length", "other", "other_centre", "other_reach")
    sq_diffs = "zip_with(centre, other_centre, (a, b) -> (a - b) * (a - b))"
    min_distance = f"sqrt(aggregate({sq_diffs}, 0d, (total, x) -> total + x)) - reach - other_reach"
    condition = (
        f"tree <= other AND {min_distance} <= {float(distance(min_cosine)) + SLACK}"
    )
    return join_on(roots, other_roots, ["label", "length"], where=condition).select(
        "tree", "other"
    )


def _deserialize_tree(body: pa.StructScalar) -> tuple[np.ndarray, CoverTree]:
    vec_ids = body["vec_ids"].values.to_numpy()
    points = np.frombuffer(body["points"].as_py()).reshape(len(vec_ids), -1)
    nodes = np.frombuffer(body["nodes"].as_py(), np.int64).reshape(4, -1)
    return vec_ids, CoverTree(points, np.frombuffer(body["radius"].as_py()), *nodes)


def _link_points(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's edge count to the other tree and the lowest index in its component.

    The right tree's point indices follow the left tree's, unless both are the same tree.
    """
    offset = 0 if left is right else len(left.points)
    size = offset + len(right.points)
    deltas = np.zeros(size + 1, np.int64)
    roots = np.arange(size)
    run_ends = np.arange(size)
    for a, b in find_similar_node_pairs(left, right, min_cosine):
        ranges = [(left.start[a], left.stop[a], right.sizes(b))]
        if offset:
            ranges.append(
                (offset + right.start[b], offset + right.stop[b], left.sizes(a))
            )
        for starts, stops, n_matches in ranges:
            np.add.at(deltas, starts, n_matches)
            np.add.at(deltas, stops, -n_matches)
            np.maximum.at(run_ends, starts, stops - 1)
        roots = union_sets(roots, left.start[a], offset + right.start[b])
    # A matched node's points are all connected via the other node, so union adjacent points.
    chained = np.flatnonzero(np.maximum.accumulate(run_ends) > np.arange(size))
    return np.cumsum(deltas[:-1]) - (left is right), union_sets(
        roots, chained, chained + 1
    )


def _traverse_tree_pairs(trees: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``tree, place, vec_id, n_links, root_id`` per tree pair and matched point."""

    def traverse(*columns: pa.Array) -> Iterator[pa.StructArray]:
        for tree_id, other_id, body, other_body in zip(*columns):
            bodies_by_id = {tree_id.as_py(): body, other_id.as_py(): other_body}
            id_arrays, cover_trees = zip(*map(_deserialize_tree, bodies_by_id.values()))
            n_links, roots = _link_points(cover_trees[0], cover_trees[-1], min_cosine)
            vec_ids = np.concatenate(id_arrays)
            min_ids = vec_ids.copy()
            np.minimum.at(min_ids, roots, vec_ids)
            yield to_struct(
                tree=np.repeat(list(bodies_by_id), list(map(len, id_arrays))),
                place=np.concatenate([np.arange(len(ids)) for ids in id_arrays]),
                vec_id=vec_ids,
                n_links=n_links,
                root_id=min_ids[roots],
            ).filter(n_links > 0)

    bodies = trees.select("tree", "body")
    pairs = join_on(_find_candidate_tree_pairs(trees, min_cosine), bodies, ["tree"])
    pairs = join_on(pairs, bodies.toDF("other", "other_body"), ["other"])
    return flat_map(
        pairs,
        traverse,
        "tree long, place long, vec_id long, n_links long, root_id long",
    )
