"""Connected components for distributed graphs, and in-memory union-find for use within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit

from lapledger.llm.frames import save_with_total
from lapledger.operators.joins import join_on
from lapledger.sources.scratch import Materializer


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``node, component_id`` for each non-root node; the id is the component's minimum node.

    ``edges_df`` has two integer columns. Each iteration makes a node's smallest neighbour its
    parent, applies pointer jumping, and moves the node's other edges to the parents. Path lengths
    halve and the edge count never grows, so a high-degree node costs no more than a hot join key.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    edges_df, changed_count = save_with_total(
        materialize, edges_df.where("node > other"), lit(1)
    )
    while changed_count:
        edges_df, changed_count = save_with_total(
            materialize, _contract_edges(edges_df), col("moved").cast("long")
        )
    return edges_df.groupBy("node").agg(F.min("other").alias("component_id"))


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    parents_df = edges_df.groupBy("node").agg(F.min("other").alias("hook"))
    joined_df = join_on(edges_df.select("node", "other"), parents_df, ["node"])
    joined_df = join_on(
        joined_df, parents_df.toDF("other", "other_hook"), ["other"], "left"
    )
    src = expr("if(other = hook, node, hook)")
    dst = coalesce("other_hook", "other")
    return joined_df.where(src != dst).select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("other"),
        expr("other != hook OR other_hook IS NOT NULL").alias("moved"),
    )


def with_component_id(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Add ``component_id``, defaulting to the row's own id if no smaller node is reachable."""
    joined_df = join_on(
        df, components_df.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined_df.withColumn("component_id", coalesce("component_id", node_col))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets connected by each edge. ``roots`` maps each element to its set's minimum."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
