"""Connected components of a graph, each labelled by its minimum node id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from starcast.llm.steps import materialize_and_clean_shuffles
from starcast.operators.joins import join_dimensions


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller node.

    ``edges`` has the columns ``node`` and ``parent``, with ``parent < node``. In each iteration a
    node keeps only its minimum parent and jumps to that parent's parent, while its other parents
    are linked to the minimum. This halves path lengths without increasing the edge count. A root
    with very many nodes is distributed across tasks like any other hot key.
    """
    edges = materialize_and_clean_shuffles(edges.distinct())
    while True:
        min_parents = materialize_and_clean_shuffles(
            edges.groupBy("node").agg(F.min("parent").alias("root"))
        )
        if _is_star_forest(edges, min_parents):
            return min_parents
        grandparents = min_parents.toDF("parent", "grandparent")
        joined_df = join_dimensions(
            edges,
            {"parent": grandparents, "node": min_parents},
            row_id=["node", "parent"],
        )
        root = col("root")
        ancestor = coalesce("grandparent", "parent")
        is_min_parent = col("parent") == root
        next_edges = joined_df.select(
            when(is_min_parent, col("node"))
            .otherwise(greatest(root, ancestor))
            .alias("node"),
            least(root, ancestor).alias("parent"),
        )
        edges = materialize_and_clean_shuffles(
            next_edges.where(col("node") != col("parent")).distinct()
        )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges with an in-memory union-find and return each node's smallest reachable node."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _is_star_forest(edges: DataFrame, min_parents: DataFrame) -> bool:
    """Check whether every node has at most one parent and every parent is a root."""
    if edges.count() != min_parents.count():
        return False
    parents = min_parents.select(col("root").alias("node")).distinct()
    return parents.join(min_parents, "node", "left_semi").count() == 0
