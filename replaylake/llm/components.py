"""Connected components: distributed over an edge DataFrame, or in memory for a small edge list within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.workspace import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each vertex of the ``(item, other)`` edges with the smallest vertex it is connected to, as ``component``.

    The smallest vertex of each component is omitted from the result.

    Each iteration moves both endpoints of every edge to their minimum neighbour and points each vertex at the minimum
    neighbour of its minimum neighbour, until only star graphs remain. Path lengths halve on every iteration, the edge
    count never grows, and the edges of high-degree vertices are aggregated before the shuffle.
    """
    edges_df = _canonicalize_edges(edges_df, F.col("item"), F.col("other"))
    while True:
        endpoints_df = edges_df.unionByName(
            edges_df.select(F.col("other").alias("item")), allowMissingColumns=True
        )
        vertices_df = endpoints_df.groupBy("item").agg(
            F.min("other").alias("lowest"), F.count("*").alias("degree")
        )
        parents_df = prepare_for_skew_join(vertices_df.filter("lowest IS NOT NULL"))
        if not parents_df.filter("degree > 1").count():
            return parents_df.selectExpr("item", "lowest AS component")
        joined_df = edges_df.join(parents_df, "item").join(
            parents_df.selectExpr("item AS other", "lowest AS beyond"), "other", "left"
        )
        edges_df = _canonicalize_edges(
            joined_df,
            F.expr("IF(other = lowest, item, lowest)"),
            F.coalesce("beyond", "other"),
        )


def _canonicalize_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented_df = edges_df.select(
        F.greatest(src, dst).alias("item"), F.least(src, dst).alias("other")
    )
    return checkpoint(oriented_df.filter("item > other").distinct())


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each vertex with the smallest vertex in its component, preserving connectivity with one edge per vertex."""
    vertices, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(vertices))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return vertices, vertices[parent]
