"""Connected components of a graph given as an edge table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import lookup
from aislewise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with ``component``, the smallest node it can reach.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which contract every component
    to a star centred on its smallest node in a logarithmic number of iterations, even for a path graph.
    """
    current_edges = materialize(_canonicalize_edges(edges, "a", "b"))
    while not _has_converged(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    roots = current_edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    ).union(roots)


def local_connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with its smallest reachable node. ``edges`` has shape (2, num_edges)."""
    root = np.arange(num_nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        root = root[root]
    return root


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _find_min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min(edges.low).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour. A star's centre is a hot join key."""
    joined = lookup(
        edges, materialize(_find_min_neighbors(edges, "low")), ["low"], "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbors(edges, "high"), "high")
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("links")
    )
    return degrees.filter("points_down = 1 and links > 1").isEmpty()
