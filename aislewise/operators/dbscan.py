"""Exact DBSCAN clustering (Ester et al. 1996) in any number of dimensions, for multiple radii at once.

Points are deduplicated into distinct locations. One pass over the tiles of a radius join counts neighbours,
and a second connects core locations. For 2D data, ``density`` is faster if neighbour counts are not needed.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import all_of, finite, fill_null, vector
from aislewise.operators.components import (
    connected_components,
    local_connected_components,
)
from aislewise.operators.joins import lookup
from aislewise.operators.radius_join import RadiusJoin
from aislewise.session import materialize

# ``spot`` identifies a location by its smallest point key; ``rank`` is the radius's index in ascending order.
_LOCATION_KEYS = ["rank", "spot"]


def dbscan(
    df: DataFrame,
    key: str,
    coordinate_cols: Sequence[str],
    radii: Mapping[int, float],
    min_points: int,
    cell_points: int = 512,
) -> DataFrame:
    """Return ``neighbors``, ``role`` and ``cluster_id`` for each point and ``setting`` (a key of ``radii``).

    ``neighbors`` counts the points within the radius, including the point itself. A point is 'core' if it
    has at least ``min_points`` neighbours, otherwise 'border' if one of them is core, otherwise 'noise'.
    ``key`` must be a unique integer. A cluster's ID is its smallest core ``key``, and a border point takes
    the lowest cluster ID within the radius. Rows with a missing coordinate are dropped.
    """
    settings = sorted(radii, key=radii.get)
    squared_radii = [radii[setting] ** 2 for setting in settings]
    points = df.filter(
        all_of(finite(axis).isNotNull() for axis in coordinate_cols)
    ).select(key, vector(coordinate_cols).alias("point"))
    locations = points.groupBy("point").agg(
        F.min(key).cast("bigint").alias("spot"), F.count("*").alias("copies")
    )
    radius_join = RadiusJoin(
        locations, len(coordinate_cols), max(radii.values()), cell_points
    )

    neighbor_counts = materialize(_count_neighbors(radius_join, squared_radii))
    is_core = F.col("neighbors") >= min_points
    clusters = _assign_clusters(
        radius_join, neighbor_counts.filter(is_core), squared_radii
    )
    cluster_id = F.coalesce("cluster_id", F.when(is_core, F.col("spot")))
    role = (
        F.when(is_core, "core")
        .when(cluster_id.isNotNull(), "border")
        .otherwise("noise")
    )
    columns = {
        "setting": F.lit(settings)[F.col("rank")],
        "role": role,
        "cluster_id": cluster_id,
    }
    labelled = neighbor_counts.join(clusters, _LOCATION_KEYS, "left").withColumns(
        columns
    )
    assignments = materialize(
        labelled.join(radius_join.points.select("spot", "point"), "spot")
    )
    return lookup(points, assignments, ["point"]).select(
        "setting", key, "neighbors", "role", "cluster_id"
    )


def _count_neighbors(
    radius_join: RadiusJoin, squared_radii: Sequence[float]
) -> DataFrame:
    def count_in_tile(tile: pa.Table, squared_distances: np.ndarray) -> pa.Table:
        counts = np.array(
            [
                np.einsum(
                    "ij,j",
                    squared_distances <= squared_radius,
                    tile["copies"].to_numpy(),
                )
                for squared_radius in squared_radii
            ]
        )
        rank, row = np.nonzero(counts)
        return pa.table(
            {
                "rank": rank.astype(np.int32),
                "spot": tile["spot"].take(row),
                "found": counts[rank, row],
            }
        )

    partial_counts = radius_join.summarize(
        radius_join.points, count_in_tile, "rank int, spot bigint, found bigint"
    )
    return partial_counts.groupBy(*_LOCATION_KEYS).agg(
        F.sum("found").alias("neighbors")
    )


def _assign_clusters(
    radius_join: RadiusJoin, core_locations: DataFrame, squared_radii: Sequence[float]
) -> DataFrame:
    """Return the ``cluster_id`` of every location with a core location other than itself within the radius."""

    def build_tile_edges(tile: pa.Table, squared_distances: np.ndarray) -> pa.Table:
        """Link each location to the ``root`` of every tile-local component of core locations within its radius."""
        location_ids = tile["spot"].to_numpy()
        min_core_rank = tile["core_from"].to_numpy()
        edge_tables = []
        for rank, squared_radius in enumerate(squared_radii):
            is_core = min_core_rank <= rank
            pairs = np.array(
                np.nonzero((squared_distances <= squared_radius) & is_core)
            )
            roots = local_connected_components(len(tile), pairs[:, is_core[pairs[0]]])
            row, root = np.divmod(
                np.unique(pairs[0] * len(tile) + roots[pairs[1]]), len(tile)
            )
            ranks = np.full(len(row), rank, np.int32)
            edge_tables.append(
                pa.table(
                    {
                        "rank": ranks,
                        "spot": location_ids[row],
                        "core": is_core[row],
                        "root": location_ids[root],
                    }
                )
            )
        return pa.concat_tables(edge_tables)

    min_core_ranks = core_locations.groupBy("spot").agg(
        F.min("rank").alias("core_from")
    )
    locations = radius_join.points.join(min_core_ranks, "spot", "left").withColumn(
        "core_from", fill_null("core_from", len(squared_radii))
    )
    tile_edges = radius_join.summarize(
        locations, build_tile_edges, "rank int, spot bigint, core boolean, root bigint"
    )
    edges = materialize(tile_edges.filter("spot != root").distinct())
    endpoints = {
        "a": F.struct(*_LOCATION_KEYS),
        "b": F.struct("rank", F.col("root").alias("spot")),
    }
    core_clusters = connected_components(
        edges.filter("core").withColumns(endpoints)
    ).select("node.*", "component.spot")
    border_edges = edges.filter("not core").join(
        core_clusters.toDF("rank", "root", "cluster_id"), ["rank", "root"], "left"
    )
    border_clusters = border_edges.groupBy(*_LOCATION_KEYS).agg(
        F.min(F.coalesce("cluster_id", "root"))
    )
    return core_clusters.toDF(*_LOCATION_KEYS, "cluster_id").union(border_clusters)
