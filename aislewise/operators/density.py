"""Exact DBSCAN clustering (Ester et al. 1996) of 2D points, for multiple radii.

Points are deduplicated into distinct locations and bucketed into square grid cells whose diagonal is the
radius (Gunawan 2013). All points in a cell are neighbours, so a dense cell is core without any distance
checks, and clustering runs on cells. Only locations in sparse cells need a pairwise neighbour join.
"""

import math
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import fill_null
from aislewise.operators.components import (
    connected_components,
    local_connected_components,
)
from aislewise.operators.joins import lookup
from aislewise.operators.reshape import stack_columns
from aislewise.session import materialize

_LOCATION_KEYS = ["setting", "x", "y"]
_CELL_KEYS = ["setting", "column", "row"]
_NEIGHBOR_OFFSETS = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]
# Right, left, top and bottom come first: the extreme points in those directions define the bounding box.
_DIRECTIONS = [(1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (1, -1), (-1, 1), (-1, -1)]
_CELLS_PER_TILE_SIDE = 256
_SPLITS_PER_AXIS = 4


def dbscan_2d(
    df: DataFrame, key: str, x: str, y: str, radii: Mapping[int, float], min_points: int
) -> DataFrame:
    """Return ``role`` and ``cluster_id`` for each point and ``setting`` (a key of ``radii``).

    A point is 'core' if at least ``min_points`` points, including itself, are within the radius, otherwise
    'border' if a core point is within the radius, otherwise 'noise'. A cluster's ID is its smallest core
    key, and a border point takes the lowest cluster ID within the radius.
    """
    points = df.select(
        key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    cell_size = F.col("radius") / math.sqrt(2) * (1 - 1e-9)
    locations = materialize(
        points.groupBy("x", "y")
        .agg(F.count("*").alias("copies"), F.min(key).alias("first_key"))
        .select(
            "*",
            stack_columns(
                {setting: F.lit(radius) for setting, radius in radii.items()},
                "setting",
                "radius",
            ),
        )
        .withColumns(
            {
                "column": F.floor(F.col("x") / cell_size),
                "row": F.floor(F.col("y") / cell_size),
            }
        )
    )
    locations = materialize(_with_core_flag(locations, min_points))
    core_clusters = materialize(_with_cluster_ids(locations.filter("is_core")))

    border_clusters = (
        _join_neighbors(
            locations.filter(~F.col("is_core")), core_clusters, "cluster_id"
        )
        .groupBy(*_LOCATION_KEYS)
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    clusters = core_clusters.select(*border_clusters.columns).union(border_clusters)
    role = (
        F.when(F.col("is_core"), "core")
        .when(F.col("cluster_id").isNotNull(), "border")
        .otherwise("noise")
    )
    assignments = locations.join(clusters, _LOCATION_KEYS, "left").select(
        *_LOCATION_KEYS, role.alias("role"), "cluster_id"
    )
    return lookup(points, materialize(assignments), ["x", "y"]).select(
        "setting", key, "role", "cluster_id"
    )


def _with_core_flag(locations: DataFrame, min_points: int) -> DataFrame:
    """Add ``is_core``. Neighbours are counted only for locations in cells with fewer than ``min_points`` points."""
    sparse_cells = (
        locations.groupBy(*_CELL_KEYS)
        .agg(F.sum("copies").alias("points"))
        .filter(F.col("points") < min_points)
    )
    sparse_core_flags = (
        _join_neighbors(
            locations.join(sparse_cells, _CELL_KEYS, "left_semi"), locations, "copies"
        )
        .groupBy(*_LOCATION_KEYS)
        .agg((F.sum("copies") >= min_points).alias("is_core"))
    )
    return locations.join(sparse_core_flags, _LOCATION_KEYS, "left").withColumn(
        "is_core", fill_null("is_core", True)
    )


def _join_neighbors(
    locations: DataFrame, candidates: DataFrame, value_col: str
) -> DataFrame:
    """Join locations in sparse cells to the candidates within their radius, keeping each candidate's ``value_col``."""
    right = candidates.select(*_CELL_KEYS, F.struct("x", "y").alias("other"), value_col)
    left = _replicate_to_cells(
        locations.select(*_CELL_KEYS, "x", "y", "radius"), _NEIGHBOR_OFFSETS
    )
    return left.join(right, _CELL_KEYS).filter(
        _within_radius(F.struct("x", "y"), F.col("other"))
    )


def _with_cluster_ids(core_locations: DataFrame) -> DataFrame:
    """Add ``cluster_id`` to the core locations."""
    cells = materialize(
        core_locations.groupBy(*_CELL_KEYS, "radius").agg(
            F.min("first_key").alias("cell"), _outposts()
        )
    )
    cell_members = lookup(core_locations, cells.select(*_CELL_KEYS, "cell"), _CELL_KEYS)
    edges = _contract_tile_edges(_build_cell_edges(cells, cell_members))
    endpoints = {
        side: F.struct("setting", F.col(side).alias("cell")) for side in ("a", "b")
    }
    components = connected_components(edges.withColumns(endpoints))
    cell_labels = components.select(
        "node.*", F.col("component.cell").alias("smallest_cell")
    )
    labelled = lookup(cell_members, cell_labels, ["setting", "cell"], "left")
    return labelled.withColumn("cluster_id", F.coalesce("smallest_cell", "cell"))


def _build_cell_edges(cells: DataFrame, cell_members: DataFrame) -> DataFrame:
    """Return edges between cells ``a`` and ``b`` with core locations within the radius, at ``b``'s grid position.

    Comparing the extreme points of two cells resolves almost every pair. Unresolved cells are repeatedly
    subdivided into smaller boxes, pruning pairs whose bounding boxes are farther apart than the radius.
    """
    boxes = cells.withColumn("piece", F.xxhash64("setting", "cell"))
    locations = cell_members.select(
        "x", "y", F.xxhash64("setting", "cell").alias("piece")
    )
    left, right = (
        boxes.withColumnsRenamed(
            {"cell": side, "piece": f"{side}_piece", "outposts": f"{side}_outposts"}
        )
        for side in "ab"
    )
    pairs = _replicate_to_cells(
        left, [offset for offset in _NEIGHBOR_OFFSETS if offset > (0, 0)]
    ).join(right.drop("radius"), _CELL_KEYS)
    is_connected = F.exists(
        "a_outposts",
        lambda point_a: F.exists(
            "b_outposts", lambda point_b: _within_radius(point_a, point_b)
        ),
    )
    edge_cols, edge_dfs = [*_CELL_KEYS, "a", "b"], []
    while True:
        candidate_pairs = pairs.filter(_boxes_within_radius())
        pairs = materialize(
            candidate_pairs.select(
                *edge_cols, "radius", "a_piece", "b_piece", is_connected.alias("touch")
            )
        )
        edge_dfs.append(pairs.filter("touch").select(*edge_cols).distinct())
        pairs = materialize(pairs.join(edge_dfs[-1], edge_cols, "left_anti"))
        if pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        unresolved_boxes = pairs.select(
            F.explode(F.array("a_piece", "b_piece")).alias("piece")
        )
        locations = materialize(
            _subdivide_boxes(
                locations, boxes.join(unresolved_boxes, "piece", "left_semi")
            )
        )
        boxes = materialize(locations.groupBy("whole", "piece").agg(_outposts()))
        for side in "ab":
            child_boxes = boxes.toDF("whole", f"{side}_piece", f"{side}_outposts")
            pairs = (
                pairs.withColumnRenamed(f"{side}_piece", "whole")
                .join(child_boxes, "whole")
                .drop("whole")
            )


def _outposts() -> Column:
    extreme_points = [
        F.max_by(F.struct("x", "y"), F.col("x") * dx + F.col("y") * dy)
        for dx, dy in _DIRECTIONS
    ]
    return F.array(*extreme_points).alias("outposts")


def _axis_bounds(extreme_points_col: str, axis: str) -> tuple[Column, Column]:
    upper_index = 0 if axis == "x" else 2
    return (
        F.col(extreme_points_col)[upper_index + 1][axis],
        F.col(extreme_points_col)[upper_index][axis],
    )


def _boxes_within_radius() -> Column:
    bounds = [
        (_axis_bounds("a_outposts", axis), _axis_bounds("b_outposts", axis))
        for axis in "xy"
    ]
    dx, dy = (
        F.greatest(a_low - b_high, b_low - a_high, F.lit(0.0))
        for (a_low, a_high), (b_low, b_high) in bounds
    )
    return F.pow(dx, 2) + F.pow(dy, 2) <= F.pow("radius", 2)


def _subdivide_boxes(locations: DataFrame, boxes: DataFrame) -> DataFrame:
    """Bucket each box's locations into a grid over its bounds. This always separates its opposite extreme points."""
    bounds = {axis: _axis_bounds("outposts", axis) for axis in "xy"}
    grid_indices = [
        F.floor(_SPLITS_PER_AXIS * F.try_divide(F.col(axis) - low, high - low))
        for axis, (low, high) in bounds.items()
    ]
    joined = lookup(
        locations.select("x", "y", "piece"),
        boxes.select("piece", "outposts"),
        ["piece"],
    )
    return joined.select(
        "x",
        "y",
        F.col("piece").alias("whole"),
        F.xxhash64("piece", *grid_indices).alias("piece"),
    )


def _contract_tile_edges(edges: DataFrame) -> DataFrame:
    """Contract the edges in each square tile of cells to stars, reducing the global connected-components work."""

    def contract_to_stars(tile: pa.Table) -> pa.Table:
        cell_ids, endpoints = np.unique(
            [tile["a"].to_numpy(), tile["b"].to_numpy()], return_inverse=True
        )
        roots = local_connected_components(len(cell_ids), endpoints.reshape(2, -1))
        return pa.table(
            {
                "setting": pa.repeat(tile["setting"][0], len(cell_ids)),
                "a": cell_ids,
                "b": cell_ids[roots],
            }
        )

    tiled_edges = edges.withColumns(
        {
            axis: F.round(F.col(axis) / _CELLS_PER_TILE_SIDE)
            for axis in ("column", "row")
        }
    )
    return tiled_edges.groupBy(*_CELL_KEYS).applyInArrow(
        contract_to_stars, edges.select("setting", "a", "b").schema.toNullable()
    )


def _replicate_to_cells(df: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Replicate each row to the cells at the given offsets from its own cell."""
    offsets_sql = ", ".join(
        f"named_struct('across', {dx}, 'up', {dy})" for dx, dy in offsets
    )
    shifted_cols = {
        "column": F.col("column") + F.col("across"),
        "row": F.col("row") + F.col("up"),
    }
    return (
        df.selectExpr("*", f"inline(array({offsets_sql}))")
        .withColumns(shifted_cols)
        .drop("across", "up")
    )


def _within_radius(point_a: Column, point_b: Column) -> Column:
    return F.pow(point_a.x - point_b.x, 2) + F.pow(point_a.y - point_b.y, 2) <= F.pow(
        "radius", 2
    )
