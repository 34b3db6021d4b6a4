"""Tests for the multidimensional radius join and DBSCAN, checked against a full pairwise distance matrix."""

import numpy as np
import pyarrow as pa
import pytest

from aislewise.operators.dbscan import dbscan
from aislewise.operators.radius_join import RadiusJoin
from aislewise.plans.stores import store_trend_density_clusters
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import literal_table
from tests.comparison import (
    to_pandas,
    assert_same_rows,
    brute_force_clusters,
    collect_rows,
)


def generate_points(dimensions: int) -> np.ndarray:
    """Generate blobs, a long chain and background noise on an integer grid, with a third of all rows at one point."""
    rng = np.random.default_rng(dimensions)
    blobs = rng.integers(-20, 20, (5, 1, dimensions)) + rng.integers(
        -1, 2, (5, 40, dimensions)
    )
    chain = np.arange(30, 110)[:, None] * np.eye(dimensions, dtype=int)[-1]
    base_points = np.vstack([*blobs, chain, rng.integers(-25, 25, (60, dimensions))])
    return np.vstack([base_points, np.tile(base_points[0], (170, 1))]).astype(float)


@pytest.mark.parametrize("dimensions", [1, 8])
def test_clusters_and_neighbor_counts_match_brute_force(spark, dimensions):
    points = generate_points(dimensions)
    feature_cols = [f"x{i}" for i in range(dimensions)]
    ids = np.random.default_rng(0).permutation(len(points))
    radii = {30: 3.0, 5: 0.5, 20: 2.0}
    rows = [
        *zip(ids, *points.T),
        (-1, *[None] * dimensions),
        (-2, *[np.nan] * dimensions),
    ]
    df = literal_table(
        spark,
        rows,
        ", ".join(["id bigint", *[f"{column} double" for column in feature_cols]]),
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    expected = [
        (radius_id, key, int(is_neighbor.sum()), role, cluster)
        for radius_id, radius in radii.items()
        for (key, role, cluster), is_neighbor in zip(
            brute_force_clusters(ids, points, radius, 5), distances <= radius
        )
    ]
    assert {row[3] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(
        collect_rows(dbscan(df, "id", feature_cols, radii, 5, cell_points=24)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dbscan(
        literal_table(spark, [], "id bigint, x double"), "id", ["x"], {1: 1.0}, 3
    ).isEmpty()


def test_radius_join_bounds_tile_size_and_prunes_distant_pairs(spark):
    points = np.random.default_rng(1).uniform(0, 100, (3000, 3))
    join = RadiusJoin(
        literal_table(spark, zip(points), "point array<double>"),
        3,
        4.0,
        cell_points=100,
    )

    def summarize_tile(tile: pa.Table, distances: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "rows": [len(tile)],
                "met": [np.isfinite(distances).sum()],
                "near": [(distances <= 16).sum()],
            }
        )

    tile_stats = to_pandas(
        join.summarize(
            join.points, summarize_tile, "rows bigint, met bigint, near bigint"
        )
    )
    assert (
        tile_stats.rows.max() <= 200 and tile_stats.met.sum() < 0.1 * len(points) ** 2
    )
    assert (
        tile_stats.near.sum()
        == (np.linalg.norm(points[:, None] - points, axis=2) <= 4).sum()
    )


def test_report_counts_clusters_per_radius(spark, data_dir, tmp_path):
    stores = to_pandas(
        store_trend_density_clusters(spark, data_dir, str(tmp_path), min_stores=3)
    )
    report = to_pandas(
        Outputs(spark, str(tmp_path)).read_table("trend_cluster_counts"),
        "radius_tenths",
    )
    assert (
        report.clusters.tolist()
        == stores.groupby("radius_tenths").cluster_id.nunique().tolist()
    )
    assert len(report) == 12 and report.clusters.any()
