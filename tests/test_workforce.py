"""Tests for shopper models and store segmentation."""

import numpy as np
import pytest

from aislewise.models.clustering import bisecting_kmeans_segments
from aislewise.plans import shoppers, stores
from aislewise.plans.stores.sql import STORE_WAGE_PRESSURE
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import literal_table
from tests import made_up
from tests.comparison import (
    to_pandas,
    assert_same_rows,
    brute_force_clusters,
    pairwise_auc,
    collect_rows,
    query_to_pandas,
)


@pytest.fixture(scope="module")
def pressure(data_dir):
    return query_to_pandas(data_dir, STORE_WAGE_PRESSURE).pivot(
        index="store_id", columns="measure"
    )


def ward_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the within-cluster sum of squares for agglomerative clustering with Ward linkage."""
    centroids = points.copy()
    sizes = np.ones(len(points))
    cost = 0.0
    while len(sizes) > num_clusters:
        merge_costs = np.square(centroids[:, None] - centroids).sum(axis=2) / (
            1 / sizes[:, None] + 1 / sizes
        )
        np.fill_diagonal(merge_costs, np.inf)
        target, source = pair = list(
            np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        )
        centroids[target], sizes[target] = (
            np.average(centroids[pair], axis=0, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        centroids = np.delete(centroids, source, axis=0)
        sizes = np.delete(sizes, source)
        cost = cost + merge_costs.min()
    return cost


def test_signup_models_rank_vehicle_days_as_top_feature(spark, data_dir, tmp_path):
    predictions = to_pandas(
        shoppers.signup_conversion_model(
            spark, data_dir, str(tmp_path), strengths=(0.1, 10.0, 1e4)
        )
    )
    assert set(predictions.check_days) == {-1, 2, 9, 31}
    assert 23 in set(predictions.vehicle_age)
    holdout = predictions[predictions.held_out]
    for model in ("logistic", "forest"):
        assert pairwise_auc(holdout.converted, holdout[f"{model}_probability"]) > 0.85
        importance_df = Outputs(spark, str(tmp_path)).read_table(
            f"signup_{model}_importance"
        )
        assert importance_df.where("place = 1").first().feature == "vehicle_days"


def test_signup_models_handle_high_cardinality_channel(spark, tables, tmp_path):
    applicants = enumerate(
        tables["shoppers"] + tables["shoppers"][1:] + tables["shoppers"][2:]
    )
    shopper_rows = [
        row | {"shopper_id": index, "channel": f"campaign {index % 600}"}
        for index, row in applicants
    ]
    input_dir = made_up.write_tables(tmp_path / "tables", {"shoppers": shopper_rows})
    holdout = to_pandas(
        shoppers.signup_conversion_model(
            spark, input_dir, str(tmp_path), strengths=(1.0,)
        ).where("held_out")
    )
    for model in ("logistic", "forest"):
        assert pairwise_auc(holdout.converted, holdout[f"{model}_probability"]) > 0.85
        assert (
            Outputs(spark, str(tmp_path))
            .read_table(f"signup_{model}_importance")
            .count()
            > 500
        )


def test_incident_model_satisfies_poisson_score_equations(spark, data_dir):
    predictions = to_pandas(shoppers.incident_count_model(spark, data_dir)).merge(
        query_to_pandas(data_dir, "FROM shoppers")
    )
    assert predictions.expected_incidents.isna().equals(
        predictions.channel == "referral"
    )
    assert predictions.speed.equals(
        predictions.minutes_per_item.where(np.isfinite, 1.5).rename("speed")
    )
    train = predictions[
        predictions.is_training & predictions.expected_incidents.notna()
    ]
    residuals = train.incidents - train.expected_incidents
    for covariate in (
        1,
        train.speed,
        train.channel == "organic",
        train.channel == "paid",
    ):
        assert (residuals * covariate).sum() == pytest.approx(0, abs=1e-6)


def test_store_segments_have_low_variance_and_correct_profiles(
    spark, data_dir, pressure
):
    labels = (
        to_pandas(stores.store_pressure_segments(spark, data_dir), "store_id")
        .set_index("store_id")
        .segment
    )
    assert labels.index.equals(pressure.index)
    assert set(labels) == set(range(7))
    points = pressure["pressure"]
    within_segment_variance = (
        ((points - points.groupby(labels).transform("mean")) ** 2).mean().sum()
    )
    assert within_segment_variance < 0.25 * points.var().sum()
    assert within_segment_variance * len(points) <= 3 * ward_cost(points.to_numpy(), 7)

    profile = to_pandas(stores.store_segment_profile(spark, data_dir)).pivot(
        index="segment", columns="measure"
    )
    assert np.allclose(profile["share"], (pressure["trend"] > 1).groupby(labels).mean())
    assert (profile["all_worsening"] == (pressure["trend"] > 1).sum()).all(axis=None)


@pytest.mark.parametrize("distinct", [1, 5, 7])
def test_bisecting_kmeans_assigns_one_segment_per_distinct_point_up_to_k(
    spark, distinct
):
    points_df = literal_table(
        spark, [(0.1 * 9 ** (n % distinct),) for n in range(40)], "x double"
    )
    assignments = set(
        collect_rows(bisecting_kmeans_segments(points_df, ["x"], 7, seed=1))
    )
    assert sorted(segment for _, segment in assignments) == list(range(distinct))


def test_bisecting_kmeans_separates_outliers_from_two_large_clusters(spark):
    rng = np.random.default_rng(10)
    true_labels = np.repeat([0, 1, 2], [900, 600, 3])
    x = np.array([0, 10, 400])[true_labels] + rng.normal(size=len(true_labels))
    points_df = literal_table(spark, zip(true_labels, x), "planted bigint, x double")
    assignments_df = (
        bisecting_kmeans_segments(points_df, ["x"], 3, seed=1)
        .select("planted", "segment")
        .distinct()
    )
    assert [sorted(column) for column in zip(*collect_rows(assignments_df))] == [
        [0, 1, 2],
        [0, 1, 2],
    ]


def test_kmeans_converges_and_reports_inertia(spark, data_dir, pressure):
    solutions = to_pandas(stores.store_kmeans_sweep(spark, data_dir), "store_id")
    points = pressure["trend"].to_numpy()
    assert set(solutions.k) == {2, 3, 4, 5}
    for k, solution in solutions.groupby("k"):
        centroids = np.array(
            [points[solution.cluster == cluster].mean(axis=0) for cluster in range(k)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert solution.cluster.tolist() == squared_distances.argmin(axis=1).tolist()
        assert np.allclose(solution.inertia, squared_distances.min(axis=1).sum())


def test_store_density_clusters_match_brute_force(spark, data_dir, pressure):
    store_ids = pressure.index.to_numpy()
    points = pressure["pressure"][["staffing", "turnover"]].to_numpy()
    expected = [
        (n, *row)
        for n in (9, 18)
        for row in brute_force_clusters(store_ids, points, n / 10 + 1e-9, 4)
    ]
    assert {row[2] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(
        collect_rows(
            stores.store_density_clusters(spark, data_dir, (9, 18), min_stores=4)
        ),
        expected,
    )
