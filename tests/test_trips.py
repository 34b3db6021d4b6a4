"""Tests for ride and shopping trip duration predictions."""

import numpy as np
import pytest

from aislewise.plans import trips
from aislewise.plans.trips import rides, sql
from aislewise.sources.outputs import Outputs
from tests.comparison import to_pandas, query_to_pandas


def assert_beats_mean_baseline(predictions, published_df):
    validation = predictions[predictions.role == "validate"]
    train_mean = predictions.duration[predictions.role == "train"].mean()
    assert (validation.prediction - validation.duration).abs().mean() < 0.5 * (
        train_mean - validation.duration
    ).abs().mean()
    assert predictions.duration.isna().equals(predictions.role == "score")
    assert np.isfinite(predictions.prediction).all()
    assert sorted(to_pandas(published_df).order_id) == sorted(
        predictions.order_id[predictions.role == "score"]
    )


def test_ride_duration_model_beats_mean_baseline(spark, data_dir, tmp_path):
    predictions = to_pandas(trips.ride_duration_model(spark, data_dir, str(tmp_path)))
    assert_beats_mean_baseline(
        predictions, Outputs(spark, str(tmp_path)).read_table("ride_predictions")
    )


def test_ride_nearest_neighbors_match_brute_force(spark, data_dir):
    positions_sql = (
        "(SELECT DISTINCT order_id, ride.* EXCLUDE (duration) FROM deliveries)"
    )
    all_rides = query_to_pandas(
        data_dir,
        f"FROM ({sql.RIDE_FEATURES}) JOIN {positions_sql} USING (order_id) ORDER BY order_id",
    )
    all_rides = all_rides.set_index("order_id")
    points = all_rides[[*rides.COORDINATE_LIMITS, *rides.TIME_FLAG_COLUMNS]]
    known_durations = all_rides.duration.dropna()
    neighbors_by_order = to_pandas(
        trips.ride_nearest_neighbors(spark, data_dir), "order_id", "place"
    ).groupby("order_id")
    assert neighbors_by_order.ngroups == len(all_rides) - len(known_durations)
    for order_id, neighbors in neighbors_by_order:
        distances = (
            (points.loc[known_durations.index] - points.loc[order_id]) ** 2
        ).sum(axis=1) ** 0.5
        assert neighbors.distance.tolist() == pytest.approx(
            distances.nsmallest(5).tolist()
        )
        assert np.allclose(
            neighbors.prediction, known_durations[neighbors.neighbor_id].mean()
        )
