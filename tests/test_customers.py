"""Tests for the retention and pickup models."""

import numpy as np
import pytest

from aislewise.plans import pickup, retention
from aislewise.plans.retention import sql
from aislewise.plans.retention.impact import FEATURES
from aislewise.sources.outputs import Outputs
from tests.comparison import to_pandas, pairwise_auc, query_to_pandas


def test_visit_regression_matches_direct_least_squares(spark, data_dir):
    users = query_to_pandas(
        data_dir,
        f"""
        FROM ({sql.RETENTION_ACTIVITY_FEATURES}) JOIN ({sql.RETENTION_EXPOSURE_FEATURES}) USING (user_id)
        JOIN ({sql.RETENTION_ACCOUNT_FEATURES}) USING (user_id) JOIN ({sql.RETENTION_COHORT_LABELS}) USING (user_id)
        WHERE type_last = 'paid_express' AND unconverted_per_visit IS NOT NULL
        """,
    )
    x = users[list(FEATURES)]
    y = users.label_visits - users.visit_days
    design = np.c_[np.ones(len(x)), (x - x.mean()) / x.std()]
    coefficients, (rss,), *_ = np.linalg.lstsq(design, y)
    standard_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(x) - 10)
    )

    terms = to_pandas(retention.visit_change_regression(spark, data_dir)).set_index(
        "term"
    )
    assert terms.index.tolist() == ["intercept", *FEATURES]
    assert set(terms.users) == {len(users)}
    assert terms.coefficient.tolist() == pytest.approx(coefficients)
    assert terms.t_value.tolist() == pytest.approx(coefficients / standard_errors)
    assert terms.r2.iloc[0] == pytest.approx(1 - rss / len(y) / y.var(ddof=0))
    assert terms.p_value["unconverted_per_visit"] < 1e-6


def test_higher_exposure_reduces_visits_linearly(spark, data_dir):
    scenarios = to_pandas(retention.lost_demand_visit_impact(spark, data_dir))
    perturbed = scenarios[scenarios.step > 0]
    holdout = scenarios[(scenarios.step == 0) & scenarios.held_out]
    slopes = perturbed.change_per_visit * perturbed.visit_days / perturbed.delta
    assert slopes.min() == pytest.approx(slopes.max())
    assert slopes.max() < -5
    assert (
        (holdout.prediction - holdout.label) ** 2
    ).mean() < 0.8 * holdout.label.var()


def test_exposure_reduces_holdout_mse_and_report_ranks_coefficients(
    spark, data_dir, tmp_path
):
    users = to_pandas(
        retention.visit_model_exposure_ablation(spark, data_dir, str(tmp_path))
    )
    training = users[~users.held_out]
    holdout = users[users.held_out]
    assert training[
        ["prediction_with", "prediction_without"]
    ].mean().tolist() == pytest.approx([training.label.mean()] * 2)
    gain = (
        (holdout.prediction_without - holdout.label) ** 2
        - (holdout.prediction_with - holdout.label) ** 2
    ).mean()
    assert gain > 0 and np.allclose(users.mse_gain, gain)
    report = (
        Outputs(spark, str(tmp_path))
        .read_table("ablation_coefficients")
        .where("model = 'with' and place > 0")
    )
    assert to_pandas(report, "place").coefficient.is_monotonic_decreasing


def test_higher_exposure_increases_churn(spark, data_dir, tmp_path):
    extracts = (f"{data_dir}/visits.parquet",)
    scenarios = to_pandas(
        retention.lost_demand_churn_impact(
            spark, data_dir, str(tmp_path), extracts=extracts
        )
    )
    holdout = scenarios[(scenarios.step == 0) & scenarios.held_out]
    assert pairwise_auc(holdout.churned, holdout.probability) > 0.75
    is_saturated = scenarios.groupby("user_id").probability.transform("min") == 1
    assert (scenarios.change > 0).equals((scenarios.step > 0) & ~is_saturated)
    sensitivity = to_pandas(
        Outputs(spark, str(tmp_path)).read_table("churn_sensitivity"), "delta"
    )
    assert np.allclose(
        sensitivity.mean_probability,
        scenarios[scenarios.held_out].groupby("step").probability.mean(),
    )


def test_split_is_stratified_and_scaled_with_training_statistics(spark, data_dir):
    users = to_pandas(retention.retention_split_and_scale(spark, data_dir))
    for _, group in users.groupby("churned"):
        assert group.held_out.sum() == (len(group) + 5) // 10
    train_days = users.visit_days[~users.held_out]
    train_interval = users.visit_interval[~users.held_out]
    assert np.allclose(
        users.visit_days_z, (users.visit_days - train_days.mean()) / train_days.std()
    )
    assert np.allclose(
        users.visit_interval_unit,
        (users.visit_interval - train_interval.min()) / np.ptp(train_interval),
    )


@pytest.mark.parametrize(
    ("job", "label", "sessions"),
    [
        (pickup.pickup_precheckout_lost_demand, "reached_checkout", "true"),
        (pickup.pickup_checkout_lost_demand, "placed_order", "reached_checkout = 1"),
    ],
)
def test_lost_demand_is_nonzero_only_for_improvable_sessions(
    spark, data_dir, tmp_path, job, label, sessions
):
    scored = to_pandas(job(spark, data_dir, str(tmp_path)))
    labelled = query_to_pandas(
        data_dir, f"FROM pickup_sessions WHERE {sessions} AND {label} IN (0, 1)"
    )
    assert sorted(scored.visit_token) == sorted(set(labelled.visit_token))
    assert (scored.lost_demand != 0).equals(scored.improvable)
    assert scored.lost_demand[scored.improvable].mean() > 0

    auc = pairwise_auc(
        scored[label][scored.held_out], scored.probability[scored.held_out]
    )
    outputs = Outputs(spark, str(tmp_path))
    assert outputs.read_table(f"{label}_metrics").first().auc == pytest.approx(auc)
    assert auc > 0.7
    assert (
        outputs.read_table(f"{label}_signs").first().zero == (~scored.improvable).sum()
    )


def test_all_compared_models_exceed_auc_threshold(spark, data_dir):
    models = to_pandas(pickup.pickup_model_comparison(spark, data_dir), "model")
    assert models.model.tolist() == ["boosting", "forest", "logistic"]
    assert models.auc.min() > 0.7
