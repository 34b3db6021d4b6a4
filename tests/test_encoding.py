"""Tests for categorical encoding and sparse logistic regression on the encoded features."""

import numpy as np
import pytest

from aislewise.functions.draws import random_bucket
from aislewise.models import lbfgs, sparse_logistic
from aislewise.models.logistic import LogisticSearchConfig
from aislewise.models.sparse_logistic import fit_sparse_logistic
from aislewise.sources.tables import literal_table
from tests.comparison import to_pandas, pairwise_auc


@pytest.fixture(scope="module")
def applicants(spark):
    """Generate labels that depend on ``x`` and one of 40 cities; the other city indicators only cause overfitting."""
    rng = np.random.default_rng(3)
    x = rng.uniform(size=400)
    city = rng.integers(0, 40, 400)
    labels = rng.logistic(size=400) < 4 * x - 2 + 2 * (city == 1)
    cities = [int(city_id) if city_id else None for city_id in city]
    return literal_table(
        spark,
        zip(range(400), x, cities, labels),
        "id bigint, x double, city int, yes boolean",
    )


def test_batched_lbfgs_converges_across_problem_scales():
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(5, 9, 6)) * 10.0 ** np.arange(-2, 3)[:, None, None]
    hessians = factors.mT @ factors
    optimum = rng.normal(size=(5, 6))

    def evaluate(points: np.ndarray) -> lbfgs.Evaluation:
        gradients = np.einsum("pij,pj->pi", hessians, points - optimum)
        return (
            (gradients * (points - optimum)).sum(axis=1) / 2,
            gradients,
            np.einsum("pii->pi", hessians).copy(),
        )

    points, converged = lbfgs.minimize(evaluate, np.zeros((5, 6)), 1e-16)
    assert converged.all() and points == pytest.approx(optimum, abs=1e-5)


@pytest.mark.parametrize(
    "weights_per_pass", [1 << 21, 400], ids=["together", "in turns"]
)
def test_sparse_search_matches_brute_force_penalty_and_weights(
    spark, applicants, monkeypatch, weights_per_pass
):
    monkeypatch.setattr(sparse_logistic, "_WEIGHTS_PER_PASS", weights_per_pass)
    config = LogisticSearchConfig((0.03, 3.0, 8.0), folds=3)
    model = fit_sparse_logistic(applicants, ["x"], ["city"], "yes", "id", config)
    data = to_pandas(
        model.with_probability(applicants, "chance").withColumn(
            "fold", random_bucket("id", 3, config.seed)
        )
    )
    city_indicators = [data.city == city for city in range(1, 40)]
    design = np.column_stack(
        [np.ones(400), (data.x - data.x.min()) / np.ptp(data.x), *city_indicators]
    )

    def fit_newton(penalty: float, train_mask: np.ndarray) -> np.ndarray:
        x = design[train_mask]
        y = data.yes[train_mask]
        l2_penalties = np.r_[0, [penalty] * 40]
        weights = np.zeros(41)
        for _ in range(30):
            probability = 1 / (1 + np.exp(-x @ weights))
            hessian = x.T * (probability * (1 - probability)) @ x + np.diag(
                l2_penalties
            )
            weights -= np.linalg.solve(
                hessian, x.T @ (probability - y) + l2_penalties * weights
            )
        return weights

    def compute_auc(penalty: float, val_mask: np.ndarray) -> float:
        return pairwise_auc(
            data.yes[val_mask],
            data.assign(s=design @ fit_newton(penalty, ~val_mask)).s[val_mask],
        )

    best_penalty = max(
        config.penalties,
        key=lambda penalty: sum(
            compute_auc(penalty, data.fold == fold) for fold in range(3)
        ),
    )
    weights = fit_newton(best_penalty, data.fold >= 0)
    assert model.penalty == best_penalty != config.penalties[0]
    assert data.chance.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-design @ weights)), abs=1e-4
    )
    ranked = to_pandas(model.importance(spark), "place").set_index("feature")
    assert ranked.index[0] == "x"
    assert ranked.importance["city=1"] == pytest.approx(
        weights[2] * design[:, 2].std(), rel=1e-2
    )


def test_denser_penalty_grid_adds_few_spark_jobs(applicants, jobs_of):
    def count_jobs(num_penalties: int) -> int:
        config = LogisticSearchConfig(
            tuple(np.geomspace(1e-3, 1, num_penalties)), folds=3
        )
        return jobs_of(
            lambda: fit_sparse_logistic(
                applicants, ["x"], ["city"], "yes", "id", config
            )
        )

    assert count_jobs(20) <= count_jobs(2) + 3
