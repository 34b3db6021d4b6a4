"""Test model fits against direct NumPy solutions, MLlib, and known simulation parameters."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from aislewise.functions.draws import random_bucket
from aislewise.functions.numeric import vector
from aislewise.models import likelihood
from aislewise.models.distributions import beta_quadrature, t_two_sided_p_value
from aislewise.models.logistic import (
    LogisticSearchConfig,
    fit_logistic,
    fit_logistic_by_group,
)
from aislewise.models.mixed import fit_mixed_model
from aislewise.models.passes import compute_cross_products, repeated_passes
from aislewise.models.scaling import (
    compute_feature_stats,
    stats_from_table,
    stats_to_table,
)
from aislewise.models.sparse_logistic import fit_sparse_logistic
from aislewise.models.tree_settings import TreeSettings, candidates
from aislewise.sources.tables import literal_table
from tests.comparison import to_pandas, pairwise_auc

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return noisy data: ``y`` is linear in ``a`` and ``b``, ``yes`` is ``y > 0``, ``label`` is a step function of ``a``."""
    rng = np.random.default_rng(5)
    x = rng.normal([0, 50, 0], [1, 10, 1], (600, 3))
    y = 2 * x[:, 0] - 0.1 * (x[:, 1] - 50) + rng.normal(size=600)
    step_label = 5.0 * (x[:, 0] > 0.3) + rng.normal(0, 0.3, 600)
    schema = (
        "id bigint, a double, b double, c double, y double, yes boolean, label double"
    )
    return literal_table(
        spark, zip(range(600), *x.T, y, y > 0, step_label), schema
    ).withColumn("flat", F.lit(0.1))


@pytest.fixture(scope="module")
def groups(rows):
    split = F.when(F.col("id") < 480, "train").otherwise("validate").alias("role")
    return rows.select(
        "id",
        (F.col("id") % 2).alias("group"),
        vector(FEATURES).alias("features"),
        "label",
        split,
    )


def test_partial_sums_are_combined_across_partitions(spark):
    with repeated_passes(
        spark.range(0, 5000, 1, 40), vector(["id", F.lit(1)])
    ) as run_pass:
        assert run_pass(lambda block: block.sum(axis=0)).tolist() == [
            sum(range(5000)),
            5000,
        ]


def test_scaling_can_be_stored_and_inverted(spark, rows):
    stats = stats_from_table(
        stats_to_table(spark, compute_feature_stats(rows, ["b", "flat"]))
    )
    for scaling in ("standard", "range"):
        restored = stats["b"].unscale(stats["b"].scale(F.col("b"), scaling), scaling)
        scaled_unseen = stats["flat"].scale(F.lit(9), scaling)
        max_error, max_scaled_unseen = rows.agg(
            F.max(F.abs(restored - F.col("b"))), F.max(scaled_unseen)
        ).first()
        assert max_error < 1e-12
        assert max_scaled_unseen == 0


@pytest.mark.parametrize("t", [0.0, 0.3, -2.0, 40.0])
def test_t_p_value_matches_closed_forms(t):
    assert t_two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi
    )
    assert t_two_sided_p_value(t, 2) == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t))
    assert t_two_sided_p_value(t, 10**10) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2)), abs=1e-9
    )


@pytest.mark.parametrize(
    ("a", "b"), [(0.5, 0.5), (1.0, 1.0), (0.2, 0.3), (1.7, 900.0), (1e6, 3e6)]
)
def test_beta_quadrature_matches_second_moment(a, b):
    nodes, weights = beta_quadrature(a, b, 16)
    assert weights @ nodes**2 == pytest.approx(a * (a + 1) / (a + b) / (a + b + 1))


def test_logistic_fit_matches_mllib(rows):
    model = fit_logistic(
        rows,
        FEATURES,
        "yes",
        "id",
        LogisticSearchConfig((1e-6, 2.0), criterion="log_loss"),
    )
    scaled_df = rows.withColumns(
        {name: model.stats[name].scale(F.col(name), "range") for name in FEATURES}
    )
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        scaled_df
    )
    estimator = LogisticRegression(
        regParam=1 / (2.0 * 600), standardization=False, tol=1e-10
    )
    expected = estimator.fit(examples.withColumn("label", F.col("yes").cast("int")))
    assert model.intercept == pytest.approx(expected.intercept, abs=1e-3)
    assert list(model.weights.values()) == pytest.approx(
        list(expected.coefficients), abs=1e-3
    )


def test_grouped_logistic_fit_handles_separable_data_and_null_keys(rows):
    group = F.nullif(F.col("id") % 20, F.lit(19))
    separable_df = rows.withColumns(
        {"group": group, "yes": (F.col("a") > 0) == (F.col("id") % 20 < 10)}
    )
    models = fit_logistic_by_group(
        separable_df,
        "group",
        ["a", "flat"],
        "yes",
        "id",
        LogisticSearchConfig((1e9,), folds=2),
    ).collect()
    assert {model.group: model.weights[0] > 5 for model in models} == {
        n: n < 10 for n in range(19)
    } | {None: False}


def test_selected_penalty_matches_brute_force_auc_search(rows):
    config = LogisticSearchConfig((1e-4, 0.1, 1.0, 10.0, 1e4), folds=3)
    correlated_feature = F.col("a") + (F.col("b") - 50) / 40 + F.col("c") / 10
    noisy_df = rows.where("id < 240").withColumns(
        {"twin": correlated_feature, "yes": F.col("yes") != (F.col("id") % 6 == 0)}
    )
    features = ["a", "twin", "c"]
    data = to_pandas(
        noisy_df.withColumn("fold", random_bucket("id", config.folds, config.seed))
    )
    design = np.c_[
        np.ones(len(data)),
        (data[features] - data[features].min()) / np.ptp(data[features], axis=0),
    ]

    def compute_fold_auc(penalty: float, fold: int) -> float:
        x = design[data.fold != fold]
        y = data.yes[data.fold != fold].to_numpy()
        l2_penalty = np.r_[0, [penalty] * 3]
        weights = np.zeros(4)
        for _ in range(30):
            prob = 1 / (1 + np.exp(-x @ weights))
            weights -= np.linalg.solve(
                x.T * (prob * (1 - prob)) @ x + np.diag(l2_penalty),
                x.T @ (prob - y) + l2_penalty * weights,
            )
        holdout = data.assign(score=design @ weights)[data.fold == fold]
        return pairwise_auc(holdout.yes, holdout.score)

    best_penalty = max(
        config.penalties,
        key=lambda penalty: sum(compute_fold_auc(penalty, fold) for fold in range(3)),
    )
    assert best_penalty != config.penalties[0]
    single_model = fit_logistic(noisy_df, features, "yes", "id", config)
    grouped_model = fit_logistic_by_group(
        noisy_df, "flat", features, "yes", "id", config
    ).first()
    sparse_model = fit_sparse_logistic(noisy_df, features, [], "yes", "id", config)
    assert single_model.penalty == grouped_model.penalty == best_penalty
    assert grouped_model.weights == pytest.approx(list(single_model.weights.values()))
    assert sparse_model.weights == pytest.approx(grouped_model.weights, rel=0.02)


def test_fit_warns_when_optimizer_reaches_limit(rows):
    with pytest.warns(RuntimeWarning, match="mixed model"):
        fit_mixed_model(
            compute_cross_products(rows, ["yes"], vector(["a"]), F.col("y")),
            terms=2,
            max_steps=1,
        )
    with pytest.warns(RuntimeWarning, match="likelihood search"):
        likelihood._run_newton_ascent(
            lambda points: np.log(points[:, 0]), np.zeros((1, 1))
        )


def test_mixed_model_recovers_true_variances(spark):
    rng = np.random.default_rng(6)
    group = np.repeat(np.arange(400), 12)
    x = rng.normal(size=4800)
    y = (
        rng.normal(2, 0.5, 400)[group]
        + rng.normal(-1, 0.2, 400)[group] * x
        + rng.normal(0, 0.3, 4800)
    )
    df = literal_table(spark, zip(group, x, y), "group bigint, x double, y double")
    model = fit_mixed_model(
        compute_cross_products(df, ["group"], vector(["x"]), F.col("y")), terms=2
    )
    assert model.fixed == pytest.approx([2, -1], abs=0.06)
    assert np.sqrt(
        [*np.diag(model.covariance), model.residual_variance]
    ) == pytest.approx([0.5, 0.2, 0.3], rel=0.1)


def test_random_search_candidates_are_distinct_and_deterministic():
    first, second = (
        candidates(TreeSettings(), "random", 10, depth=range(2, 10), trees=(20, 30))
        for _ in range(2)
    )
    assert first == second
    assert len(set(first)) == 10
