"""Test restricted maximum likelihood (REML) against dense-matrix and closed-form solutions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.models.passes import compute_cross_products
from aislewise.models.reml import fit_reml
from aislewise.plans.supply import wait_times
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import literal_table
from tests import made_up
from tests.comparison import to_pandas


def fit_reml_model(spark, group: np.ndarray, features: np.ndarray, label: np.ndarray):
    df = literal_table(
        spark,
        zip(group, features, label),
        "group bigint, features array<double>, label double",
    )
    return fit_reml(
        compute_cross_products(df, ["group"], F.col("features"), F.col("label"))
    )


def solve_dense_reml(
    group: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    covariance: np.ndarray,
    variance: float,
) -> tuple:
    """Return the REML log-likelihood, fixed effects and standard errors using each group's full covariance matrix."""
    log_det, whitened = 0.0, []
    for mask in np.unique(group)[:, None] == group:
        cholesky_factor = np.linalg.cholesky(
            x[mask] @ covariance @ x[mask].T + variance * np.eye(mask.sum())
        )
        log_det += 2 * np.log(np.diag(cholesky_factor)).sum()
        whitened.append(np.linalg.solve(cholesky_factor, np.c_[x[mask], y[mask]]))
    design = np.vstack(whitened)[:, :-1]
    label = np.vstack(whitened)[:, -1]
    fixed_effects, (residual_sum_squares,), *_ = np.linalg.lstsq(design, label)
    log_det += np.linalg.slogdet(design.T @ design)[1]
    deviance = (
        log_det
        + residual_sum_squares
        + np.log(2 * np.pi) * (len(y) - len(fixed_effects))
    )
    return (
        -deviance / 2,
        fixed_effects,
        np.sqrt(np.diag(np.linalg.inv(design.T @ design))),
    )


def test_fit_matches_anova_for_balanced_groups(spark):
    rng = np.random.default_rng(2)
    label = rng.normal(0, 2, (12, 1)) + rng.normal(5, 1, (12, 6))
    fit = fit_reml_model(
        spark, np.repeat(range(12), 6), np.zeros((72, 0)), label.ravel()
    )
    within_var = label.var(axis=1, ddof=1).mean()
    between_var = label.mean(axis=1).var(ddof=1)
    actual = (
        fit.fixed[0],
        fit.std_errors[0],
        fit.residual_variance,
        fit.covariance[0, 0],
    )
    assert actual == pytest.approx(
        (
            label.mean(),
            np.sqrt(between_var / 12),
            within_var,
            between_var - within_var / 6,
        ),
        rel=1e-4,
    )


@pytest.mark.parametrize("groups", [2, 5, 40])
def test_fit_matches_dense_solution_and_locally_maximizes_likelihood(spark, groups):
    rng = np.random.default_rng(groups)
    group = np.r_[np.zeros(60, int), rng.integers(0, groups, 140)]
    x = np.c_[np.ones(200), rng.normal([3, 0, 0], [1, 20, 1], (200, 3))]
    y = (x * rng.normal([1, -2, 0.1, 0], [1, 0.5, 0, 0], (groups, 4))[group]).sum(
        axis=1
    ) + rng.normal(size=200)
    fit = fit_reml_model(spark, group, x[:, 1:], y)
    log_likelihood, fixed_effects, std_errors = solve_dense_reml(
        group, x, y, fit.covariance, fit.residual_variance
    )
    assert fit.converged and fit.log_likelihood == pytest.approx(log_likelihood)
    assert np.r_[fit.fixed, fit.std_errors] == pytest.approx(
        np.r_[fixed_effects, std_errors]
    )

    eigenvalues, eigenvectors = np.linalg.eigh(fit.covariance)
    assert eigenvalues[0] > -1e-12
    for scale in np.repeat([0.3, 0.03, 0.003], 20):
        cov_factor = (
            eigenvectors * np.sqrt(eigenvalues.clip(0))
            + scale * rng.normal(size=(4, 4)) / np.abs(x).mean(axis=0)[:, None]
        )
        perturbed_fit = solve_dense_reml(
            group,
            x,
            y,
            cov_factor @ cov_factor.T,
            fit.residual_variance * rng.lognormal(0, scale),
        )
        assert perturbed_fit[0] < log_likelihood + 1e-5


@pytest.mark.parametrize("flaw", ["one group", "collinear", "exact"])
def test_fit_returns_none_when_variances_are_unidentifiable(spark, flaw):
    rng = np.random.default_rng(0)
    group = np.arange(60) % (1 if flaw == "one group" else 3)
    x = rng.normal(size=(60, 2))
    if flaw == "collinear":
        x[:, 1] = 2 * x[:, 0] + 1
    assert (
        fit_reml_model(
            spark, group, x, group * x[:, 0] + (flaw != "exact") * rng.normal(size=60)
        )
        is None
    )


def test_wait_time_inference_matches_dense_solution(spark, data_dir, tmp_path):
    results = to_pandas(
        wait_times.wait_time_mixed_inference(spark, data_dir, str(tmp_path))
    )
    fixed_effects, covariances, residual = (
        results[results.kind == kind] for kind in ("fixed", "covariance", "residual")
    )
    terms = list(wait_times.TERMS)
    cov_upper = (
        covariances.pivot(index="term", columns="other_term", values="estimate")
        .loc[terms, terms]
        .to_numpy()
    )
    data = to_pandas(
        wait_times.build_wait_examples(wait_times.read_wait_records(spark, data_dir))
    )
    x = np.c_[np.ones(len(data)), np.stack(data.features)]
    log_likelihood, estimates, std_errors = solve_dense_reml(
        data.zone_id.to_numpy(),
        x,
        data.label.to_numpy(),
        np.fmax(cov_upper, cov_upper.T),
        residual.estimate.item(),
    )
    assert (len(results), *results.zones.unique(), *results.records.unique()) == (
        45,
        data.zone_id.nunique(),
        len(data),
    )
    assert fixed_effects.term.tolist() == terms and np.isnan(cov_upper[1, 0])
    assert np.r_[fixed_effects.estimate, fixed_effects.z_value] == pytest.approx(
        np.r_[estimates, estimates / std_errors]
    )
    assert Outputs(spark, str(tmp_path)).read_table("wait_mixed_fit").first() == (
        pytest.approx(log_likelihood),
        True,
    )


def test_wait_time_inference_returns_null_estimates_for_empty_input(
    spark, tables, tmp_path
):
    input_dir = made_up.write_tables(
        tmp_path, {"zones": tables["zones"], "zone_feeds": []}
    )
    results = to_pandas(wait_times.wait_time_mixed_inference(spark, input_dir))
    assert len(results) == 45 and not results.records.any()
    assert (
        results[["estimate", "std_error", "z_value", "p_value"]].isna().all(axis=None)
    )
