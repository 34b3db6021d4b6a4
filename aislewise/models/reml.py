"""Restricted maximum likelihood (Patterson and Thompson 1971) for random intercepts and slopes per group.

The fixed effects and residual variance are profiled out, leaving the ratio D of the random-effects
covariance to the residual variance. The deviance and its derivatives with respect to D are sums over the
per-group cross products. Newton steps update a square root of D (Lindstrom and Bates 1988), so D stays
positive semidefinite and may become singular. All starting points and damping factors share the same passes.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.models import warn_unconverged
from aislewise.models.passes import AggregationPass, to_square_matrices, repeated_passes

_INITIAL_VARIANCE_RATIOS = (1e-3, 0.1, 10.0)
_DAMPING_FACTORS = 10.0 ** np.arange(-13, 2)
_VARIANCE_INCREMENTS = (1e-6, 1e-4, 1e-2, 1.0)
_ZERO_TOLERANCE = 1e-11


@dataclass(frozen=True)
class MixedModelInference:
    """Generalized least-squares estimates and standard errors, given the fitted variance components."""

    fixed: np.ndarray
    std_errors: np.ndarray
    covariance: np.ndarray
    residual_variance: float
    log_likelihood: float
    converged: bool


class _ProfiledFit(NamedTuple):
    """Optimal fixed effects and residual variance at one ratio. The effects' covariance is ``spread * variance``."""

    deviance: float
    ratio: np.ndarray
    fixed: np.ndarray
    spread: np.ndarray
    variance: float


def fit_reml(
    groups: DataFrame, max_steps: int = 100, tolerance: float = 1e-6
) -> MixedModelInference | None:
    """Fit on per-group ``compute_cross_products`` output until no step lowers the deviance by ``tolerance``.

    Returns None if the variance components are not identifiable: there are fewer than two groups, the
    terms are collinear over all rows, or every group is fitted exactly.
    """
    if groups.count() < 2:
        return None
    with repeated_passes(groups, F.col("moments")) as run_pass:
        pooled_moments = to_square_matrices(run_pass(lambda block: block.sum(axis=0)))
        basis = _compute_whitening_basis(pooled_moments)
        if basis is None:
            return None

        def run_whitened_pass(aggregate):
            return run_pass(
                lambda block: aggregate(basis.T @ to_square_matrices(block) @ basis)
            )

        if (
            run_whitened_pass(_within_group_sse)
            <= _ZERO_TOLERANCE * pooled_moments[-1, -1]
        ):
            return None
        num_terms = len(pooled_moments) - 1
        best_fit, converged = _minimize_deviance(
            run_whitened_pass,
            num_terms,
            pooled_moments[0, 0] - num_terms,
            max_steps,
            tolerance,
        )
    if not converged:
        warn_unconverged("Restricted maximum likelihood", f"{max_steps} steps")
    term_basis = basis[:-1, :-1]
    return MixedModelInference(
        fixed=term_basis @ best_fit.fixed - basis[:-1, -1],
        std_errors=np.sqrt(
            np.diag(term_basis @ best_fit.spread @ term_basis.T) * best_fit.variance
        ),
        covariance=term_basis @ best_fit.ratio @ term_basis.T * best_fit.variance,
        residual_variance=best_fit.variance,
        log_likelihood=np.linalg.slogdet(term_basis)[1] - best_fit.deviance / 2,
        converged=converged,
    )


def _compute_whitening_basis(pooled_moments: np.ndarray) -> np.ndarray | None:
    """Return a basis that whitens the terms and maps the label to its OLS residual, or None if they are collinear."""
    gram = pooled_moments[:-1, :-1]
    norms = np.sqrt(np.diag(gram))
    if (
        not norms.all()
        or np.linalg.eigvalsh(gram / np.outer(norms, norms))[0] < _ZERO_TOLERANCE
    ):
        return None
    basis = np.eye(len(pooled_moments))
    basis[:-1, :-1] = np.linalg.inv(np.linalg.cholesky(gram / gram[0, 0])).T
    basis[:-1, -1] = -np.linalg.solve(gram, pooled_moments[:-1, -1])
    return basis


def _within_group_sse(moments: np.ndarray) -> np.ndarray:
    """Return the sum of squared errors from a separate least-squares fit per group."""
    gram_inverses = np.linalg.pinv(
        moments[:, :-1, :-1], _ZERO_TOLERANCE, hermitian=True
    )
    xty = moments[:, :-1, -1]
    return moments[:, -1, -1].sum() - np.einsum("ga,gab,gb", xty, gram_inverses, xty)


def _minimize_deviance(
    run_pass: AggregationPass,
    num_terms: int,
    freedom: float,
    max_steps: int,
    tolerance: float,
) -> tuple[_ProfiledFit, bool]:
    """Return the lowest-deviance fit across all starting points, and whether all of them converged."""

    def select_best_fits(candidates: list[np.ndarray]) -> list[_ProfiledFit]:
        sums = run_pass(
            lambda moments: np.array(
                [
                    [_sum_weighted_moments(d, moments) for d in ratios]
                    for ratios in candidates
                ]
            )
        )
        fits_by_start = (
            map(partial(_compute_profiled_fit, freedom), ratios, ratio_sums)
            for ratios, ratio_sums in zip(candidates, sums)
        )
        return [min(fits, key=lambda fit: fit.deviance) for fits in fits_by_start]

    active_fits, converged_fits = (
        select_best_fits(
            [ratio * np.eye(num_terms)[None] for ratio in _INITIAL_VARIANCE_RATIOS]
        ),
        [],
    )
    for _ in range(max_steps):
        sums = run_pass(
            lambda moments: np.array(
                [_sum_derivative_terms(fit, moments) for fit in active_fits]
            )
        )
        next_fits = select_best_fits(
            [
                _propose_ratios(fit, *_compute_derivatives(fit, products, freedom))
                for fit, products in zip(active_fits, sums)
            ]
        )
        improved = [
            before.deviance - after.deviance >= tolerance
            for before, after in zip(active_fits, next_fits)
        ]
        converged_fits += [
            fit for fit, has_improved in zip(next_fits, improved) if not has_improved
        ]
        active_fits = [
            fit for fit, has_improved in zip(next_fits, improved) if has_improved
        ]
        if not active_fits:
            break
    return (
        min(active_fits + converged_fits, key=lambda fit: fit.deviance),
        not active_fits,
    )


def _compute_weighted_moments(
    ratio: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's moments weighted by the inverse of V = I + X D X', and the log-determinant of V."""
    inflation = np.eye(len(ratio)) + ratio @ moments[:, :-1, :-1]
    explained = moments[:, :, :-1] @ np.linalg.solve(inflation, ratio @ moments[:, :-1])
    return moments - explained, np.linalg.slogdet(inflation)[1]


def _sum_weighted_moments(ratio: np.ndarray, moments: np.ndarray) -> np.ndarray:
    weighted, log_determinants = _compute_weighted_moments(ratio, moments)
    return np.append(weighted.sum(axis=0), log_determinants.sum())


def _compute_profiled_fit(
    freedom: float, ratio: np.ndarray, sums: np.ndarray
) -> _ProfiledFit:
    """Compute the fit at ``ratio``. The deviance is infinite if an oversized step lets rounding error dominate."""
    weighted = to_square_matrices(sums[:-1])
    eigenvalues = np.linalg.eigvalsh(weighted[:-1, :-1])
    unscaled_cov = np.linalg.pinv(weighted[:-1, :-1], hermitian=True)
    fixed_effects = unscaled_cov @ weighted[:-1, -1]
    variance = (weighted[-1, -1] - fixed_effects @ weighted[:-1, -1]) / freedom
    if variance <= 0 or eigenvalues[0] <= _ZERO_TOLERANCE * freedom:
        return _ProfiledFit(np.inf, ratio, fixed_effects, unscaled_cov, variance)
    deviance = (
        sums[-1]
        + np.log(eigenvalues).sum()
        + freedom * (1 + np.log(2 * np.pi * variance))
    )
    return _ProfiledFit(deviance, ratio, fixed_effects, unscaled_cov, variance)


def _sum_derivative_terms(fit: _ProfiledFit, moments: np.ndarray) -> np.ndarray:
    """Sum the pairwise products of the entries of 1, A = X'X / V, u = X'r / V and Q = A spread A + uu' / variance."""
    weighted, _ = _compute_weighted_moments(fit.ratio, moments)
    grams = weighted[:, :-1, :-1]
    scores = weighted[:, :-1, -1] - grams @ fit.fixed
    explained = (
        grams @ fit.spread @ grams + scores[:, :, None] * scores[:, None] / fit.variance
    )
    entries = np.hstack(
        [
            part.reshape(len(grams), -1)
            for part in (np.ones(len(grams)), grams, scores, explained)
        ]
    )
    return entries.T @ entries


def _compute_derivatives(
    fit: _ProfiledFit, products: np.ndarray, freedom: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the deviance with respect to symmetric perturbations of the ratio."""
    n, unscaled_cov = len(fit.ratio), fit.spread
    a = slice(1, 1 + n * n)
    u = slice(1 + n * n, 1 + n * n + n)
    q = slice(1 + n * n + n, None)
    a_a = products[a, a].reshape(n, n, n, n)
    q_a = products[q, a].reshape(n, n, n, n)
    a_u = products[a, u].reshape(n, n, n)
    scatter = products[u, u] / fit.variance
    hessian = (
        np.einsum("dabc->abcd", 2 * q_a - a_a)
        - np.einsum(
            "km,mabn,nl,lcdk->abcd", unscaled_cov, a_a, unscaled_cov, a_a, optimize=True
        )
        - np.einsum(
            "mab,mn,ncd->abcd", a_u, 2 * unscaled_cov / fit.variance, a_u, optimize=True
        )
        - np.multiply.outer(scatter, scatter) / freedom
    )
    return (products[0, a] - products[0, q]).reshape(n, n), hessian


def _propose_ratios(
    fit: _ProfiledFit, ratio_gradient: np.ndarray, ratio_hessian: np.ndarray
) -> np.ndarray:
    """Return candidates: the current ratio, variance increments along the steepest direction, and damped Newton steps.

    The gradient with respect to the square root vanishes at zero, so only the increments can restore a zero variance.
    """
    variances, axes = (values[..., ::-1] for values in np.linalg.eigh(fit.ratio))
    root = axes * np.sqrt(variances.clip(0))
    identity = np.eye(len(axes))
    root_basis = np.array(
        [
            np.outer(axes[:, row], identity[column])
            for row, column in zip(*np.tril_indices(len(axes)))
        ]
    )
    jacobian = root_basis @ root.T + root @ root_basis.mT
    gradient = np.einsum("kab,ab->k", jacobian, ratio_gradient)
    hessian = np.einsum(
        "kab,abcd,lcd->kl", jacobian, ratio_hessian, jacobian, optimize=True
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        hessian
        + 2 * np.einsum("kac,ab,lbc->kl", root_basis, ratio_gradient, root_basis)
    )
    damped = np.abs(eigenvalues) + np.abs(eigenvalues).max() * _DAMPING_FACTORS[:, None]
    roots = root - np.tensordot(
        gradient @ eigenvectors / damped @ eigenvectors.T, root_basis, 1
    )
    steepest = np.linalg.eigh(ratio_gradient)[1][:, 0]
    increments = np.multiply.outer(
        [0, *_VARIANCE_INCREMENTS], np.outer(steepest, steepest)
    )
    return np.concatenate([fit.ratio + increments, roots @ roots.mT])
