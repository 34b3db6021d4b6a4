"""Poisson regression with Wald tests."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.models import newton
from aislewise.models.distributions import normal_two_sided_p_value
from aislewise.models.passes import repeated_weighted_passes


@dataclass(frozen=True)
class CoefficientEstimate:
    """A fitted coefficient with its standard error and Wald test."""

    term: str
    coefficient: float
    std_error: float
    z_value: float
    p_value: float


def fit_poisson(
    train_df: DataFrame, features: Sequence[str], label: str
) -> list[CoefficientEstimate]:
    """Fit an unpenalized log-link regression of a count label on an intercept and unscaled features."""
    row_count, label_mean = train_df.agg(F.count("*"), F.avg(label)).first()
    initial_coefficients = np.r_[np.log(label_mean), np.zeros(len(features))][None]
    with repeated_weighted_passes(train_df, [label, F.lit(1), *features]) as run_pass:

        def evaluate(coefficients: np.ndarray) -> np.ndarray:
            return run_pass(lambda block: _compute_derivatives(block, coefficients))

        (coefficients,), (hessian,) = newton.minimize(
            evaluate,
            newton.NewtonOptimizer(initial_coefficients, np.zeros(1), row_count, 1e-12),
        )
    std_errors = np.sqrt(np.diag(np.linalg.inv(hessian)))
    return [
        CoefficientEstimate(
            term,
            value,
            std_error,
            value / std_error,
            normal_two_sided_p_value(value / std_error),
        )
        for term, value, std_error in zip(
            ["intercept", *features], coefficients.tolist(), std_errors.tolist()
        )
    ]


def _compute_derivatives(block: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    weights = block[:, :1]
    labels = block[:, 1:2]
    design = block[:, 2:]
    log_mean = (design @ coefficients.T).clip(max=300)
    mean = np.exp(log_mean)
    return newton.derivatives(
        design,
        weights * (mean - labels * log_mean),
        weights * (mean - labels),
        weights * mean,
    )
