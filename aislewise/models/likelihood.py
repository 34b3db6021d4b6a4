"""Maximum likelihood estimation for models with a few positive parameters."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from aislewise.models import warn_unconverged
from aislewise.models.passes import repeated_weighted_passes

_FINITE_DIFFERENCE_STEP = 5e-4
_STEP_LENGTHS = np.array([1.0, 2.5, 0.3])
_MAX_STEP_LENGTH = 1.5
_LOG_PARAM_BOUND = 16.0
_MAX_PASSES = 200
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LikelihoodFit:
    """The fitted parameters, their total log-likelihood and the number of training rows."""

    rows: int
    log_likelihood: float
    parameters: tuple[float, ...]


def maximize_likelihood(
    df: DataFrame,
    columns: Sequence[str],
    log_likelihood: Callable[..., np.ndarray],
    initial_guesses: Sequence[Sequence[float]],
) -> LikelihoodFit:
    """Maximize the sum of ``log_likelihood(parameters, *columns)``, starting from the best of ``initial_guesses``.

    Each pass evaluates several sizes of a Newton step on the log parameters and, around each, the
    finite-difference points needed for the next step. ``df`` is scanned twice.
    """
    row_count = df.count()
    if not row_count:
        return LikelihoodFit(0, 0.0, tuple(initial_guesses[0]))
    with repeated_weighted_passes(df, columns) as run_pass:

        def sum_log_likelihoods(points: np.ndarray) -> np.ndarray:
            return run_pass(
                lambda block: np.array(
                    [block[:, 0] @ log_likelihood(p, *block.T[1:]) for p in points]
                )
            )

        log_params, max_log_likelihood = _run_newton_ascent(
            sum_log_likelihoods, np.log(initial_guesses)
        )
    return LikelihoodFit(
        row_count, max_log_likelihood, tuple(np.exp(log_params).tolist())
    )


def _run_newton_ascent(
    objective: Callable[[np.ndarray], np.ndarray], initial_points: np.ndarray
) -> tuple[np.ndarray, float]:
    offsets = _finite_difference_offsets(initial_points.shape[1])

    def select_best_trial(trials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = objective(
            np.exp(trials[:, None] + offsets).reshape(-1, trials.shape[1])
        ).reshape(len(trials), -1)
        sums[~np.isfinite(sums).all(axis=1)] = -np.inf
        return trials[sums[:, 0].argmax()], sums[sums[:, 0].argmax()]

    point, stencil_values = select_best_trial(initial_points)
    lower_bound = point - _LOG_PARAM_BOUND
    upper_bound = point + _LOG_PARAM_BOUND
    damping = 1.0
    for _ in range(_MAX_PASSES):
        step, predicted_gain = _newton_step(stencil_values, len(point))
        min_gain = _TOLERANCE * max(abs(stencil_values[0]), 1)
        if predicted_gain * damping < min_gain or damping < 1e-4:
            break
        trial, trial_values = select_best_trial(
            (point + damping * _STEP_LENGTHS[:, None] * step).clip(
                lower_bound, upper_bound
            )
        )
        if trial_values[0] > stencil_values[0] + min_gain / 10:
            point = trial
            stencil_values = trial_values
            damping = min(1.0, damping * 4)
        else:
            damping /= 20
    else:
        warn_unconverged("The likelihood search", f"{_MAX_PASSES} passes")
    if ((point <= lower_bound) | (point >= upper_bound)).any():
        warn_unconverged(
            "The likelihood search",
            f"a factor of exp({_LOG_PARAM_BOUND:g}) of its start",
        )
    return point, float(stencil_values[0])


def _finite_difference_offsets(num_params: int) -> np.ndarray:
    """Return the stencil: the centre, forward steps along each axis and pair of axes, then the same steps backward."""
    basis = np.eye(num_params)
    forward = (
        np.array(
            [
                *basis,
                *[basis[i] + basis[j] for i, j in combinations(range(num_params), 2)],
            ]
        )
        * _FINITE_DIFFERENCE_STEP
    )
    return np.r_[np.zeros((1, num_params)), forward, -forward]


def _newton_step(
    stencil_values: np.ndarray, num_params: int
) -> tuple[np.ndarray, float]:
    """Return an ascent step and its first-order predicted gain, given the values at ``_finite_difference_offsets``."""
    forward, backward = np.split(stencil_values[1:] - stencil_values[0], 2)
    gradient = (forward - backward)[:num_params] / (2 * _FINITE_DIFFERENCE_STEP)
    curvatures = (forward + backward) / _FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(curvatures[:num_params])
    for (i, j), curvature in zip(
        combinations(range(num_params), 2), curvatures[num_params:]
    ):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    step = eigenvectors @ (
        eigenvectors.T @ gradient / np.abs(eigenvalues).clip(1e-12)
    ).clip(-_MAX_STEP_LENGTH, _MAX_STEP_LENGTH)
    return step, float(gradient @ step)
