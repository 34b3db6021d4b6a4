"""Batched limited-memory BFGS (Liu and Nocedal 1989) for independent convex problems evaluated together."""

from collections.abc import Callable

import numpy as np

Evaluation = tuple[np.ndarray, np.ndarray, np.ndarray]

MAX_PASSES = 200
_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-12


def minimize(
    evaluate: Callable[[np.ndarray], Evaluation],
    initial_points: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best point of each problem (row), and whether it has converged.

    ``evaluate`` returns the losses, gradients and positive Hessian diagonals at one point per problem. A
    problem whose step is rejected backtracks while the others advance, so line searches need no extra
    evaluations. A problem converges once the predicted decrease of a full step is below ``tolerance``.
    """
    points = initial_points.copy()
    loss, gradient, hessian_diag = evaluate(points)
    steps, grad_diffs = np.zeros((2, _HISTORY_SIZE, *points.shape))
    step_size = np.ones(len(points))
    converged = np.zeros(len(points), bool)
    for _ in range(MAX_PASSES):
        direction = _search_direction(gradient, hessian_diag, steps, grad_diffs)
        predicted_decrease = -_batched_dot(gradient, direction)[:, 0]
        step = step_size[:, None] * direction
        new_loss, new_gradient, new_hessian_diag = evaluate(points + step)
        accepted = ~converged & (
            new_loss
            <= loss * (1 + _ROUNDING_TOLERANCE)
            - _SUFFICIENT_DECREASE * step_size * predicted_decrease
        )
        for history, latest in ((steps, step), (grad_diffs, new_gradient - gradient)):
            history[:-1, accepted], history[-1, accepted] = (
                history[1:, accepted],
                latest[accepted],
            )
        points[accepted] += step[accepted]
        loss[accepted], gradient[accepted], hessian_diag[accepted] = (
            new_loss[accepted],
            new_gradient[accepted],
            new_hessian_diag[accepted],
        )
        step_size = np.where(accepted | converged, 1.0, step_size / 4)
        converged |= predicted_decrease < tolerance
        if converged.all():
            break
    return points, converged


def _search_direction(
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
    steps: np.ndarray,
    grad_diffs: np.ndarray,
) -> np.ndarray:
    """Run the two-loop recursion from the inverse Hessian diagonal, skipping pairs without positive curvature."""
    rhos = _safe_divide(1.0, _batched_dot(steps, grad_diffs), 0.0)
    direction, alphas = -gradient, []
    for step, grad_diff, rho in zip(steps[::-1], grad_diffs[::-1], rhos[::-1]):
        alphas.append(rho * _batched_dot(step, direction))
        direction = direction - alphas[-1] * grad_diff
    direction *= (
        _safe_divide(
            _batched_dot(steps[-1], grad_diffs[-1]),
            _batched_dot(grad_diffs[-1], grad_diffs[-1] / hessian_diag),
            1.0,
        )
        / hessian_diag
    )
    for step, grad_diff, rho, alpha in zip(steps, grad_diffs, rhos, reversed(alphas)):
        direction += step * (alpha - rho * _batched_dot(grad_diff, direction))
    return direction


def _batched_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", left, right)[..., None]


def _safe_divide(
    numerator: np.ndarray | float, denominator: np.ndarray, default: float
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full_like(denominator, default),
        where=(denominator > 1e-200) & (numerator > 0),
    )
