"""Newton's method for a batch of generalized linear models trained in the same passes over the data."""

from collections.abc import Callable

import numpy as np

from aislewise.models import warn_unconverged

MAX_PASSES = 60


def derivatives(
    design: np.ndarray,
    loss: np.ndarray,
    first_derivative: np.ndarray,
    second_derivative: np.ndarray,
) -> np.ndarray:
    """Return one row per model with the total loss, its gradient and the upper triangle of its Hessian.

    ``loss`` and its derivatives with respect to the linear predictor have a row per example and a column per model.
    """
    row_idx, col_idx = np.triu_indices(design.shape[1])
    columns = np.ascontiguousarray(design.T)
    return np.c_[
        loss.sum(axis=0),
        (columns @ first_derivative).T,
        ((columns[row_idx] * columns[col_idx]) @ second_derivative).T,
    ]


class NewtonOptimizer:
    """Batched Newton optimizer that halves a model's step whenever it increases the loss.

    The last axis of ``start`` holds the intercept and the weights; the second-to-last corresponds to ``penalties``.
    ``progress`` holds all the state needed to resume, so it can be serialized between passes.
    """

    def __init__(
        self, start: np.ndarray, penalties: np.ndarray, rows: int, tolerance: float
    ):
        self.progress = {
            "accepted": start,
            "step": np.zeros_like(start),
            "lowest": np.inf,
        }
        self.hessian = None
        self._shrink = penalties[:, None] * (np.arange(start.shape[-1]) > 0)
        self._rows, self._tolerance = rows, tolerance

    @property
    def best(self) -> np.ndarray:
        """The best coefficients so far."""
        return self.progress["accepted"]

    @property
    def trial(self) -> np.ndarray:
        """The coefficients to evaluate next."""
        return self.best + self.progress["step"]

    def advance(self, sums: np.ndarray) -> bool:
        """Take a step using the summed ``derivatives`` at ``trial``.

        Return True once every model's predicted loss decrease per row is below the tolerance.
        """
        trial = self.trial
        num_terms = self.trial.shape[-1]
        row_idx, col_idx = np.triu_indices(num_terms)
        sums = sums.reshape(*trial.shape[:-1], -1)
        loss = sums[..., 0] + (self._shrink * trial**2).sum(axis=-1) / 2
        gradient = sums[..., 1 : num_terms + 1] + self._shrink * trial
        self.hessian = np.zeros((*trial.shape, num_terms))
        self.hessian[..., row_idx, col_idx] = self.hessian[..., col_idx, row_idx] = (
            sums[..., num_terms + 1 :]
        )
        # A small ridge term on the diagonal keeps steps finite when features are collinear.
        self.hessian += (self._shrink + 1e-12 * self._rows)[..., None] * np.eye(
            num_terms
        )

        improved = loss <= self.progress["lowest"] + 1e-12 * self._rows
        safe_hessian = np.where(
            improved[..., None, None], self.hessian, np.eye(num_terms)
        )
        newton_step = -np.linalg.solve(safe_hessian, gradient[..., None])[..., 0]
        converged = bool(
            improved.all()
            and (
                -(gradient * newton_step).sum(axis=-1) < self._tolerance * self._rows
            ).all()
        )
        self.progress = {
            "accepted": (
                trial + newton_step
                if converged
                else np.where(improved[..., None], trial, self.best)
            ),
            "step": np.where(
                improved[..., None], newton_step, self.progress["step"] / 2
            ),
            "lowest": np.where(improved, loss, self.progress["lowest"]),
        }
        return converged


def minimize(
    evaluate: Callable[[np.ndarray], np.ndarray], optimizer: NewtonOptimizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best coefficients and their Hessians; ``evaluate`` sums ``derivatives`` over all rows."""
    if not any(optimizer.advance(evaluate(optimizer.trial)) for _ in range(MAX_PASSES)):
        warn_unconverged("Newton's method", f"{MAX_PASSES} passes")
    return optimizer.best, optimizer.hessian
