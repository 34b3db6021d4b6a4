"""Distributed model fitting. Rows stay on the executors; only aggregates and parameters are collected."""

import warnings


def warn_unconverged(method: str, limit: str) -> None:
    """Warn that a fit reached a limit before converging, so its result may be inaccurate."""
    warnings.warn(
        f"{method} has not converged within {limit}", RuntimeWarning, stacklevel=3
    )
