"""Tail probabilities and quadrature rules that NumPy lacks."""

import math

import numpy as np


def normal_two_sided_p_value(z: float) -> float:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def t_two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of ``t`` under Student's t distribution with ``dof`` degrees of freedom.

    With t = sqrt(dof) * tan(a) the density is proportional to cos(a) ** (dof - 1), which is
    smooth and negligible beyond a few multiples of 1 / sqrt(dof).
    """
    nodes, weights = unit_quadrature(96)

    def integrate_tail(angle: float) -> float:
        width = min(math.pi / 2 - angle, 12 / math.sqrt(dof))
        log_cosine = -0.5 * np.log1p(np.tan(angle + width * nodes) ** 2)
        return width * float(weights @ np.exp((dof - 1) * log_cosine))

    return integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0.0)


def unit_quadrature(num_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre nodes and weights for integrals over [0, 1]."""
    nodes, weights = np.polynomial.legendre.leggauss(num_nodes)
    return (nodes + 1) / 2, weights / 2


def beta_quadrature(
    a: float, b: float, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature nodes and weights for expectations under Beta(a, b) (Golub and Welsch 1969)."""
    k = np.arange(1, num_nodes)
    s = a + b + 2 * k - 2
    diagonal = np.r_[a / (a + b), (1 + (a - b) * (a + b - 2) / (s * (s + 2))) / 2]
    ratio = np.r_[1.0, (s[1:] - k[1:]) / (s[1:] - 1)]
    off_diagonal = np.sqrt(k * (k - 1 + a) * (k - 1 + b) * ratio / (s**2 * (s + 1)))
    nodes, eigenvectors = np.linalg.eigh(np.diag(diagonal) + np.diag(off_diagonal, -1))
    return nodes.clip(1e-300, 1), eigenvectors[0] ** 2
