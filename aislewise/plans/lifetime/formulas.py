"""Log-likelihoods and expectations of the customer-base models, vectorized over customers.

BG/NBD: Fader, Hardie and Lee (2005). Pareto/NBD: Schmittlein, Morrison and Colombo (1987).
Gamma-Gamma: Fader and Hardie (2013). All are computed in log space to avoid overflow for high-frequency buyers.
"""

import math
from collections.abc import Sequence

import numpy as np

from aislewise.models.distributions import beta_quadrature, unit_quadrature

Parameters = Sequence[float]
Values = np.ndarray

_NODES, _WEIGHTS = unit_quadrature(32)


def bgnbd_log_likelihood(
    parameters: Parameters, frequency: Values, recency: Values, age: Values
) -> Values:
    """Compute the BG/NBD log-likelihood: the customer is still active or dropped out right after the last purchase."""
    r, alpha, a, b = parameters
    log_survival = _log_rising_factorial(b, frequency) - _log_rising_factorial(
        a + b, frequency
    )
    log_odds_inactive = _log_odds_inactive(parameters, frequency, recency, age)
    return (
        _purchase_log_likelihood(r, alpha, frequency, age)
        + log_survival
        + np.logaddexp(0, log_odds_inactive)
    )


def pareto_log_likelihood(
    parameters: Parameters, frequency: Values, recency: Values, age: Values
) -> Values:
    """Compute the Pareto/NBD log-likelihood: the customer is still active or dropped out at any time since the last purchase."""
    r, alpha, s, beta = parameters

    def prob_active_no_purchase(delay: Values) -> Values:
        return np.exp(
            -(r + frequency) * np.log1p(delay / (alpha + recency))
            - s * np.log1p(delay / (beta + recency))
        )

    # Integrate over dropout time on a log scale, normalized by the integrand's decay length.
    decay_length = 1 / (
        (r + frequency) / (alpha + recency) + (s + 1) / (beta + recency)
    )
    upper_limit = np.log1p((age - recency) / decay_length)
    delays = decay_length * np.expm1(np.outer(_NODES, upper_limit))
    dropout_hazard = s / (beta + recency + delays)
    dropout_prob = upper_limit * (
        _WEIGHTS
        @ (prob_active_no_purchase(delays) * dropout_hazard * (delays + decay_length))
    )

    log_likelihood_at_recency = _purchase_log_likelihood(
        r, alpha, frequency, recency
    ) - s * np.log1p(recency / beta)
    return log_likelihood_at_recency + np.log(
        dropout_prob + prob_active_no_purchase(age - recency)
    )


def spend_log_likelihood(
    parameters: Parameters, frequency: Values, money: Values
) -> Values:
    """Compute the Gamma-Gamma log-likelihood of a repeat buyer's mean purchase value."""
    p, q, gamma = parameters
    unique_frequencies, inverse = np.unique(frequency, return_inverse=True)
    log_normalizer = np.array(
        [
            math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q)
            for x in unique_frequencies
        ]
    )[inverse]
    total_spend = frequency * money
    return (
        log_normalizer
        - np.log(money)
        - q * np.log1p(total_spend / gamma)
        - p * frequency * np.log1p(gamma / total_spend)
    )


def bgnbd_expected_purchases(
    parameters: Parameters,
    weeks: float,
    frequency: Values,
    recency: Values,
    age: Values,
) -> Values:
    """Compute the expected number of purchases in the next ``weeks`` under BG/NBD.

    This evaluates the published hypergeometric form as an expectation over the customer's dropout probability,
    which stays finite and positive for every frequency and parameter value.
    """
    r, alpha, a, b = parameters
    expected_if_active = np.empty(len(frequency))
    for count in np.unique(frequency):
        dropout_probs, weights = beta_quadrature(a, b + count, 64)
        mask = frequency == count
        exposure = np.outer(weeks / (alpha + age[mask]), dropout_probs)
        expected_if_active[mask] = (
            -np.expm1(-(r + count) * np.log1p(exposure)) / dropout_probs @ weights
        )
    return expected_if_active * np.exp(
        -np.logaddexp(0, _log_odds_inactive(parameters, frequency, recency, age))
    )


def _log_odds_inactive(
    parameters: Parameters, frequency: Values, recency: Values, age: Values
) -> Values:
    r, alpha, a, b = parameters
    inactivity_term = (r + frequency) * np.log1p((age - recency) / (alpha + recency))
    return np.where(
        frequency > 0,
        np.log(a / (b + np.maximum(frequency - 1, 0))) + inactivity_term,
        -np.inf,
    )


def _purchase_log_likelihood(
    r: float, alpha: float, frequency: Values, weeks: Values
) -> Values:
    """Compute the log-likelihood of a customer's purchases, given that they were active throughout ``weeks``."""
    return (
        _log_rising_factorial(r, frequency)
        - r * np.log1p(weeks / alpha)
        - frequency * np.log(alpha + weeks)
    )


def _log_rising_factorial(start: float, num_factors: Values) -> Values:
    """Return the log of start * (start + 1) * ... * (start + num_factors - 1)."""
    return np.r_[0.0, np.log(start + np.arange(num_factors.max())).cumsum()][
        num_factors.astype(int)
    ]
