"""Test purchase and spend models against reference formulas and simulated customers."""

import math

import numpy as np
import pytest

from aislewise.plans import lifetime
from aislewise.plans.lifetime import formulas, value
from aislewise.plans.lifetime.sql import CUSTOMER_PURCHASE_SUMMARY
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import literal_table
from tests.comparison import to_pandas, query_to_pandas

HISTORIES = [(0, 0.0, 0.0), (0, 0.0, 8.0), (1, 0.5, 8.0), (6, 7.0, 7.0), (25, 3.0, 8.5)]


def beta(a, b):
    return math.gamma(a) * math.gamma(b) / math.gamma(a + b)


def evaluate_single_history(formula, *args):
    *leading_args, history = args
    return formula(*leading_args, *np.array(history, dtype=float)[:, None])[0]


@pytest.mark.parametrize("history", HISTORIES)
def test_bgnbd_formulas(history):
    x, t, age = history
    r, alpha, a, b = (0.3, 1.4, 0.8, 2.4)
    churned = beta(a + 1, b + x - 1) / (alpha + t) ** (r + x) if x else 0
    active = beta(a, b + x) / (alpha + age) ** (r + x)
    likelihood = (
        math.gamma(r + x) * alpha**r / math.gamma(r) / beta(a, b) * (active + churned)
    )
    actual = evaluate_single_history(
        formulas.bgnbd_log_likelihood, (r, alpha, a, b), history
    )
    assert actual == pytest.approx(math.log(likelihood), abs=1e-9)

    z = 4 / (alpha + age + 4)
    n = np.arange(500)
    series = (
        1
        + np.cumprod(
            (r + x + n) * (b + x + n) / (a + b + x - 1 + n) / (n + 1) * z
        ).sum()
    )
    expected = (
        (a + b + x - 1)
        / (a - 1)
        * (1 - (1 - z) ** (r + x) * series)
        / (1 + churned / active)
    )
    assert evaluate_single_history(
        formulas.bgnbd_expected_purchases, (r, alpha, a, b), 4, history
    ) == pytest.approx(expected)


@pytest.mark.parametrize("history", HISTORIES)
@pytest.mark.parametrize("parameters", [(0.6, 10.0, 0.6, 12.0), (2.0, 0.5, 0.2, 0.05)])
def test_pareto_likelihood(history, parameters):
    (x, t, age), (r, alpha, s, rate) = history, parameters
    u = np.linspace(t, age, 400_001)
    integral = np.trapezoid((alpha + u) ** -(r + x) * (rate + u) ** -(s + 1), u)
    bracketed_term = (alpha + age) ** -(r + x) * (rate + age) ** -s + s * integral
    likelihood = math.gamma(r + x) * alpha**r * rate**s / math.gamma(r) * bracketed_term
    assert evaluate_single_history(
        formulas.pareto_log_likelihood, parameters, history
    ) == pytest.approx(math.log(likelihood), abs=1e-7)


def test_expected_purchases_are_finite_for_high_frequency_customers():
    assert (
        20
        < evaluate_single_history(
            formulas.bgnbd_expected_purchases,
            (0.3, 1.4, 1.0, 2.4),
            4,
            (3000, 500.0, 500.0),
        )
        < 25
    )


def test_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(8)
    num_customers = 6000
    purchase_times = rng.exponential(
        1 / rng.gamma(0.8, 1 / 2.0, (num_customers, 1)), (num_customers, 200)
    ).cumsum(axis=1)
    frequency = np.minimum(
        (purchase_times <= 40).sum(axis=1),
        rng.geometric(rng.beta(1.5, 6.0, num_customers)),
    )
    recency = np.where(
        frequency > 0, purchase_times[np.arange(num_customers), frequency - 1], 0
    )
    avg_spend = rng.gamma(
        6.0 * frequency, 1 / rng.gamma(4.0, 1 / 15.0, num_customers)
    ) / np.maximum(frequency, 1)
    rows = zip(frequency, recency, [40.0] * num_customers, avg_spend)
    customers = literal_table(
        spark, rows, "frequency bigint, recency double, age double, money double"
    )
    assert value.fit_bgnbd(customers).parameters == pytest.approx(
        (0.8, 2.0, 1.5, 6.0), rel=0.2
    )
    assert value.fit_spend(customers).parameters == pytest.approx(
        (6.0, 4.0, 15.0), rel=0.2
    )


@pytest.mark.parametrize(
    ("job", "formula", "columns", "least_frequency"),
    [
        (
            lifetime.purchase_model_bgnbd,
            formulas.bgnbd_log_likelihood,
            value.HISTORY_COLUMNS,
            0,
        ),
        (
            lifetime.purchase_model_pareto_nbd,
            formulas.pareto_log_likelihood,
            value.HISTORY_COLUMNS,
            0,
        ),
        (
            lifetime.spend_model_gamma_gamma,
            formulas.spend_log_likelihood,
            ("frequency", "money"),
            1,
        ),
    ],
)
def test_fitted_parameters_locally_maximize_likelihood(
    spark, data_dir, job, formula, columns, least_frequency
):
    customers = query_to_pandas(
        data_dir,
        f"FROM ({CUSTOMER_PURCHASE_SUMMARY}) WHERE frequency >= {least_frequency}",
    )
    num_customers, log_likelihood, *parameters = job(spark, data_dir).first()
    history = customers[list(columns)].to_numpy().T
    assert num_customers == len(customers)
    assert formula(parameters, *history).sum() == pytest.approx(log_likelihood)
    perturbations = (
        np.random.default_rng(9).normal(size=(300, len(parameters)))
        * np.geomspace(1e-3, 2, 300)[:, None]
    )
    assert (
        max(
            formula(parameters * np.exp(delta), *history).sum()
            for delta in perturbations
        )
        < log_likelihood + 1e-4
    )


def test_lifetime_value_uses_published_parameters_for_all_customers(
    spark, data_dir, tmp_path
):
    lifetime_values = to_pandas(
        lifetime.customer_lifetime_value(spark, data_dir, str(tmp_path)), "user_id"
    )
    customers = query_to_pandas(data_dir, f"{CUSTOMER_PURCHASE_SUMMARY} ORDER BY 1")
    outputs = Outputs(spark, str(tmp_path))
    purchase_params = outputs.read_table("purchase_parameters").first()[2:]
    p, q, gamma = outputs.read_table("spend_parameters").first()[2:]
    history = customers[list(value.HISTORY_COLUMNS)].to_numpy().T
    assert np.allclose(
        lifetime_values.expected_purchases,
        formulas.bgnbd_expected_purchases(purchase_params, 4, *history),
    )
    assert np.allclose(
        lifetime_values.expected_spend,
        p * (gamma + history[0] * customers.money) / (p * history[0] + q - 1),
    )
    top_customers = to_pandas(outputs.read_table("top_customers"))
    assert sorted(top_customers.expected_purchases) == pytest.approx(
        sorted(lifetime_values.expected_purchases)[-5:]
    )
