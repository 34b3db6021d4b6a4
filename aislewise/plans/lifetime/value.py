"""Fit the purchase and spend models and use them to estimate customer lifetime value."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.models.likelihood import LikelihoodFit, maximize_likelihood
from aislewise.plans.lifetime import formulas
from aislewise.plans.lifetime.summary import customer_purchase_summary
from aislewise.session import materialize, run_concurrently
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import literal_table

HISTORY_COLUMNS = ("frequency", "recency", "age")
BGNBD_PARAMETERS = ("r", "alpha", "a", "b")
PARETO_PARAMETERS = ("r", "alpha", "s", "beta")
SPEND_PARAMETERS = ("p", "q", "gamma")


def fit_bgnbd(customers: DataFrame) -> LikelihoodFit:
    """Fit the BG/NBD model, in which each customer has their own purchase rate and may churn after any purchase."""
    initial_params = [(1.0, 3.0, 1.0, 3.0), (0.3, 3.0, 0.7, 2.5), (2.0, 3.0, 0.3, 5.0)]
    return maximize_likelihood(
        customers, HISTORY_COLUMNS, formulas.bgnbd_log_likelihood, initial_params
    )


def fit_pareto_nbd(customers: DataFrame) -> LikelihoodFit:
    """Fit the Pareto/NBD model, in which each customer has their own purchase rate and may churn at any time."""
    initial_params = [
        (1.0, 3.0, 0.5, 5.0),
        (0.5, 10.0, 0.5, 10.0),
        (2.0, 3.0, 0.3, 3.0),
    ]
    return maximize_likelihood(
        customers, HISTORY_COLUMNS, formulas.pareto_log_likelihood, initial_params
    )


def fit_spend(customers: DataFrame) -> LikelihoodFit:
    """Fit the Gamma-Gamma model, in which each repeat buyer's spend varies around their own mean."""
    initial_params = [(5.0, 4.0, gamma) for gamma in (0.5, 5.0, 50.0, 500.0, 5000.0)]
    repeat_buyers = customers.where("frequency > 0")
    return maximize_likelihood(
        repeat_buyers,
        ("frequency", "money"),
        formulas.spend_log_likelihood,
        initial_params,
    )


def expected_purchases(fit: LikelihoodFit, weeks: float) -> Column:
    """Return a customer's expected purchase count over the next ``weeks`` weeks under the BG/NBD model."""

    @F.pandas_udf("double")
    def predict_purchases(
        frequency: pd.Series, recency: pd.Series, age: pd.Series
    ) -> pd.Series:
        history = (column.to_numpy() for column in (frequency, recency, age))
        return pd.Series(
            formulas.bgnbd_expected_purchases(fit.parameters, weeks, *history)
        )

    return predict_purchases(*HISTORY_COLUMNS)


def expected_spend(fit: LikelihoodFit) -> Column:
    """Return a customer's mean purchase value, shrunk toward the population mean, or null if it is not finite."""
    p, q, gamma = fit.parameters
    denominator = p * F.col("frequency") + q - 1
    return F.when(
        denominator > 0, p * (gamma + F.col("frequency") * F.col("money")) / denominator
    )


def purchase_model_bgnbd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum-likelihood parameters of the BG/NBD repeat purchase model."""
    customers = materialize(customer_purchase_summary(spark, data_dir))
    return _fit_to_table(spark, fit_bgnbd(customers), BGNBD_PARAMETERS)


def purchase_model_pareto_nbd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum-likelihood parameters of the Pareto/NBD repeat purchase model."""
    customers = materialize(customer_purchase_summary(spark, data_dir))
    return _fit_to_table(spark, fit_pareto_nbd(customers), PARETO_PARAMETERS)


def spend_model_gamma_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum-likelihood parameters of the Gamma-Gamma model of spend per purchase."""
    customers = materialize(customer_purchase_summary(spark, data_dir))
    return _fit_to_table(spark, fit_spend(customers), SPEND_PARAMETERS)


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weeks: float = 4.0,
    top: int = 5,
) -> DataFrame:
    """Predict each customer's purchase count over the next ``weeks`` weeks and their spend per purchase.

    Writes the ``purchase_parameters``, ``spend_parameters`` and ``top_customers`` reports.
    """
    customers = materialize(customer_purchase_summary(spark, data_dir))
    purchase_fit, spend_fit = run_concurrently(
        spark, lambda fit_fn: fit_fn(customers), (fit_bgnbd, fit_spend)
    )
    predictions = customers.select(
        "user_id",
        "frequency",
        expected_purchases(purchase_fit, weeks).alias("expected_purchases"),
        expected_spend(spend_fit).alias("expected_spend"),
    )
    predictions = materialize(predictions)
    Outputs(spark, out_dir).write_reports(
        purchase_parameters=_fit_to_table(spark, purchase_fit, BGNBD_PARAMETERS),
        spend_parameters=_fit_to_table(spark, spend_fit, SPEND_PARAMETERS),
        top_customers=predictions.orderBy(
            F.desc("expected_purchases"), "user_id"
        ).limit(top),
    )
    return predictions


def _fit_to_table(
    spark: SparkSession, fit: LikelihoodFit, param_names: tuple[str, ...]
) -> DataFrame:
    schema = ", ".join(
        [
            "customers bigint",
            *[f"{name} double" for name in ("log_likelihood", *param_names)],
        ]
    )
    return literal_table(
        spark, [(fit.rows, fit.log_likelihood, *fit.parameters)], schema
    )
