"""Models of the effect of lost demand on visits and churn, with sensitivity analyses for increased exposure."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.aggregates import regression_metrics
from aislewise.functions.draws import DEFAULT_SEED, is_sampled, random_bucket
from aislewise.models.linear import LinearModel, fit_penalized, least_squares_summary
from aislewise.models.logistic import LogisticSearchConfig, fit_logistic, sigmoid
from aislewise.operators.reshape import explode_literals, stack_columns
from aislewise.plans.retention.cohorts import COHORT_START, RetentionStudy, read_study
from aislewise.plans.retention.features import (
    build_account_features,
    build_activity_features,
    build_exposure_features,
)
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs

EXPOSURE_COLUMN = "unconverted_per_visit"
FEATURES = (
    EXPOSURE_COLUMN,
    "visit_days",
    "order_days",
    "visit_interval",
    "retailers",
    "daily_retailers",
    "has_phone",
    "is_male",
    "is_female",
)
PENALTIES = (
    0.0001,
    0.0003,
    0.0006,
    0.001,
    0.003,
    0.006,
    0.01,
    0.03,
    0.06,
    0.1,
    0.3,
    0.6,
    1.0,
)
INVERSE_STRENGTHS = tuple(10.0**power for power in range(-4, 6))
HOLDOUT_FRACTION = 0.1
NUM_FOLDS = 10
EXPOSURE_STEPS = range(5)


def build_model_dataset(
    study: RetentionStudy, user_type: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return users of one membership type with ``FEATURES``, the change in visit days as ``label``, and churn."""
    return materialize(
        build_activity_features(study.feature_rows)
        .filter(F.col("type_last") == user_type)
        .join(
            build_exposure_features(study.feature_rows).dropna(
                subset=[EXPOSURE_COLUMN]
            ),
            "user_id",
        )
        .join(build_account_features(study.cohort, study.accounts), "user_id")
        .join(study.cohort, "user_id")
        .select(
            "user_id",
            *FEATURES,
            (F.col("label_visits") - F.col("visit_days")).alias("label"),
            F.col("churn_28").alias("churned"),
            is_sampled("user_id", HOLDOUT_FRACTION, seed).alias("held_out"),
        )
    )


def with_exposure_steps(users: DataFrame, step_size: float) -> DataFrame:
    """Explode each user into one row per ``step``, with that step's exposure increase as ``delta``."""
    return users.withColumn("step", explode_literals(EXPOSURE_STEPS)).withColumn(
        "delta", F.col("step") * step_size
    )


def visit_change_regression(
    spark: SparkSession,
    data_dir: str,
    start: date = COHORT_START,
    user_type: str = "paid_express",
) -> DataFrame:
    """Regress the change in visits on exposure and activity by least squares, with significance tests."""
    users = build_model_dataset(read_study(spark, data_dir, start), user_type)
    return least_squares_summary(users, FEATURES, "label").withColumnRenamed(
        "rows", "users"
    )


def lost_demand_visit_impact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = COHORT_START,
    user_type: str = "paid_express",
    kind: str = "lasso",
    step_size: float = 0.008,
    extracts: tuple[str, ...] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each user's change in visits as exposure increases, using 'lasso', 'ridge' or 'elastic_net'.

    Writes ``visit_coefficients``, ``visit_errors`` and ``visit_sensitivity``.
    """
    users = build_model_dataset(
        read_study(spark, data_dir, start, extracts), user_type, seed
    )
    fold = random_bucket("user_id", NUM_FOLDS, seed)
    model = fit_penalized(
        users.filter(~F.col("held_out")), FEATURES, "label", fold, PENALTIES, kind
    )
    impact = with_exposure_steps(users, step_size).select(
        "user_id",
        "step",
        "delta",
        "label",
        "visit_days",
        "held_out",
        F.lit(model.penalty).alias("penalty"),
        _predict_at_raised_exposure(model).alias("prediction"),
        (
            (_predict_at_raised_exposure(model) - model.value()) / F.col("visit_days")
        ).alias("change_per_visit"),
    )
    holdout = impact.filter("held_out")
    Outputs(spark, out_dir).write_reports(
        visit_coefficients=model.coefficients(spark),
        visit_errors=holdout.filter("step = 0").agg(
            *regression_metrics("label", "prediction")
        ),
        visit_sensitivity=_average_by_delta(holdout, "prediction", "change_per_visit"),
    )
    return impact


def visit_model_exposure_ablation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = COHORT_START,
    user_type: str = "paid_express",
    kind: str = "lasso",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the visit model with and without exposure; ``mse_gain`` is the drop in holdout MSE from including it.

    Writes ``ablation_errors`` and ``ablation_coefficients``.
    """
    users = build_model_dataset(read_study(spark, data_dir, start), user_type, seed)
    training = users.filter(~F.col("held_out"))
    fold = random_bucket("user_id", NUM_FOLDS, seed)
    feature_sets = {
        "with": FEATURES,
        "without": [name for name in FEATURES if name != EXPOSURE_COLUMN],
    }
    models = {
        variant: fit_penalized(training, features, "label", fold, PENALTIES, kind)
        for variant, features in feature_sets.items()
    }
    scored = users.select(
        "user_id",
        "label",
        "held_out",
        *[
            F.lit(model.penalty).alias(f"penalty_{variant}")
            for variant, model in models.items()
        ],
        *[
            model.value().alias(f"prediction_{variant}")
            for variant, model in models.items()
        ],
    )
    holdout = scored.filter("held_out")
    predictions = holdout.select(
        "label",
        stack_columns(
            {variant: f"prediction_{variant}" for variant in models},
            "model",
            "prediction",
        ),
    )
    full_coefficients, ablated_coefficients = (
        model.coefficients(spark).withColumns(
            {"model": F.lit(variant), "penalty": F.lit(model.penalty)}
        )
        for variant, model in models.items()
    )
    Outputs(spark, out_dir).write_reports(
        ablation_errors=predictions.groupBy("model").agg(
            *regression_metrics("label", "prediction")
        ),
        ablation_coefficients=full_coefficients.union(ablated_coefficients),
    )
    mse_gain = holdout.selectExpr(
        "avg(pow(prediction_without - label, 2) - pow(prediction_with - label, 2))"
    ).first()[0]
    return scored.withColumn("mse_gain", F.lit(mse_gain).cast("double"))


def lost_demand_churn_impact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = COHORT_START,
    user_type: str = "non_express",
    step_size: float = 0.004,
    extracts: tuple[str, ...] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each user's churn probability as exposure increases.

    Writes ``churn_coefficients`` and ``churn_sensitivity``.
    """
    users = build_model_dataset(
        read_study(spark, data_dir, start, extracts), user_type, seed
    )
    search_config = LogisticSearchConfig(
        INVERSE_STRENGTHS, folds=8, criterion="log_loss", scaling="standard", seed=seed
    )
    model = fit_logistic(
        users.filter(~F.col("held_out")), FEATURES, "churned", "user_id", search_config
    )
    probability = sigmoid(_predict_at_raised_exposure(model))
    impact = with_exposure_steps(users, step_size).select(
        "user_id",
        "step",
        "delta",
        "churned",
        "held_out",
        probability.alias("probability"),
        (probability - sigmoid(model.value())).alias("change"),
    )
    Outputs(spark, out_dir).write_reports(
        churn_coefficients=model.coefficients(spark),
        churn_sensitivity=_average_by_delta(
            impact.filter("held_out"), "probability", "change"
        ),
    )
    return impact


def _predict_at_raised_exposure(model: LinearModel) -> Column:
    return model.value({EXPOSURE_COLUMN: F.col(EXPOSURE_COLUMN) + F.col("delta")})


def _average_by_delta(impact: DataFrame, *columns: str) -> DataFrame:
    return impact.groupBy("delta").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in columns]
    )
