"""Estimate lost pickup demand: a session's conversion probability with ideal slots minus that with actual slots."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.draws import DEFAULT_SEED, is_sampled
from aislewise.functions.numeric import to_indicator
from aislewise.models.logistic import LogisticSearchConfig, fit_logistic, sigmoid
from aislewise.models.tree_classifiers import fit_tree_classifier, with_probability
from aislewise.models.tree_settings import TreeSettings
from aislewise.operators.scoring import classification_metrics
from aislewise.plans.pickup.features import (
    build_behavior_features,
    build_offer_features,
    session_volume_features,
)
from aislewise.session import materialize, run_concurrently
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table

HOLDOUT_FRACTION = 0.2
FULL_OPTION_COUNT = 5

_SHARED_FEATURES = (
    "length_tier",
    "events_tier",
    "cart_tier",
    "before_tier",
    "after_tier",
    "zone_tier",
    "daily_orders_tier",
    "eligible",
    "morning",
    "peak",
    "evening",
    "is_sunday",
    "is_weekday",
    "weekday_peak",
    "available_2h",
)
BROWSING_FEATURES = (
    *_SHARED_FEATURES,
    "checkout_before",
    "checkout_after",
    "is_express",
    "is_unknown",
)
CHECKOUT_FEATURES = (
    *_SHARED_FEATURES,
    "order_before",
    "order_after",
    "available_5h",
    "options",
)


def split_labelled_sessions(
    sessions: DataFrame, feature_cols: Sequence[str], label_col: str, seed: int
) -> DataFrame:
    """Return the sessions labelled 0 or 1, with a seeded ``held_out`` flag for the train/holdout split."""
    held_out = is_sampled("visit_token", HOLDOUT_FRACTION, seed).alias("held_out")
    return materialize(
        sessions.filter(F.col(label_col).isin(0, 1)).select(
            "visit_token", label_col, held_out, *feature_cols
        )
    )


def load_browsing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated sessions with their behavior features, volume features and outcomes."""
    behavior_df = build_behavior_features(
        read_table(spark, data_dir, "pickup_sessions")
    )
    return behavior_df.join(session_volume_features(spark, data_dir), "visit_token")


def load_checkout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sessions that reached checkout, joined with their slot offer features."""
    offers = build_offer_features(read_table(spark, data_dir, "pickup_sessions"))
    order_flags = {
        f"order_{direction}": to_indicator(F.col(f"orders_{direction}") > 0)
        for direction in ("before", "after")
    }
    return (
        load_browsing_sessions(spark, data_dir)
        .drop("available_2h")
        .join(offers, "visit_token")
        .withColumns(order_flags)
    )


def estimate_lost_demand(
    sessions: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    ideal_features: Mapping[str, Column],
    outputs: Outputs,
    seed: int,
) -> DataFrame:
    """Fit a conversion model and score each session as observed and with the raw ``ideal_features`` substituted.

    Writes the ``<label_col>_metrics``, ``<label_col>_signs`` and ``<label_col>_coefficients`` reports.
    """
    labelled_df = split_labelled_sessions(sessions, feature_cols, label_col, seed)
    model = fit_logistic(
        labelled_df.filter(~F.col("held_out")),
        feature_cols,
        label_col,
        "visit_token",
        LogisticSearchConfig(seed=seed),
    )
    estimates = labelled_df.select(
        "visit_token",
        label_col,
        (F.array(*ideal_features) != F.array(*ideal_features.values())).alias(
            "improvable"
        ),
        "held_out",
        sigmoid(model.value()).alias("probability"),
        sigmoid(model.value(ideal_features)).alias("ideal_probability"),
    ).withColumn("lost_demand", F.col("ideal_probability") - F.col("probability"))
    metrics = classification_metrics(
        estimates.filter("held_out"), [], label_col, "probability"
    )
    lost_demand = F.col("lost_demand")
    sign_conditions = {
        "positive": lost_demand > 0,
        "zero": lost_demand == 0,
        "negative": lost_demand < 0,
    }
    reports = {
        f"{label_col}_metrics": metrics.withColumn("micro_f1", F.col("accuracy")),
        f"{label_col}_signs": estimates.agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in sign_conditions.items()
            ]
        ),
        f"{label_col}_coefficients": model.coefficients(outputs.spark),
    }
    outputs.write_reports(**reports)
    return estimates


def pickup_precheckout_lost_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the checkout probability each session lost because no slot was available within two hours."""
    sessions = load_browsing_sessions(spark, data_dir)
    ideal_features = _offered_if_eligible("available_2h")
    return estimate_lost_demand(
        sessions,
        BROWSING_FEATURES,
        "reached_checkout",
        ideal_features,
        Outputs(spark, out_dir),
        seed,
    )


def pickup_checkout_lost_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the order probability each checkout lost to long waits or limited pickup slots."""
    ideal_features = _offered_if_eligible("available_2h", "available_5h") | {
        "options": F.lit(FULL_OPTION_COUNT).cast("bigint")
    }
    sessions = load_checkout_sessions(spark, data_dir)
    return estimate_lost_demand(
        sessions,
        CHECKOUT_FEATURES,
        "placed_order",
        ideal_features,
        Outputs(spark, out_dir),
        seed,
    )


def pickup_model_comparison(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare holdout metrics of the logistic checkout model, a random forest and gradient-boosted trees.

    Lost demand estimates use the logistic model; this measures how much predictive performance its simplicity costs.
    """
    label_col = "reached_checkout"
    id_col = "visit_token"
    labelled_df = split_labelled_sessions(
        load_browsing_sessions(spark, data_dir), BROWSING_FEATURES, label_col, seed
    )
    train_df = labelled_df.filter(~F.col("held_out"))
    tree_configs = {
        "forest": TreeSettings("forest", depth=7, trees=30, min_leaf_rows=5, seed=seed),
        "boosting": TreeSettings(
            "boosting", depth=3, trees=20, learning_rate=0.2, seed=seed
        ),
    }

    def fit_tree_model(settings: TreeSettings) -> PipelineModel | None:
        return fit_tree_classifier(
            train_df, BROWSING_FEATURES, label_col, id_col, settings
        )

    logistic_model = fit_logistic(
        train_df, BROWSING_FEATURES, label_col, id_col, LogisticSearchConfig(seed=seed)
    )
    scored_df = labelled_df.filter("held_out").withColumn(
        "logistic", sigmoid(logistic_model.value())
    )
    for name, model in zip(
        tree_configs, run_concurrently(spark, fit_tree_model, tree_configs.values())
    ):
        scored_df = with_probability(scored_df, model, name)
    unpivoted_df = materialize(
        scored_df.unpivot(label_col, ["logistic", *tree_configs], "model", "score")
    )
    return classification_metrics(
        unpivoted_df, ["model"], label_col, "score"
    ).withColumnRenamed("rows", "sessions")


def _offered_if_eligible(*flag_cols: str) -> dict[str, Column]:
    return {name: F.greatest(name, "eligible") for name in flag_cols}
