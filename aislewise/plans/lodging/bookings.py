"""Train booking request models and evaluate prediction scores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.aggregates import share
from aislewise.functions.draws import DEFAULT_SEED, is_sampled
from aislewise.functions.numeric import dot_product, vector
from aislewise.models.linear import importance_table
from aislewise.models.logistic import (
    LogisticSearchConfig,
    fit_logistic_by_group,
    sigmoid,
)
from aislewise.operators.joins import lookup
from aislewise.operators.profiling import group_by_segment
from aislewise.operators.scoring import (
    best_thresholds,
    classification_metrics,
    threshold_sweep,
)
from aislewise.plans.lodging.listings import build_night_features
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_export, read_table, read_tables

HOLDOUT_FRACTION = 0.2


@dataclass(frozen=True)
class BookingModels:
    """The pooled and per-market models, with the labelled ``nights`` and the names of their ``features``."""

    nights: DataFrame
    features: list[str]
    pooled: Row | None
    by_market: DataFrame


def fit_booking_models(
    nights: DataFrame, calendar: DataFrame, seed: int
) -> BookingModels:
    """Fit the pooled and per-market models in the same passes. Markets with only one label class get no model."""
    passthrough_cols = ("market", "requested", "held_out")
    labelled_df = nights.dropna(subset=["market", "requested"]).withColumn(
        "held_out", is_sampled("row_id", HOLDOUT_FRACTION, seed)
    )
    features_df = materialize(
        build_night_features(
            labelled_df,
            calendar,
            labelled_df.filter(~F.col("held_out")),
            *passthrough_cols
        )
    )
    # Duplicate each training row: one copy for its market's model, one with a null scope for the pooled model.
    train_df = features_df.filter(~F.col("held_out")).withColumn(
        "scope", F.explode(F.array("market", F.lit(None)))
    )
    feature_cols = features_df.drop("row_id", *passthrough_cols).columns
    models = fit_logistic_by_group(
        train_df,
        "scope",
        feature_cols,
        "requested",
        "row_id",
        LogisticSearchConfig(seed=seed),
    )
    market_models = models.filter(
        "scope is not null and label_mean > 0 and label_mean < 1"
    )
    return BookingModels(
        features_df,
        feature_cols,
        models.filter("scope is null").first(),
        market_models.withColumnRenamed("scope", "market"),
    )


def booking_request_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each night's booking request probability with the pooled model and its market's model.

    If ``export_path`` is set, nights are read from that TSV export. Writes ``booking_thresholds`` and
    ``booking_coefficients``.
    """
    if export_path:
        nights = read_export(spark, export_path, "listing_nights", separator="\t")
    else:
        nights = read_table(spark, data_dir, "listing_nights")
    models = fit_booking_models(
        nights, read_table(spark, data_dir, "calendar_days"), seed
    )
    outputs = Outputs(spark, out_dir)
    coefficients = outputs.write_table("booking_coefficients", models.by_market)
    feature_vector = vector(models.features)
    pooled_model = models.pooled
    pooled_log_odds = (
        pooled_model.intercept + dot_product(F.lit(pooled_model.slopes), feature_vector)
        if pooled_model
        else F.lit(0.0)
    )
    scored_df = lookup(
        models.nights,
        coefficients.select("market", "intercept", "slopes"),
        ["market"],
        "left",
    ).select(
        "row_id",
        "market",
        "requested",
        "held_out",
        sigmoid(pooled_log_odds).alias("pooled_probability"),
        sigmoid(F.col("intercept") + dot_product("slopes", feature_vector)).alias(
            "market_probability"
        ),
    )
    holdout_df = (
        scored_df.filter("held_out")
        .unpivot(
            ["market", "requested"],
            ["pooled_probability", "market_probability"],
            "model",
            "score",
        )
        .withColumn(
            "market", F.when(F.col("model") == "market_probability", F.col("market"))
        )
    )
    outputs.write_csv(
        "booking_thresholds",
        best_thresholds(holdout_df, ["model", "market"], "requested", "score"),
    )
    return scored_df


def booking_feature_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank the features of each market's booking model by standardized coefficient."""
    nights, calendar = read_tables(spark, data_dir, "listing_nights", "calendar_days")
    return importance_table(
        fit_booking_models(nights, calendar, seed).by_market, "market"
    )


def booking_score_metrics(
    spark: SparkSession, data_dir: str, score: str = "click_score"
) -> DataFrame:
    """Compute per-market accuracy, F1, log loss and exact AUC of a score column as a predictor of requests."""
    metrics = classification_metrics(
        _read_scored_nights(spark, data_dir, score), ["market"], "requested", score
    )
    return metrics.withColumnRenamed("rows", "nights")


def booking_threshold_sweep(
    spark: SparkSession, data_dir: str, score: str = "click_score", steps: int = 30
) -> DataFrame:
    """Compute per-market precision, recall and F1 at evenly spaced score thresholds, and flag the best threshold."""
    return threshold_sweep(
        _read_scored_nights(spark, data_dir, score),
        ["market"],
        "requested",
        score,
        steps,
    )


def booking_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking request rate overall and by market, room type, instant booking and month."""
    nights = read_table(spark, data_dir, "listing_nights").dropna(subset=["requested"])
    nights = nights.withColumn("month", F.month("night"))
    segments = group_by_segment(
        nights, ["market", "room_type", "instant_book", "month"]
    )
    return segments.agg(
        F.count("*").alias("nights"), share("requested").alias("request_rate")
    )


def _read_scored_nights(
    spark: SparkSession, data_dir: str, score_col: str
) -> DataFrame:
    return read_table(spark, data_dir, "listing_nights").filter(
        F.col("market").isNotNull() & F.col(score_col).between(0, 1)
    )
