"""Shopper conversion from signup to first trip: funnel metrics, cohort analysis and prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.dates import is_weekend
from aislewise.functions.draws import DEFAULT_SEED, is_sampled
from aislewise.functions.numeric import clip, to_indicator, fill_null
from aislewise.models.logistic import LogisticSearchConfig
from aislewise.models.pooled_trees import fit_pooled_trees
from aislewise.models.sparse_logistic import fit_sparse_logistic
from aislewise.models.tree_model import feature_importances, with_prediction
from aislewise.models.tree_settings import TreeSettings
from aislewise.operators.profiling import group_by_segment
from aislewise.operators.scoring import best_thresholds
from aislewise.operators.series import sum_over_group
from aislewise.session import materialize, run_concurrently
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table

# Maps each funnel stage to (output count column, source date column).
FUNNEL_STAGES = {
    "check": ("checked", "check_date"),
    "vehicle": ("with_vehicle", "vehicle_date"),
    "trip": ("converted", "first_trip_date"),
}
MAX_DELAY_DAYS = 30
DEFAULT_VEHICLE_AGE = 23
HOLDOUT_FRACTION = 0.2
CATEGORICAL_FEATURES = ("signup_os", "channel")

_NUMERIC_FEATURES = ("check_days", "vehicle_days", "between_days", "vehicle_age")


def applicants(shoppers: DataFrame) -> DataFrame:
    """Build features for applicants with no step delayed over a month. Null delays become ``MAX_DELAY_DAYS + 1``."""
    delays = {
        "check_days": F.datediff("check_date", "signup_date"),
        "vehicle_days": F.datediff("vehicle_date", "signup_date"),
        "between_days": F.datediff("vehicle_date", "check_date"),
    }
    vehicle_age = F.year("signup_date") + 1 - F.nullif("vehicle_year", F.lit(0))
    exceeds_max_delay = fill_null(
        F.greatest(delays["check_days"], delays["vehicle_days"]) > MAX_DELAY_DAYS, False
    )
    return shoppers.filter(~exceeds_max_delay).select(
        "shopper_id",
        "signup_os",
        "channel",
        *[
            fill_null(delay, MAX_DELAY_DAYS + 1).alias(name)
            for name, delay in delays.items()
        ],
        fill_null(vehicle_age, DEFAULT_VEHICLE_AGE).alias("vehicle_age"),
        to_indicator(F.col("check_date").isNotNull()).alias("is_checked"),
        to_indicator(F.col("vehicle_date").isNotNull()).alias("has_vehicle"),
        is_weekend("signup_date").alias("weekend_signup"),
        F.col("first_trip_date").isNotNull().alias("converted"),
    )


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute applicant counts and median days to each funnel stage, overall and by city, device and channel."""
    # An exact median keeps one counter per distinct value, which is cheap for low-cardinality day counts.
    delays = {
        stage: F.datediff(date_col, "signup_date")
        for stage, (_, date_col) in FUNNEL_STAGES.items()
    }
    medians = [
        F.median(delay).alias(f"median_{stage}_days") for stage, delay in delays.items()
    ]
    return group_by_segment(
        read_table(spark, data_dir, "shoppers"), ["city", "signup_os", "channel"]
    ).agg(
        F.count("*").alias("signups"),
        *[
            F.count(date_col).alias(count_col)
            for count_col, date_col in FUNNEL_STAGES.values()
        ],
        (F.count("first_trip_date") / F.count("*")).alias("conversion_rate"),
        *medians,
    )


def signup_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each weekly signup cohort by first trip date, including applicants who never converted."""
    cohort_size = sum_over_group("shoppers", "cohort_week")
    converted_count = sum_over_group(
        F.col("shoppers") * to_indicator(F.col("first_trip_date").isNotNull()),
        "cohort_week",
    )
    return (
        read_table(spark, data_dir, "shoppers")
        .groupBy(F.trunc("signup_date", "week").alias("cohort_week"), "first_trip_date")
        .agg(F.count("*").alias("shoppers"))
        .withColumns(
            {
                "cohort_size": cohort_size,
                "share": F.col("shoppers") / cohort_size,
                "cohort_conversion": converted_count / cohort_size,
            }
        )
    )


def signup_daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily signups and conversion rates, which reveal weekly seasonality and immature cohorts."""
    return (
        read_table(spark, data_dir, "shoppers")
        .groupBy("signup_date", F.weekday("signup_date").alias("weekday"))
        .agg(
            F.count("*").alias("signups"), F.count("first_trip_date").alias("converted")
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("signups"))
    )


def signup_conversion_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strengths: tuple[float, ...] = LogisticSearchConfig.inverse_strengths,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each applicant's probability of a first trip with logistic regression and a random forest.

    ``strengths`` are the inverse L2 regularization strengths to search over.
    Writes ``signup_thresholds``, ``signup_logistic_importance`` and ``signup_forest_importance``.
    """
    applicants_df = applicants(read_table(spark, data_dir, "shoppers"))
    applicants_df = materialize(
        applicants_df.withColumn(
            "held_out", is_sampled("shopper_id", HOLDOUT_FRACTION, seed)
        )
    )
    feature_cols = [*_NUMERIC_FEATURES, "is_checked", "has_vehicle", "weekend_signup"]
    label_col = "converted"
    key_col = "shopper_id"
    train_df = applicants_df.filter(~F.col("held_out"))
    forest_settings = TreeSettings("forest", 6, 40, min_leaf_rows=5, seed=seed)
    logistic_model, forest_model = run_concurrently(
        spark,
        lambda fit: fit(),
        [
            lambda: fit_sparse_logistic(
                train_df,
                feature_cols,
                CATEGORICAL_FEATURES,
                label_col,
                key_col,
                LogisticSearchConfig(strengths, seed=seed),
            ),
            lambda: fit_pooled_trees(
                train_df,
                feature_cols,
                label_col,
                [key_col],
                [forest_settings],
                CATEGORICAL_FEATURES,
            ),
        ],
    )
    predictions_df = with_prediction(
        logistic_model.with_probability(applicants_df, "logistic_probability"),
        forest_model,
        "forest_probability",
        0.5,
    )
    predictions_df = predictions_df.withColumn(
        "forest_probability", clip("forest_probability", 0.0, 1.0)
    )
    probability_cols = ["logistic_probability", "forest_probability"]
    scored_df = materialize(
        predictions_df.select(
            key_col, *_NUMERIC_FEATURES, label_col, "held_out", *probability_cols
        )
    )
    holdout_df = scored_df.filter("held_out").unpivot(
        "converted", probability_cols, "model", "score"
    )
    Outputs(spark, out_dir).write_reports(
        signup_thresholds=best_thresholds(holdout_df, ["model"], "converted", "score"),
        signup_logistic_importance=logistic_model.importance(spark),
        signup_forest_importance=feature_importances(spark, forest_model),
    )
    return scored_df
