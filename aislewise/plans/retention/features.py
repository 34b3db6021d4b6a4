"""Activity, exposure and account features for each cohort user, as of the end of their feature window."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.draws import DEFAULT_SEED
from aislewise.functions.numeric import to_indicator, fill_null, round_for_comparison
from aislewise.functions.text import email_domain
from aislewise.functions.tiers import map_values
from aislewise.models.scaling import compute_feature_stats, stats_to_table
from aislewise.operators.quantiles import exact_quantiles
from aislewise.operators.reshape import stack_columns
from aislewise.operators.sampling import with_stratified_holdout
from aislewise.plans.retention.cohorts import (
    COHORT_START,
    WINDOW_DAYS,
    read_study,
    retention_cohort_labels,
)
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table

# Membership types, ordered from lowest to highest tier.
MEMBERSHIP_TYPES = ("non_express", "free_express", "discount_express", "paid_express")


def build_activity_features(feature_rows: DataFrame) -> DataFrame:
    """Compute visit and order days, retailer counts, median visit interval and membership type per user.

    Rows are pre-aggregated by day, so the window function and median process at most ``WINDOW_DAYS`` rows per user.
    """
    type_by_rank = dict(enumerate(MEMBERSHIP_TYPES))
    next_visit_day = F.lead("day", default=WINDOW_DAYS).over(
        Window.partitionBy("user_id").orderBy("day")
    )
    retailer_counts = feature_rows.groupBy("user_id").agg(
        F.count_distinct("retailer_id").alias("retailers")
    )
    return (
        feature_rows.groupBy("user_id", "day")
        .agg(
            F.bool_or("converted").alias("ordered"),
            F.count_distinct("retailer_id").alias("retailers"),
            F.max(
                map_values(
                    "user_type", {name: rank for rank, name in type_by_rank.items()}
                )
            ).alias("rank"),
        )
        .withColumn("gap", next_visit_day - F.col("day"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("visit_days"),
            F.count_if("ordered").alias("order_days"),
            F.avg("retailers").alias("daily_retailers"),
            F.median("gap").alias("visit_interval"),
            map_values(F.min_by("rank", "day"), type_by_rank).alias("type_first"),
            map_values(F.max_by("rank", "day"), type_by_rank).alias("type_last"),
        )
        .join(retailer_counts, "user_id", "left")
        .select(
            "user_id",
            "visit_days",
            "order_days",
            "retailers",
            "daily_retailers",
            "visit_interval",
            "type_first",
            "type_last",
            fill_null(F.expr("type_first = type_last"), False).alias("stable"),
        )
    )


def build_exposure_features(feature_rows: DataFrame) -> DataFrame:
    """Compute the sum, max and mean of lost demand per user, over all visits and over unconverted visits."""
    visit_days = F.bit_count(F.bit_or(F.expr("shiftleft(1L, day)")))
    total_lost_demand = F.sum("lost_estimate")
    aggregations = []
    for name, value in _exposure_columns().items():
        aggregations += [
            F.sum(value).alias(f"{name}_sum"),
            F.max(value).alias(f"{name}_max"),
            F.avg(value).alias(f"{name}_mean"),
            (F.sum(value) / visit_days).alias(f"{name}_per_visit"),
        ]
    return feature_rows.groupBy("user_id").agg(
        *aggregations,
        (total_lost_demand * visit_days).alias("lost_times_visits"),
        F.log1p(total_lost_demand).alias("lost_log"),
        F.sum(F.col("lost_estimate") * (F.col("day") + 1) / WINDOW_DAYS).alias(
            "lost_recent"
        ),
    )


def compute_exposure_medians(feature_rows: DataFrame) -> DataFrame:
    """Compute exact medians of lost demand per user. Skewed keys, such as bots, are ranked across many tasks."""
    unpivoted = feature_rows.select(
        "user_id", stack_columns(_exposure_columns(), "kind", "exposure")
    )
    medians = exact_quantiles(
        unpivoted, ["user_id", "kind"], "exposure", {"median": 0.5}
    )
    pivoted = (
        medians.groupBy("user_id")
        .pivot("kind", list(_exposure_columns()))
        .max("median")
    )
    return pivoted.withColumnsRenamed(
        {name: f"{name}_median" for name in _exposure_columns()}
    )


def build_account_features(cohort: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build contact, gender and account age features for cohort users who have an account."""
    return cohort.join(accounts, "user_id").select(
        "user_id",
        to_indicator(F.col("phone").isNotNull()).alias("has_phone"),
        to_indicator("receive_emails").alias("gets_emails"),
        to_indicator(F.col("gender").isin("male", "male (hidden)")).alias("is_male"),
        to_indicator(F.col("gender").isin("female", "female (hidden)")).alias(
            "is_female"
        ),
        (
            F.datediff("first_date", F.col("created_at").cast("date")) + WINDOW_DAYS
        ).alias("life_days"),
        email_domain("email").alias("email_domain"),
    )


def retention_activity_features(
    spark: SparkSession, data_dir: str, start: date = COHORT_START
) -> DataFrame:
    """Return visit frequency, retailer and membership features for each cohort user's first four weeks."""
    return build_activity_features(read_study(spark, data_dir, start).feature_rows)


def retention_exposure_features(
    spark: SparkSession, data_dir: str, start: date = COHORT_START
) -> DataFrame:
    """Return lost-demand exposure features for each cohort user's first four weeks."""
    feature_rows = read_study(spark, data_dir, start).feature_rows
    stat_columns = [
        f"{name}_{stat}"
        for name in _exposure_columns()
        for stat in ("sum", "max", "mean", "median", "per_visit")
    ]
    users = build_exposure_features(feature_rows).join(
        compute_exposure_medians(feature_rows), "user_id", "left"
    )
    return users.select(
        "user_id", *stat_columns, "lost_times_visits", "lost_log", "lost_recent"
    )


def retention_exposure_flag(
    spark: SparkSession, data_dir: str, start: date = COHORT_START, cutoff: float = 0.1
) -> DataFrame:
    """Flag cohort users as exposed if their lost demand per visit day, scaled to a full window, reaches ``cutoff``."""
    scaled_exposure = WINDOW_DAYS * F.col("lost_per_visit")
    users = build_exposure_features(read_study(spark, data_dir, start).feature_rows)
    return users.select(
        "user_id",
        scaled_exposure.alias("scaled_exposure"),
        to_indicator(round_for_comparison(scaled_exposure) >= cutoff).alias("exposed"),
    )


def retention_account_features(
    spark: SparkSession, data_dir: str, start: date = COHORT_START
) -> DataFrame:
    """Return account age, contact and gender features for cohort users."""
    return build_account_features(
        retention_cohort_labels(spark, data_dir, start),
        read_table(spark, data_dir, "accounts"),
    )


def retention_split_and_scale(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = COHORT_START,
    holdout: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a holdout split stratified by churn, and scale features using training-set statistics.

    Writes the statistics to ``retention_scaling`` so that the scaling can be reapplied or inverted.
    """
    study = read_study(spark, data_dir, start)
    features = ["visit_days", "visit_interval"]
    users = build_activity_features(study.feature_rows).join(study.cohort, "user_id")
    users = users.select("user_id", F.col("churn_28").alias("churned"), *features)
    split = materialize(
        with_stratified_holdout(users, "user_id", ["churned"], holdout, seed)
    )
    stats = compute_feature_stats(split.filter(~F.col("held_out")), features)
    Outputs(spark, out_dir).write_table(
        "retention_scaling", stats_to_table(spark, stats)
    )
    scaled_columns = {}
    for name in features:
        scaled_columns[f"{name}_z"] = stats[name].scale(F.col(name), "standard")
        scaled_columns[f"{name}_unit"] = stats[name].scale(F.col(name), "range")
    return split.withColumns(scaled_columns)


def _exposure_columns() -> dict[str, Column]:
    return {
        "lost": F.col("lost_estimate"),
        "unconverted": F.when(~F.col("converted"), F.col("lost_estimate")),
    }
