"""Churn and conversion reports by membership type and by exposure to lost demand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.aggregates import correlation, share, slope
from aislewise.functions.numeric import fill_null, round_for_comparison
from aislewise.functions.tiers import equal_width_bin, tier
from aislewise.operators.joins import lookup
from aislewise.plans.retention.cohorts import COHORT_START, read_study
from aislewise.plans.retention.features import (
    build_activity_features,
    build_exposure_features,
)
from aislewise.session import materialize

# Bin edges for lost demand per visit.
EXPOSURE_EDGES = (*[step / 100 for step in range(1, 12)], 0.2, 0.4, 0.6, 0.8)
# Inclusive ranges of the window-over-window change in visit days that count as a moderate rise or fall.
TRENDS = {"rising": (1, 2), "falling": (-3, -2)}


def churn_rate_by_segment(
    spark: SparkSession, data_dir: str, start: date = COHORT_START
) -> DataFrame:
    """Compute one-week and four-week churn rates by membership type at the first visit, and overall."""
    study = read_study(spark, data_dir, start)
    return (
        build_activity_features(study.feature_rows)
        .join(study.cohort, "user_id")
        .withColumn("segment", fill_null("type_first", "unknown"))
        .rollup("segment")
        .agg(
            F.count("*").alias("users"),
            share("churn_7").alias("churn_rate_7"),
            share("churn_28").alias("churn_rate_28"),
            share("stable").alias("stable_share"),
        )
        .fillna({"segment": "all"})
    )


def conversion_by_exposure(
    spark: SparkSession, data_dir: str, start: date = COHORT_START
) -> DataFrame:
    """Compute visit conversion rates by membership type and lost-demand bin, for users whose type is stable."""
    feature_rows = read_study(spark, data_dir, start).feature_rows
    stable_users = build_activity_features(feature_rows).filter("stable")
    user_types = materialize(
        stable_users.select("user_id", F.col("type_last").alias("user_type"))
    )
    visits = (
        feature_rows.dropna(subset=["converted", "lost_estimate"])
        .groupBy("user_id", "day", "visit_hour", "retailer_id", "converted")
        .agg(round_for_comparison(F.sum("lost_estimate")).alias("exposure"))
    )
    return (
        lookup(visits, user_types, ["user_id"])
        .groupBy(
            "user_type",
            tier("exposure", EXPOSURE_EDGES, edge_goes_up=True).alias("bin"),
        )
        .agg(
            F.count("*").alias("visits"),
            F.count_if("converted").alias("conversions"),
            share("converted").alias("conversion_rate"),
        )
    )


def churn_by_exposure(
    spark: SparkSession, data_dir: str, start: date = COHORT_START
) -> DataFrame:
    """Compute four-week churn rates by membership type and lost demand per visit, in ten bins from 0 to 0.2."""
    study = read_study(spark, data_dir, start)
    exposures = build_exposure_features(study.feature_rows).withColumn(
        "exposure", round_for_comparison("unconverted_per_visit")
    )
    bins = exposures.select(
        "user_id", equal_width_bin("exposure", 0.0, 0.2, 10).alias("bin")
    )
    return (
        build_activity_features(study.feature_rows)
        .join(bins, "user_id")
        .join(study.cohort, "user_id")
        .select(F.col("type_last").alias("user_type"), "bin", "churn_28")
        .dropna()
        .groupBy("user_type", "bin")
        .agg(
            F.count("*").alias("users"),
            F.count_if("churn_28").alias("churned"),
            share("churn_28").alias("churn_rate"),
        )
    )


def exposure_by_activity(
    spark: SparkSession, data_dir: str, start: date = COHORT_START
) -> DataFrame:
    """Fit a univariate regression of users' lost demand on each activity feature, by membership type.

    Active users accumulate more lost demand simply by visiting more, so these features confound its effect.
    """
    feature_rows = read_study(spark, data_dir, start).feature_rows
    activity_columns = [
        "visit_days",
        "order_days",
        "retailers",
        "daily_retailers",
        "visit_interval",
    ]
    return (
        build_activity_features(feature_rows)
        .join(build_exposure_features(feature_rows), "user_id")
        .unpivot(
            [F.col("type_last").alias("user_type"), "unconverted_sum"],
            activity_columns,
            "feature",
            "value",
        )
        .dropna()
        .groupBy("user_type", "feature")
        .agg(
            F.count("*").alias("users"),
            slope("unconverted_sum", "value").alias("slope"),
            F.pow(correlation("unconverted_sum", "value"), 2).alias("r2"),
        )
    )


def zone_retention_comparison(
    spark: SparkSession, data_dir: str, start: date = COHORT_START
) -> DataFrame:
    """Compare lost-demand exposure between users with rising and falling visits, by zone and membership type.

    A user is counted in every zone they shopped in, using their totals across all zones.
    """
    study = read_study(spark, data_dir, start)
    feature_rows = study.feature_rows
    visit_change = F.col("label_visits") - F.col("visit_days")
    exposure_by_trend = {
        trend: F.when(visit_change.between(*bounds), F.col("unconverted_per_visit"))
        for trend, bounds in TRENDS.items()
    }
    return (
        build_activity_features(feature_rows)
        .dropna(subset=["type_last"])
        .join(build_exposure_features(feature_rows), "user_id")
        .join(study.cohort, "user_id")
        .join(feature_rows.select("user_id", "zone_id").dropna().distinct(), "user_id")
        .groupBy("zone_id", F.col("type_last").alias("user_type"))
        .agg(
            F.count("*").alias("users"),
            F.avg(visit_change).alias("mean_change"),
            *[
                F.count(exposure).alias(f"{trend}_users")
                for trend, exposure in exposure_by_trend.items()
            ],
            *[
                F.avg(exposure).alias(f"{trend}_exposure")
                for trend, exposure in exposure_by_trend.items()
            ],
        )
    )
