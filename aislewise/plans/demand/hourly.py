"""Disaggregate daily demand forecasts to hourly ones and find the days with the largest errors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.dates import month_id
from aislewise.functions.numeric import finite, round_for_comparison
from aislewise.functions.tiers import map_values
from aislewise.operators.partitioning import repartition_for_reuse
from aislewise.operators.series import sum_over_group
from aislewise.plans.marketplace import (
    ZONE_DAY_KEYS,
    ZONE_HOUR_KEYS,
    compute_daily_totals,
    drop_withdrawn_rows,
)
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table

# Months in each season; the intraday demand profile varies by season.
SEASON_MONTHS = {1: (6, 7, 8), 2: (9, 10), 3: (11, 12, 1, 2), 4: (3, 4, 5)}
_DAY_PROFILE_KEYS = ["zone_id", "season", "weekday"]
PROFILE_KEYS = [*_DAY_PROFILE_KEYS, "local_hour"]


def compute_hourly_shares(zone_days: DataFrame) -> DataFrame:
    """Compute each zone-hour's ``demand`` (fulfilled plus lost) and its ``share`` of ``day_demand``."""
    season = map_values(
        F.month("local_date"),
        {month: k for k, months in SEASON_MONTHS.items() for month in months},
    )
    days = drop_withdrawn_rows(zone_days).withColumns(
        {"season": season, "weekday": F.weekday("local_date")}
    )
    day_keys = [*_DAY_PROFILE_KEYS, "local_date"]
    return (
        # Repartition before exploding so the hourly sums, daily totals and profile share a single shuffle.
        repartition_for_reuse(days, _DAY_PROFILE_KEYS)
        .select(*day_keys, F.inline("hourly"))
        .select(
            *day_keys,
            "local_hour",
            (F.col("fulfilled") + finite("lost")).alias("demand"),
        )
        .dropna()
        .groupBy(*day_keys, "local_hour")
        .agg(F.sum("demand").alias("demand"))
        .withColumn("day_demand", sum_over_group("demand", *day_keys))
        .filter("day_demand > 0")
        .withColumn("share", F.col("demand") / F.col("day_demand"))
    )


def hourly_forecasts(zone_days: DataFrame) -> DataFrame:
    """Multiply the current daily forecast by each hour's mean share and compute the demand-weighted error."""
    daily_forecasts = (
        compute_daily_totals(zone_days, "forecast")
        .dropna()
        .withColumnRenamed("forecast", "daily_forecast")
    )
    shares = compute_hourly_shares(zone_days).withColumn(
        "mean_share", F.avg("share").over(Window.partitionBy(*PROFILE_KEYS))
    )
    forecast = F.col("daily_forecast") * F.col("mean_share")
    demand = F.col("demand")
    return shares.join(daily_forecasts, ZONE_DAY_KEYS).select(
        *ZONE_HOUR_KEYS,
        "demand",
        "daily_forecast",
        forecast.alias("forecast"),
        F.when(demand == 0, 0.0)
        .otherwise(F.abs(forecast - demand) / F.col("day_demand"))
        .alias("weighted_error"),
    )


def decompose_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the hourly forecast error and the daily total error for each zone-day."""
    total_demand = F.sum("demand")
    return forecasts.groupBy(*ZONE_DAY_KEYS).agg(
        F.sum("weighted_error").alias("hourly_error"),
        F.try_divide(F.abs(F.max("daily_forecast") - total_demand), total_demand).alias(
            "daily_error"
        ),
    )


def intraday_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's mean share of daily demand by zone, season and weekday."""
    shares = compute_hourly_shares(read_table(spark, data_dir, "zone_days"))
    return shares.groupBy(*PROFILE_KEYS).agg(
        F.count("*").alias("days"), F.avg("share").alias("mean_share")
    )


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive hourly demand forecasts from daily ones and write ``hourly_demand_errors`` by zone and month."""
    forecasts = materialize(hourly_forecasts(read_table(spark, data_dir, "zone_days")))
    errors_by_month = decompose_forecast_errors(forecasts).groupBy(
        "zone_id", month_id("local_date").alias("month_id")
    )
    Outputs(spark, out_dir).write_csv(
        "hourly_demand_errors",
        errors_by_month.agg(F.avg("hourly_error").alias("wmape")),
    )
    return forecasts


def worst_forecast_days(
    spark: SparkSession, data_dir: str, days: int = 20
) -> DataFrame:
    """Return each zone's worst days by hourly and daily error, to distinguish disaggregation from daily forecast errors."""
    rank_columns = {}
    for granularity in ("hourly", "daily"):
        rank = F.row_number().over(
            Window.partitionBy("zone_id").orderBy(
                round_for_comparison(f"{granularity}_error").desc(), "local_date"
            )
        )
        rank_columns[f"{granularity}_rank"] = F.when(rank <= days, rank)
    return (
        decompose_forecast_errors(
            hourly_forecasts(read_table(spark, data_dir, "zone_days"))
        )
        .withColumns(rank_columns)
        .dropna(how="all", subset=list(rank_columns))
        .withColumn(
            "error_ratio",
            F.when(
                F.col("daily_error") >= 0.01,
                F.try_divide("hourly_error", "daily_error"),
            ),
        )
    )
