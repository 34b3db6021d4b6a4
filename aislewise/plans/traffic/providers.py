"""Compare third-party traffic forecasts with each other and with a prior-year baseline."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.reshape import stack_columns
from aislewise.operators.scoring import hourly_forecast_scores
from aislewise.plans.calendars.backtest import calendar_trees
from aislewise.plans.traffic.counts import (
    STORE_DAY,
    STORE_HOUR,
    clean_traffic,
    opening_hours,
)
from aislewise.plans.traffic.publish import daily_forecasts, hourly_forecasts
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table, read_tables, require_columns

PROVIDERS = ("provider_a", "provider_b")
TRIAL_START = date(2018, 7, 1)
TRIAL_END = date(2018, 7, 28)


def score_providers(
    clean_df: DataFrame,
    calendar: DataFrame,
    providers: Sequence[str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Score the ``providers`` forecast columns and the comparable-date baseline per store over a date range."""
    require_columns(
        clean_df, [*STORE_DAY, "sale_hour", "comparable_date", "in_clean", *providers]
    )
    in_date_range = F.col("cal_date").between(first_day, last_day)
    baseline_start, baseline_end = (
        calendar.filter(in_date_range)
        .agg(F.min("comparable_date"), F.max("comparable_date"))
        .first()
    )
    filtered = materialize(
        clean_df.filter(
            in_date_range | F.col("cal_date").between(baseline_start, baseline_end)
        )
    )
    prior_year = filtered.select(
        "store_id",
        F.col("cal_date").alias("comparable_date"),
        "sale_hour",
        F.col("in_clean").alias("comparable"),
    )
    forecast_cols = {
        name: F.col(name).cast("double") for name in (*providers, "comparable")
    }
    hourly_df = (
        filtered.filter(in_date_range)
        .join(prior_year, ["store_id", "comparable_date", "sale_hour"], "left")
        .select(
            *STORE_DAY, "in_clean", stack_columns(forecast_cols, "provider", "forecast")
        )
    )
    return hourly_forecast_scores(
        hourly_df, ["store_id", "provider"], "cal_date", "in_clean", "forecast"
    )


def traffic_provider_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = TRIAL_START,
    last_day: date = TRIAL_END,
) -> DataFrame:
    """Score each provider's forecast of hourly entries per store. Writes ``<provider>_scores``."""
    clean_df = _read_clean_traffic_with_providers(spark, data_dir)
    calendar = read_table(spark, data_dir, "calendar_days")
    scores = materialize(
        score_providers(clean_df, calendar, PROVIDERS, first_day, last_day)
    )
    reports = {
        f"{name}_scores": scores.filter(F.col("provider") == name)
        for name in (*PROVIDERS, "comparable")
    }
    Outputs(spark, out_dir).write_reports(**reports)
    return scores


def traffic_hourly_backtest(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TRIAL_START,
    last_day: date = TRIAL_END,
    learner: str = "boosting",
) -> DataFrame:
    """Backtest this library's hourly forecast, labeled 'in_house', against the providers."""
    clean_df = _read_clean_traffic_with_providers(spark, data_dir, reused=True)
    calendar = read_table(spark, data_dir, "calendar_days")
    daily_df = materialize(
        daily_forecasts(
            clean_df, calendar, first_day, last_day, calendar_trees(learner)
        )
    )
    in_house_df = hourly_forecasts(
        clean_df.drop("comparable_date"), daily_df, calendar, model_date=first_day
    )
    joined = clean_df.join(
        in_house_df.select(*STORE_HOUR, F.col("in_forecast").alias("in_house")),
        STORE_HOUR,
        "left",
    )
    return score_providers(
        joined, calendar, (*PROVIDERS, "in_house"), first_day, last_day
    )


def _read_clean_traffic_with_providers(
    spark: SparkSession, data_dir: str, reused: bool = False
) -> DataFrame:
    required_cols = ("store_id", "traffic_date", "sale_hour", "in_count", *PROVIDERS)
    traffic = read_table(spark, data_dir, "store_traffic", required_cols)
    stores, calendar = read_tables(spark, data_dir, "stores", "calendar_days")
    return clean_traffic(
        traffic, opening_hours(stores), calendar, also_sum=PROVIDERS, reused=reused
    )
