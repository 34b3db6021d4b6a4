"""Daily demand forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.aggregates import absolute_percentage_error
from aislewise.functions.dates import month_start
from aislewise.functions.draws import DEFAULT_SEED
from aislewise.functions.numeric import vector
from aislewise.models.grouped_trees import predict_by
from aislewise.models.pooled_trees import fit_pooled_trees
from aislewise.models.tree_model import feature_importances, with_prediction
from aislewise.models.tree_settings import TreeSettings
from aislewise.operators.series import with_trend
from aislewise.plans.calendars.flags import flag_names, flag_vector, holiday_flags
from aislewise.plans.calendars.seasons import seasonal_features
from aislewise.plans.demand.features import (
    MODEL_FEATURES,
    demand_features,
    model_inputs,
)
from aislewise.plans.marketplace import ZONE_DAY_KEYS, compute_daily_totals
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table


def daily_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: int = 202201,
    learner: str = "forest",
    depth: int = 7,
    trees: int = 30,
    head_start: int = 1,
    keep_model: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Forecast a ``yyyymm`` month with one tree model pooled across zones, and compare it with the current forecast.

    Writes ``demand_errors`` and ``demand_feature_importance``, plus ``demand_model`` if ``keep_model`` is set.
    """
    daily_df = compute_daily_totals(
        read_table(spark, data_dir, "zone_days"), "demand", "forecast"
    )
    daily_df = daily_df.filter(
        F.col("local_date") < month_start(month, 1)
    ).withColumnRenamed("forecast", "current_forecast")
    features_df = materialize(
        model_inputs(
            demand_features(daily_df, read_table(spark, data_dir, "calendar_days"))
        )
    )
    is_training = F.col("local_date") < month_start(month)
    settings = TreeSettings(
        learner, depth, trees, min_leaf_rows=5, seed=seed, head_start=head_start
    )
    model = fit_pooled_trees(
        features_df.filter(is_training),
        MODEL_FEATURES,
        "label",
        ZONE_DAY_KEYS,
        [settings],
        weight="level",
    )

    forecast = F.col("relative") * F.col("level")
    forecasts = materialize(
        with_prediction(
            features_df.filter(~is_training), model, "relative", default=1.0
        ).select(
            *ZONE_DAY_KEYS,
            "demand",
            "current_forecast",
            absolute_percentage_error("demand", "current_forecast").alias(
                "current_ape"
            ),
            forecast.alias("forecast"),
            absolute_percentage_error("demand", forecast).alias("ape"),
        )
    )
    grouped_errors = forecasts.unpivot(
        [], ["current_ape", "ape"], "error", "value"
    ).groupBy("error")
    outputs = Outputs(spark, out_dir)
    if keep_model and model:
        model.save(outputs, "demand_model")
    outputs.write_reports(
        demand_errors=grouped_errors.agg(
            F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
        ),
        demand_feature_importance=feature_importances(spark, model),
    )
    return forecasts


def detrended_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 1, 1),
    learner: str = "boosting",
) -> DataFrame:
    """Forecast each zone from ``first_day`` onward as a linear trend plus a tree model fitted to the residuals.

    The trend captures growth, which trees cannot extrapolate beyond their training range.
    """
    calendar = read_table(spark, data_dir, "calendar_days")
    is_training = F.col("local_date") < first_day
    daily_df = compute_daily_totals(
        read_table(spark, data_dir, "zone_days"), "demand"
    ).filter(F.col("demand").isNotNull())
    seasonal = seasonal_features("local_date")
    date_features = vector(
        [
            seasonal["weekday"],
            F.month("local_date"),
            F.year("local_date"),
            seasonal["to_thanksgiving"],
        ]
    )
    flags_df = calendar.select(
        F.col("cal_date").alias("local_date"), holiday_flags().alias("flags")
    )
    holiday_features = flag_vector(
        F.coalesce("flags", F.array()), flag_names(calendar, holiday_flags())
    )
    residuals = (
        with_trend(daily_df, "zone_id", "local_date", "demand", is_training)
        .join(flags_df, "local_date", "left")
        .select(
            *daily_df.columns,
            "trend",
            F.concat(date_features, holiday_features).alias("features"),
            (F.col("demand") - F.col("trend")).alias("label"),
            F.when(is_training, "train").otherwise("target").alias("role"),
        )
    )
    forecast = F.col("trend") + F.col("prediction")
    return (
        predict_by(
            residuals,
            ["zone_id"],
            ["local_date"],
            TreeSettings(learner, depth=4, trees=40),
        )
        .filter("role = 'target'")
        .select(
            *daily_df.columns,
            "trend",
            F.col("prediction").alias("residual_forecast"),
            forecast.alias("forecast"),
            absolute_percentage_error("demand", forecast).alias("ape"),
        )
    )
