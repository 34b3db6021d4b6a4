"""Feature importance of seasons, holidays and promotions for store traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.numeric import to_indicator, fill_null, vector
from aislewise.models.grouped_trees import importances_by
from aislewise.models.tree_settings import TreeSettings
from aislewise.plans.calendars.backtest import calendar_trees
from aislewise.plans.calendars.flags import (
    flag_names,
    flag_vector,
    holiday_flags,
    promotion_flags,
)
from aislewise.plans.calendars.seasons import date_parts_and_seasons
from aislewise.plans.traffic.counts import read_clean_traffic
from aislewise.plans.traffic.forecast import trading_days
from aislewise.session import materialize
from aislewise.sources.tables import literal_table, read_table


def compute_calendar_feature_importance(
    store_days: DataFrame, calendar: DataFrame, settings: TreeSettings, log_target: bool
) -> DataFrame:
    """Fit ``actual`` on each store's full history and average each feature's share of the error reduction."""
    flags = {"holiday": holiday_flags(), "promotion": promotion_flags()}
    seasons = date_parts_and_seasons("cal_date")
    names_by_kind = {"season": list(seasons)} | {
        kind: flag_names(calendar, flags[kind]) for kind in flags
    }
    vectors = [
        vector(seasons.values()),
        *[flag_vector(F.col(kind), names_by_kind[kind]) for kind in flags],
    ]
    date_flags = materialize(
        calendar.select(
            "cal_date", *[value.alias(kind) for kind, value in flags.items()]
        )
    )
    date_features = materialize(
        date_flags.select("cal_date", F.concat(*vectors).alias("features"))
    )

    examples = store_days.withColumn(
        "label", F.log("actual") if log_target else F.col("actual")
    )
    store_importances = importances_by(
        examples, ["store_id"], ["cal_date"], settings, date_features
    )
    mean_importances = store_importances.groupBy("position").agg(
        F.round(F.avg("importance"), 12).alias("importance")
    )
    counts = (
        store_days.groupBy("cal_date")
        .count()
        # Force a sort-merge join: Spark sizes an array as one element, so it would broadcast vectors of any length.
        .join(date_features.hint("merge"), "cal_date")
        .select("count", F.posexplode("features").alias("position", "value"))
        .groupBy("position")
        .agg(
            F.sum("count").alias("store_days"),
            F.sum(F.col("count") * to_indicator(F.col("value") != 0)).alias(
                "nonzero_days"
            ),
        )
    )
    features = [(kind, name) for kind in names_by_kind for name in names_by_kind[kind]]
    indexed_features = [
        (position, *feature) for position, feature in enumerate(features)
    ]
    metric_cols = [
        fill_null(name).alias(name)
        for name in ("store_days", "nonzero_days", "importance")
    ]
    feature_stats = (
        literal_table(
            store_days.sparkSession,
            indexed_features,
            "position int, kind string, feature string",
        )
        .join(counts, "position", "left")
        .join(mean_importances, "position", "left")
        .select("kind", "feature", *metric_cols)
    )
    rank_window = Window.partitionBy(F.lit(0)).orderBy(
        F.desc("importance"), "kind", "feature"
    )
    return feature_stats.withColumn("place", F.row_number().over(rank_window))


def traffic_feature_importance(
    spark: SparkSession, data_dir: str, log_target: bool = True
) -> DataFrame:
    """Rank season, holiday and promotion features by their importance in predicting daily store traffic."""
    calendar = read_table(spark, data_dir, "calendar_days")
    store_days = materialize(
        trading_days(read_clean_traffic(spark, data_dir), calendar)
    )
    return compute_calendar_feature_importance(
        store_days, calendar, calendar_trees("boosting"), log_target
    )
