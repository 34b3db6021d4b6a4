"""Bucketed (tier) and indicator features for pickup sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.dates import from_epoch_seconds, hour_range_flag
from aislewise.functions.numeric import (
    array_median,
    array_sum,
    finite,
    to_indicator,
    fill_null,
    safe_divide,
)
from aislewise.functions.tiers import tier
from aislewise.operators.joins import lookup
from aislewise.operators.reshape import complete_grid, stack_columns
from aislewise.operators.series import sum_over_group
from aislewise.plans.pickup.sessions import compute_day_totals, build_session_intervals
from aislewise.sources.tables import literal_table, read_table, read_tables

# Bucket boundaries for each tier feature. Session length is in minutes.
BEHAVIOR_EDGES = {
    "length_tier": (1, 2, 5, 10, 20, 50, 100, 200),
    "events_tier": (1, 2, 5, 10, 20),
    "cart_tier": (1, 2, 5, 10, 20),
    "before_tier": (1, 2, 5, 10, 20, 50),
    "after_tier": (1, 2, 5, 10, 20, 50),
}
ZONE_EDGES = (100, 200, 500, 1000, 2000)
SITE_EDGES = (20, 50, 100, 200)
DAILY_ORDER_EDGES = (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5)

# Inclusive range of session start hours for each daypart. A fast slot can be offered during "eligible" hours.
DAYPARTS = {
    "eligible": (7, 18),
    "morning": (7, 11),
    "peak": (12, 15),
    "evening": (16, 18),
}

OUTCOME_COLUMNS = ("reached_checkout", "placed_order", "orders_before", "orders_after")


def build_behavior_features(sessions: DataFrame) -> DataFrame:
    """Return tier and indicator features for each deduplicated session, followed by ``OUTCOME_COLUMNS``.

    A null cart size is treated as zero; a null session length or event count falls in the highest tier.
    """
    intervals = build_session_intervals(
        sessions, "cart_items", "express_ind", "wait_minutes"
    )
    duration_minutes = (F.col("end") - F.col("start")) / 60
    is_weekday = to_indicator(F.weekday("started") < 5)
    features = {
        "length_tier": tier(
            duration_minutes, BEHAVIOR_EDGES["length_tier"], edge_goes_up=True
        ),
        "events_tier": tier("events", BEHAVIOR_EDGES["events_tier"]),
        "cart_tier": tier(fill_null("cart_items"), BEHAVIOR_EDGES["cart_tier"]),
        "before_tier": tier("events_before", BEHAVIOR_EDGES["before_tier"]),
        "after_tier": tier("events_after", BEHAVIOR_EDGES["after_tier"]),
        "checkout_before": to_indicator(F.col("checkouts_before") > 0),
        "checkout_after": to_indicator(F.col("checkouts_after") > 0),
        "is_express": to_indicator(F.col("express_ind") == 1),
        "is_unknown": to_indicator(F.col("express_ind") == -1),
        "available_2h": _within_hours("wait_minutes", 2),
        **{name: hour_range_flag("started", hours) for name, hours in DAYPARTS.items()},
        "is_sunday": to_indicator(F.weekday("started") == 6),
        "is_weekday": is_weekday,
        "weekday_peak": is_weekday * hour_range_flag("started", DAYPARTS["peak"]),
        "reached_checkout": F.col("checkouts"),
        "placed_order": F.col("orders"),
        "orders_before": F.col("orders_before"),
        "orders_after": F.col("orders_after"),
    }
    enriched_df = intervals.withColumn("started", from_epoch_seconds("start")).join(
        compute_day_totals(intervals), "visit_token"
    )
    return enriched_df.select(
        "visit_token", *[expr.alias(name) for name, expr in features.items()]
    )


def build_volume_features(
    sessions: DataFrame, zones: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return zone, site and user order volumes per session. Unknown sites use the zone's median site volume."""
    zone_volumes = zones.select(
        "zone_id",
        F.col("pickup_orders").alias("zone_orders"),
        array_median("pickup_sites.pickup_orders").alias("median_site"),
    )
    site_volumes = (
        zones.select("zone_id", F.posexplode("pickup_sites").alias("position", "site"))
        .groupBy("zone_id", "site.site_no")
        .agg(F.min_by("site.pickup_orders", "position").alias("listed_orders"))
    )
    daily_orders = F.col("orders_count") / F.greatest("active_days", F.lit(1))
    user_volumes = accounts.select("user_id", daily_orders.alias("daily_orders"))

    df = sessions.select("visit_token", "zone_id", "site_no", "user_id").distinct()
    for dim_df, join_keys in (
        (zone_volumes, ["zone_id"]),
        (site_volumes, ["zone_id", "site_no"]),
        (user_volumes, ["user_id"]),
    ):
        df = lookup(df, dim_df, join_keys, "left")
    volumes = df.select(
        "visit_token",
        fill_null("zone_orders").alias("zone_orders"),
        F.coalesce("listed_orders", "median_site", F.lit(0.0)).alias("site_orders"),
        fill_null("daily_orders").alias("daily_orders"),
    )
    return volumes.withColumns(
        {
            "zone_tier": tier("zone_orders", ZONE_EDGES),
            "site_tier": tier("site_orders", SITE_EDGES),
            "daily_orders_tier": tier("daily_orders", DAILY_ORDER_EDGES),
        }
    )


def build_offer_features(sessions: DataFrame) -> DataFrame:
    """Return the minimum wait and offered slot count for each deduplicated session that reached checkout."""
    min_wait = F.array_min(F.transform("offers.wait_minutes", finite))
    return (
        sessions.filter("reached_checkout = 1")
        .select(
            "visit_token",
            min_wait.alias("min_wait"),
            array_sum("offers.offered", "bigint").alias("options"),
        )
        .distinct()
        .select(
            "visit_token",
            "min_wait",
            *[
                _within_hours("min_wait", hours).alias(f"available_{hours}h")
                for hours in (2, 5)
            ],
            "options",
        )
    )


def session_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each session's length, activity, timing, membership and displayed wait as tiers and indicators."""
    return build_behavior_features(read_table(spark, data_dir, "pickup_sessions")).drop(
        *OUTCOME_COLUMNS
    )


def session_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's zone and site order volumes and its user's daily order rate."""
    return build_volume_features(
        *read_tables(spark, data_dir, "pickup_sessions", "zones", "accounts")
    )


def checkout_offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum wait and the number of pickup slots offered at each checkout."""
    return build_offer_features(read_table(spark, data_dir, "pickup_sessions"))


def session_tier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of sessions over each feature's tiers, split by whether they reached checkout."""
    counts = (
        build_behavior_features(read_table(spark, data_dir, "pickup_sessions"))
        .select(
            stack_columns({name: name for name in BEHAVIOR_EDGES}, "feature", "tier"),
            "reached_checkout",
        )
        .groupBy("feature", "tier", "reached_checkout")
        .agg(F.count("*").alias("sessions"))
    )
    tiers = [
        (name, index)
        for name, edges in BEHAVIOR_EDGES.items()
        for index in range(len(edges) + 1)
    ]
    grid_df = complete_grid(
        counts,
        {"reached_checkout": (0, 1)},
        literal_table(spark, tiers, "feature string, tier int"),
    )
    share = safe_divide(
        "sessions",
        sum_over_group("sessions", "feature", "reached_checkout"),
        on_zero=0.0,
    )
    return grid_df.fillna(0, ["sessions"]).withColumn("share", share)


def _within_hours(wait_minutes_col: str, hours: int) -> Column:
    return to_indicator(F.col(wait_minutes_col) <= hours * 60)
