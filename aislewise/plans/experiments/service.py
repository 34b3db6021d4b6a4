"""Zone-level service quality metrics: late deliveries and lost demand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.dates import elapsed_seconds, utc_to_local
from aislewise.functions.numeric import fill_null
from aislewise.plans.marketplace import (
    ZONE_DAY_KEYS,
    compute_daily_totals,
    lost_ratio,
    utc_pushdown_filter,
    with_time_zone,
)
from aislewise.sources.tables import read_table, read_tables, run_sql

# Quantile rank error is at most 1 / 2,000; distinct counts have a standard error of about 1%.
_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 13

_ORDER_MIX = """
    WITH recent AS (
        SELECT DISTINCT order_id, zone_id, delivery_type, created_at, window_ends_at, delivered_at
        FROM {orders}
        WHERE workflow_state <> 'canceled'
          AND date(convert_timezone('UTC', time_zone, created_at)) BETWEEN :first_day AND :last_day
    )
    SELECT zone_id, delivery_type, count(*) AS orders, count_if(delivered_at > window_ends_at) AS late_orders,
           avg(cast(window_ends_at - created_at AS bigint)) / 60 AS mean_lead_minutes
    FROM recent
    GROUP BY zone_id, delivery_type
"""


def compute_service_rates(
    deliveries: DataFrame, zone_days: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the late percentage and lost-demand ratio for zone-days with both delivery and demand data."""
    delivered = deliveries.filter(
        "workflow_state = 'delivered' and delivery_type is distinct from 'pickup'"
    )
    is_late = fill_null(F.col("delivered_at") > F.col("window_ends_at"), False)
    return (
        with_time_zone(
            delivered.select(
                "order_id", "zone_id", "window_ends_at", is_late.alias("is_late")
            ),
            zones,
        )
        .select(
            "order_id",
            "zone_id",
            utc_to_local("window_ends_at").cast("date").alias("local_date"),
            "is_late",
        )
        .distinct()
        .groupBy(*ZONE_DAY_KEYS)
        .agg(F.count("*").alias("orders"), F.count_if("is_late").alias("late_orders"))
        .withColumn("late_pct", 100 * F.col("late_orders") / F.col("orders"))
        .join(
            compute_daily_totals(zone_days, "demand", "lost_demand").fillna(
                0, ["demand", "lost_demand"]
            ),
            ZONE_DAY_KEYS,
        )
        .withColumn("lost_ratio", lost_ratio(F.col("lost_demand"), F.col("demand")))
    )


def zone_daily_service_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-delivery and lost-demand rates by zone and day."""
    return compute_service_rates(
        *read_tables(spark, data_dir, "deliveries", "zone_days", "zones")
    )


def delivery_lateness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lateness deciles (in seconds) and distinct customers per zone using mergeable sketches."""
    lateness = elapsed_seconds("window_ends_at", "delivered_at", fractions=True)
    deciles = F.percentile_approx(
        "lateness", [decile / 10 for decile in range(1, 10)], _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "deliveries")
        .filter(F.col("workflow_state") == "delivered")
        .dropna(subset=["zone_id", "window_ends_at", "delivered_at"])
        .select("order_id", "zone_id", "user_id", lateness.alias("lateness"))
        .distinct()
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("orders"),
            deciles.alias("deciles"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_BITS)).alias(
                "customers"
            ),
        )
        .select("*", F.posexplode("deciles").alias("position", "lateness"))
        .select(
            "zone_id",
            (F.col("position") + 1).alias("decile"),
            "orders",
            "lateness",
            "customers",
        )
    )


def zone_recent_order_mix(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2021, 3, 22),
    lookback_days: int = 56,
) -> DataFrame:
    """Aggregate orders, late orders and booking lead time by zone and delivery type over the lookback window."""
    date_range = {
        "first_day": as_of - timedelta(days=lookback_days),
        "last_day": as_of - timedelta(days=1),
    }
    deliveries, zones = read_tables(spark, data_dir, "deliveries", "zones")
    orders = with_time_zone(
        deliveries.drop("trip", "ride").filter(
            utc_pushdown_filter("created_at", **date_range)
        ),
        zones,
    )
    return run_sql(spark, data_dir, _ORDER_MIX, date_range, orders=orders)
