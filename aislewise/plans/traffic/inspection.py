"""Diagnostic views of daily traffic for validating data and features before modeling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.draws import DEFAULT_SEED
from aislewise.operators.joins import lookup
from aislewise.operators.sampling import sample_keys
from aislewise.operators.series import sum_over_group
from aislewise.plans.calendars.flags import promotion_flags
from aislewise.plans.calendars.seasons import anchors
from aislewise.plans.traffic.counts import STORE_DAY, daily_traffic, reported_hours
from aislewise.session import materialize
from aislewise.sources.tables import read_table, read_tables


def store_informative_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion flags that vary over each store's history; constant flags carry no signal."""
    flags = read_table(spark, data_dir, "calendar_days").select(
        "cal_date", promotion_flags().alias("flags")
    )
    return (
        daily_traffic(read_table(spark, data_dir, "store_traffic"))
        .filter("in_count > 0")
        .join(flags, "cal_date")
        # Add a null feature to every day so the same aggregation counts total days, without sorting days by store.
        .select(
            "store_id",
            F.explode(F.array_append("flags", F.lit(None).cast("string"))).alias(
                "feature"
            ),
        )
        .groupBy("store_id", "feature")
        .agg(F.count("*").alias("flagged_days"))
        .withColumn(
            "days",
            sum_over_group(
                F.when(F.col("feature").isNull(), F.col("flagged_days")), "store_id"
            ),
        )
        .filter("flagged_days < days")
        .select("store_id", "feature", "days", "flagged_days")
    )


def traffic_year_alignment(
    spark: SparkSession, data_dir: str, base_year: int = 2017
) -> DataFrame:
    """Pair each day's entry count with that of the base-year day at the same offset from Black Friday."""
    day_offset = F.datediff("cal_date", anchors(F.year("cal_date"))["black_friday"])
    base_count = F.when(F.col("cal_date") == F.col("aligned_date"), F.col("in_count"))
    daily_df = daily_traffic(read_table(spark, data_dir, "store_traffic")).select(
        *STORE_DAY,
        "in_count",
        day_offset.alias("to_black_friday"),
        F.date_add(anchors(F.lit(base_year))["black_friday"], day_offset).alias(
            "own_aligned_date"
        ),
    )
    # Key each row by its aligned date and also by its own date, so it can serve as the baseline for other rows.
    return (
        daily_df.withColumn(
            "aligned_date",
            F.explode(F.array_distinct(F.array("own_aligned_date", "cal_date"))),
        )
        .withColumn(
            "base_in_count", sum_over_group(base_count, "store_id", "aligned_date")
        )
        .filter("aligned_date = own_aligned_date")
        .drop("own_aligned_date")
    )


def traffic_store_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the full daily time series for a random sample of stores."""
    traffic = read_table(spark, data_dir, "store_traffic")
    sampled_stores = materialize(
        sample_keys(reported_hours(traffic), "store_id", size, seed)
    )
    return daily_traffic(
        lookup(traffic, sampled_stores, ["store_id"], "left_semi")
    ).drop("hours_reported")


def store_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each store has traffic data, opening hours or both. Forecasting requires both."""
    traffic, stores = read_tables(spark, data_dir, "store_traffic", "stores")
    stores_with_traffic = materialize(traffic.select("store_id").distinct())
    stores_with_hours = stores.filter(
        F.exists("trading_days.trade_date", F.isnotnull)
    ).select("store_id")
    return (
        stores_with_traffic.intersect(stores_with_hours)
        .withColumn("coverage", F.lit("both"))
        .union(
            stores_with_traffic.subtract(stores_with_hours).withColumn(
                "coverage", F.lit("traffic_only")
            )
        )
        .union(
            stores_with_hours.subtract(stores_with_traffic).withColumn(
                "coverage", F.lit("hours_only")
            )
        )
    )
