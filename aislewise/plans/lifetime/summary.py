"""Aggregate orders into per-customer frequency, recency, age and monetary value for the purchase models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.numeric import safe_divide
from aislewise.sources.tables import read_table


def summarize_purchases(deliveries: DataFrame) -> DataFrame:
    """Compute each customer's repeat purchase count, recency, age and mean repeat spend.

    Recency is the weeks between the first and last purchase; age is the weeks observed since the first.
    A customer's orders on the same day count as one purchase.
    """
    orders = deliveries.filter(
        "workflow_state = 'delivered' and user_id is not null and amount > 0"
    ).select(
        "order_id", "user_id", F.col("created_at").cast("date").alias("day"), "amount"
    )
    observation_end = orders.agg(F.max("day")).scalar()
    return (
        orders.distinct()
        .groupBy("user_id", "day")
        .agg(F.sum("amount").alias("value"))
        .groupBy("user_id")
        .agg(
            (F.count("*") - 1).alias("frequency"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            (F.sum("value") - F.min_by("value", "day")).alias("repeat_value"),
        )
        .select(
            "user_id",
            "frequency",
            (F.datediff("last_day", "first_day") / 7).alias("recency"),
            (F.datediff(observation_end, "first_day") / 7).alias("age"),
            safe_divide("repeat_value", "frequency", on_zero=0.0).alias("money"),
        )
    )


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, recency, age and mean repeat spend of each customer."""
    return summarize_purchases(read_table(spark, data_dir, "deliveries"))
