"""Data quality checks on the raw order and feed tables, ahead of downstream processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.profiling import count_duplicates
from aislewise.sources.tables import read_tables


def resent_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate orders and duplicate records in each feed."""
    deliveries, feeds = read_tables(spark, data_dir, "deliveries", "zone_feeds")
    order_ids_df = deliveries.select(
        F.lit("orders").alias("source"), F.col("order_id").alias("id")
    )
    record_ids_df = feeds.select(F.concat(F.lit("feed "), "feed"), "record_id")
    return count_duplicates(order_ids_df.union(record_ids_df), ["source"], ["id"])
