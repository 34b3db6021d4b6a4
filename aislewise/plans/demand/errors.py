"""Error metrics for the current demand forecast."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.aggregates import absolute_percentage_error, regression_metrics
from aislewise.functions.dates import month_id
from aislewise.functions.numeric import round_for_comparison
from aislewise.operators.profiling import compute_histogram
from aislewise.plans.marketplace import compute_daily_totals
from aislewise.sources.tables import read_table


def compute_daily_errors(zone_days: DataFrame) -> DataFrame:
    """Return the zone-days that have a forecast and positive demand, with their absolute percentage error (``ape``)."""
    daily_df = compute_daily_totals(zone_days, "demand", "forecast")
    return daily_df.withColumn(
        "ape", absolute_percentage_error("demand", "forecast")
    ).dropna()


def forecast_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentage errors and regression metrics by zone and month, plus each zone's mean monthly MAPE."""
    return (
        compute_daily_errors(read_table(spark, data_dir, "zone_days"))
        .groupBy("zone_id", month_id("local_date").alias("month_id"))
        .agg(
            F.count("*").alias("days"),
            F.avg("ape").alias("mape"),
            F.median("ape").alias("median_ape"),
            F.stddev_samp("ape").alias("sd_ape"),
            *regression_metrics("demand", "forecast"),
            F.avg("demand").alias("mean_demand"),
            F.avg("forecast").alias("mean_forecast"),
        )
        .withColumn("zone_mape", F.avg("mape").over(Window.partitionBy("zone_id")))
    )


def forecast_error_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of each zone's daily absolute percentage errors between 0 and 100%."""
    errors = compute_daily_errors(read_table(spark, data_dir, "zone_days")).withColumn(
        "ape", round_for_comparison("ape")
    )
    return compute_histogram(
        errors, ["zone_id"], "ape", 0.0, 1.0, bins
    ).withColumnRenamed("rows", "days")
