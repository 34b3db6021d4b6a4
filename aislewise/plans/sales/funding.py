"""Rank stores by the marginal sales associated with an additional labor hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.aggregates import correlation, slope
from aislewise.functions.numeric import round_for_comparison
from aislewise.plans.sales.days import sales_days
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table


def fit_labor_slopes(daily_sales: DataFrame) -> DataFrame:
    """Compute the least-squares ``slope`` and ``r2`` of sales on labor hours for each store whose hours vary."""
    return (
        daily_sales.filter("labor_hours > 0")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("days"),
            slope("net_sales", "labor_hours").alias("slope"),
            F.pow(correlation("net_sales", "labor_hours"), 2).alias("r2"),
        )
        .filter(F.col("slope").isNotNull())
    )


def store_funding_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    under_funded: int = 100,
    over_funded: int = 50,
) -> DataFrame:
    """Return the stores with the highest and lowest slopes of sales on labor hours.

    Writes the two rankings as ``under_funded`` and ``over_funded``, respectively.
    """
    slopes = materialize(
        fit_labor_slopes(sales_days(read_table(spark, data_dir, "stores")))
    )

    def rank_top_stores(list_name: str, limit: int, sort_order: Column) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(sort_order, "store_id"))
        top_stores = slopes.orderBy(sort_order, "store_id").limit(limit)
        return top_stores.select(
            F.lit(list_name).alias("list_name"), rank.alias("place"), "*"
        )

    highest_slopes = rank_top_stores(
        "under_funded", under_funded, round_for_comparison("slope").desc()
    )
    lowest_slopes = rank_top_stores(
        "over_funded", over_funded, round_for_comparison("slope").asc()
    )
    Outputs(spark, out_dir).write_reports(
        under_funded=highest_slopes, over_funded=lowest_slopes
    )
    return highest_slopes.union(lowest_slopes)
