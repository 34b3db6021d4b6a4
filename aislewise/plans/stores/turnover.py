"""Staff turnover metrics from monthly headcount and weekly leaver extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.numeric import safe_divide
from aislewise.functions.tiers import tier
from aislewise.sources.tables import read_table

# The last week of each fiscal month.
MONTH_END_WEEKS = (4, 8, 12, 17, 21, 25, 30, 34, 39, 43, 47, 53)


def store_turnover_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide weekly resignations by the fiscal month's headcount. Resignations at zero headcount give a rate of 1."""
    return (
        read_table(spark, data_dir, "stores")
        .withColumn(
            "fiscal_week", F.explode(F.sequence(F.lit(1), F.lit(MONTH_END_WEEKS[-1])))
        )
        .withColumn("fiscal_month", tier("fiscal_week", MONTH_END_WEEKS[:-1], first=1))
        .select(
            "store_id",
            "fiscal_week",
            "fiscal_month",
            F.try_element_at("voluntary_leavers", "fiscal_week").alias("leavers"),
            F.try_element_at("headcount", "fiscal_month").alias("headcount"),
        )
        .withColumn(
            "rate",
            safe_divide(
                "leavers", "headcount", on_zero=(F.col("leavers") != 0).cast("double")
            ),
        )
    )


def turnover_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores whose two extracts disagree on headcount or show more resignations than total leavers."""

    def count_matching_indices(predicate, length: int) -> Column:
        return F.size(F.filter(F.sequence(F.lit(0), F.lit(length - 1)), predicate))

    def headcount_differs(index: Column) -> Column:
        return ~F.get("headcount", index).eqNullSafe(
            F.get("voluntary_headcount", index)
        )

    def resignations_exceed_leavers(index: Column) -> Column:
        return F.get("voluntary_leavers", index) > F.get("leavers", index)

    return (
        read_table(spark, data_dir, "stores")
        .select(
            "store_id",
            count_matching_indices(headcount_differs, len(MONTH_END_WEEKS)).alias(
                "headcount_mismatches"
            ),
            count_matching_indices(
                resignations_exceed_leavers, MONTH_END_WEEKS[-1]
            ).alias("excess_weeks"),
        )
        .filter("headcount_mismatches > 0 or excess_weeks > 0")
    )
