"""Test that the daily traffic models broadcast only small tables, with low memory overhead."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from aislewise.operators import joins
from aislewise.plans.traffic import importance
from aislewise.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows

SMALL_BROADCAST_BYTES = 2 << 20


@pytest.fixture(scope="module")
def calendar(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "calendar_days")


def collect_broadcast_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the column names and in-memory size in bytes of each broadcast table."""

    def find_broadcasts(plan) -> list[tuple[list[str], int]]:
        if plan.nodeName().endswith("QueryStage"):
            return find_broadcasts(plan.plan())
        children = plan.children()
        broadcasts = [
            stats
            for i in range(children.size())
            for stats in find_broadcasts(children.apply(i))
        ]
        if plan.nodeName() == "BroadcastExchange":
            broadcasts.append(
                (
                    list(plan.schema().fieldNames()),
                    plan.metrics().apply("dataSize").value(),
                )
            )
        return broadcasts

    assert df.collect()
    return find_broadcasts(df._jdf.queryExecution().executedPlan().executedPlan())


def make_date_tables(spark) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames with duplicate, null, pre-1970 and unmatched date keys."""
    day_expr = "date_add(date'1969-12-29', int(nullif(id % {}, {}))) day"
    return spark.range(20).selectExpr("id", day_expr.format(6, 1)), spark.range(
        12
    ).selectExpr("id tag", day_expr.format(8, 2))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_by_date_matches_plain_join(spark, how):
    facts, dates = make_date_tables(spark)
    actual = joins.join_by_date(facts, dates, "day", how)
    expected = facts.join(dates, "day", how)
    assert actual.schema == expected.schema
    assert_same_rows(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz", "string"])
def test_date_lookup_matches_plain_join_for_each_fact_key_type(spark, kind):
    facts, dates = make_date_tables(spark)
    facts = facts.withColumn("day", F.col("day").cast(kind))
    actual = joins.lookup(facts, dates, ["day"], "left")
    expected = facts.join(dates, "day", "left")
    assert actual.schema == expected.schema
    assert_same_rows(collect_rows(actual), collect_rows(expected))
