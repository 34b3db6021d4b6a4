"""Test that planning time, shuffles and task memory stay bounded as tables grow."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrame
from aislewise.operators.components import connected_components
from aislewise.operators.profiling import count_duplicates
from aislewise.plans import traffic
from aislewise.plans.supply import publishing
from aislewise.session import materialize
from aislewise.sources.tables import literal_table, read_table
from tests.comparison import assert_same_rows, collect_rows


def test_size_estimates_stay_bounded_across_iterations(spark):
    labels = connected_components(spark.range(20).selectExpr("id a", "id + 1 b"))
    assert (
        labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()
        < 70
    )
    assert_same_rows(collect_rows(labels), [(node, 0) for node in range(21)])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_three_day_tables(spark) -> tuple[DataFrame, DataFrame]:
    """Return one store's traffic (three days, two hours each) and a calendar mapping each day to the previous day."""
    days = [date(2018, 6, day) for day in (1, 2, 3)]
    rows = [
        (1, day, hour, count, 0) for day in days for hour, count in ((8, 1), (9, 3))
    ]
    schema = "store_id bigint, cal_date date, sale_hour int, in_clean bigint, out_clean bigint"
    calendar = literal_table(
        spark,
        [(day, day - timedelta(1)) for day in days],
        "cal_date date, comparable_date date",
    )
    return materialize(literal_table(spark, rows, schema)), calendar


def test_upserts_for_other_types_and_zones_do_not_rewrite_files(spark, tmp_path):
    table = publishing.get_forecast_table(spark, str(tmp_path))
    for zone, forecast_type in ((1, "gap"), (2, "gap"), (1, "demand")):
        records = [(zone, date(2021, 3, day), 9, forecast_type, 1.0) for day in (1, 2)]
        table.upsert(literal_table(spark, records, publishing._SCHEMA))
    assert table.read().count() == 6 and len(list(tmp_path.rglob("*.parquet"))) == 3


def assert_shuffled_before_grouping(df: DataFrame, key: str) -> None:
    """Assert that the innermost shuffle on ``key`` has an explicit partition count, so AQE cannot coalesce it."""
    shuffles = [
        line
        for line in get_executed_plan(df).splitlines()
        if "Exchange hashpartitioning" in line and key in line
    ]
    assert "REPARTITION_BY_NUM" in shuffles[-1]


def test_year_alignment_repartitions_before_aggregating(spark, data_dir):
    assert_shuffled_before_grouping(
        traffic.traffic_year_alignment(spark, data_dir), "counter_id"
    )


def test_informative_flags_repartition_before_aggregating(spark, data_dir):
    assert_shuffled_before_grouping(
        traffic.store_informative_flags(spark, data_dir), "counter_id"
    )


def test_count_duplicates_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("aislewise.operators.partitioning.GROUPS_PER_TASK", 10)
    counts = count_duplicates(
        spark.range(90).selectExpr("id % 2 source", "id % 80 id"), ["source"], ["id"]
    )
    assert ", 9), REPARTITION_BY_NUM" in get_executed_plan(counts)
    assert_same_rows(collect_rows(counts), [(0, 45, 5, 2), (1, 45, 5, 2)])
