"""Test that publishing to the shared forecast table reuses one shuffle across aggregations."""

from datetime import date, datetime

from pyspark.sql import DataFrameWriter

from aislewise.plans.demand.hourly import hourly_forecasts
from aislewise.plans.supply import publishing
from aislewise.sources.tables import literal_table, read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.test_scaling import get_executed_plan

FEEDS_SCHEMA = "record_id long, zone_id long, feed string, observed_at timestamp_ntz, logged_at timestamp_ntz, payload string"
NOON = datetime(2021, 3, 1, 12)


def test_hourly_forecasts_sum_increments_and_skip_incomplete_rows(spark):
    day = date(2021, 3, 1)
    next_week = date(2021, 3, 8)
    hours = [(9, 1, 0.0), (10, 1, 0.0)]
    rows = [
        (1, day, 6.0, hours),
        (1, day, 2.0, [(10, 1, 1.0), (None, 5, 0.0), (11, None, 1.0), None]),
    ]
    rows += [(1, day, None, []), (1, day, 8.0, None), (1, next_week, None, hours)]
    rows += [(None, day, 1.0, hours), (1, None, 1.0, hours)]
    schema = """
        zone_id bigint, local_date date, forecast double,
        hourly array<struct<local_hour: int, fulfilled: int, lost: double>>, deleted_ind string
    """
    forecasts = hourly_forecasts(
        literal_table(spark, [(*row, "N") for row in rows], schema)
    )
    assert_same_rows(
        collect_rows(forecasts),
        [(1, day, 9, 1.0, 16.0, 6.0, 1.25), (1, day, 10, 3.0, 16.0, 10.0, 1.75)],
    )


def test_forecast_upsert_uses_single_shuffle(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    table = publishing.get_forecast_table(spark, str(tmp_path))
    keys = [
        (zone, NOON.date(), hour, "gap")
        for zone in (1, 2, 3, 17, None)
        for hour in (9, None)
    ]
    initial_rows = [(*key, 1.0) for key in keys]
    updated_rows = [(*key, 2.0) for key in keys[2:]] + [(*keys[1], None)]
    for batch in (initial_rows * 2, updated_rows):
        table.upsert(literal_table(spark, batch, publishing._SCHEMA))
    assert_same_rows(collect_rows(table.read()), [initial_rows[0], *updated_rows])
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
