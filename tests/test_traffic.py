"""Test traffic and sales forecasts and their file I/O."""

from datetime import date

import numpy as np
import pytest
from aislewise.plans import sales, traffic
from aislewise.plans.traffic import sql
from aislewise.plans.traffic.files import read_store_files
from aislewise.sources.tables import read_table
from tests.comparison import (
    to_pandas,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    query_to_pandas,
)

TRADING_DAY_FILTER = "cal_date NOT IN (SELECT cal_date FROM calendar_days WHERE holiday IN ('Easter', 'Christmas Day'))"


def test_read_store_files_handles_bom_and_cr_line_endings(spark, tmp_path):
    (tmp_path / "2018_traffic_12.csv").write_bytes(
        "\ufeff,CAL_DATE,IN_COUNT,OUT_COUNT\r0,2018-06-03,5,4\r".encode()
    )
    (tmp_path / "7.csv").write_bytes(
        b"n,CAL_DATE,IN_COUNT,OUT_COUNT\r\n0,2018-06-04,1,\r\n"
    )
    expected = [(12, date(2018, 6, 3), 5, 4), (7, date(2018, 6, 4), 1, None)]
    assert_same_rows(collect_rows(read_store_files(spark, str(tmp_path))), expected)


def test_provider_comparison_error_lists_missing_columns(spark, data_dir, tmp_path):
    incomplete_df = read_table(spark, data_dir, "store_traffic").drop(
        "in_count", "provider_b"
    )
    incomplete_df.write.parquet(f"{tmp_path}/store_traffic.parquet")
    with pytest.raises(ValueError, match="in_count, provider_b"):
        traffic.traffic_provider_comparison(spark, str(tmp_path))


def test_store_sample_keeps_complete_time_series(spark, data_dir):
    sample = traffic.traffic_store_sample(spark, data_dir, size=2)
    first_id, second_id = {row[0] for row in collect_rows(sample)}
    expected_sql = f"SELECT * EXCLUDE (hours_reported) FROM ({sql.TRAFFIC_INGEST_DAILY}) WHERE store_id IN ({first_id}, {second_id})"
    assert_matches_sql(sample, expected_sql, data_dir)


def test_source_coverage(spark, data_dir):
    expected = {1: "both", 2: "both", 3: "traffic_only", 4: "both", 6: "hours_only"}
    assert (
        dict(collect_rows(traffic.store_source_coverage(spark, data_dir))) == expected
    )


def test_weekday_and_simulated_promotion_have_highest_feature_importance(
    spark, data_dir
):
    ranking = to_pandas(traffic.traffic_feature_importance(spark, data_dir), "place")
    assert (
        set(ranking.kind) == {"season", "holiday", "promotion"}
        and (ranking.kind == "season").sum() == 19
    )
    assert ranking.feature[0] == "weekday" and ranking.kind[1] == "promotion"
    assert (
        ranking.importance.sum() == pytest.approx(1)
        and ranking.importance[ranking.nonzero_days == 0].eq(0).all()
    )
    store_days = query_to_pandas(
        data_dir,
        f"""
        SELECT isodow(cal_date) > 1 AS after_monday FROM ({sql.TRAFFIC_CLEAN_HOURLY})
        WHERE cal_date IN (SELECT cal_date FROM calendar_days) AND {TRADING_DAY_FILTER}
        GROUP BY store_id, cal_date HAVING sum(in_clean) > 0
    """,
    )
    assert (ranking.store_days[0], ranking.nonzero_days[0]) == (
        len(store_days),
        store_days.after_monday.sum(),
    )


def test_in_house_hourly_forecast_outperforms_prior_year_and_constant_baselines(
    spark, data_dir
):
    scores = traffic.traffic_hourly_backtest(spark, data_dir)
    assert_matches_sql(
        scores.where("provider <> 'in_house'"),
        sql.TRAFFIC_PROVIDER_COMPARISON,
        data_dir,
    )
    wmape_by_provider = dict(
        collect_rows(scores.where("store_id = 1").select("provider", "wmape"))
    )
    assert wmape_by_provider["in_house"] < min(
        wmape_by_provider["comparable"], wmape_by_provider["provider_b"]
    )
