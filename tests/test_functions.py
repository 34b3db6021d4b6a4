"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from aislewise.functions import aggregates, dates, draws, numeric, text, tiers
from aislewise.sources.tables import literal_table


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression on column ``x`` yields the expected value for each input."""

    def assert_expression(data_type, expression, cases):
        df = literal_table(spark, [(value,) for value, _ in cases], f"x {data_type}")
        assert [row[0] for row in df.select(expression).collect()] == [
            expected for _, expected in cases
        ]

    return assert_expression


def test_parses_opening_and_closing_hours(check):
    cases = [
        ("8a - 10p", (8, 22)),
        ("8a - 12p", (8, 24)),
        ("7a - 12a", (7, None)),
        ("Mon 09a - 9p, 10a - 5p", (9, 21)),
        ("108a - 99999999999p", (None, None)),
        ("9a-9p", (None, None)),
        ("CLOSED", (None, None)),
        (None, (None, None)),
    ]
    check(
        "string",
        F.struct(text.parse_opening_hour("x"), text.parse_closing_hour("x")),
        cases,
    )


def test_normalizes_postal_codes(check):
    cases = [
        ("0", ""),
        ("21", "021"),
        ("2134", "02134"),
        ("12345-6789", "12345"),
        (None, None),
    ]
    check("string", text.normalize_zip5("x"), cases)


def test_extracts_email_domain(check):
    # The addresses are synthetic.
    check(
        "string",
        text.email_domain("x"),
        [("a@b@Mail.Test \n", "Mail.Test"), ("a@", None), ("mail.test", None)],
    )


def test_json_parsing_rejects_wrong_types_and_malformed_payloads(check):
    # The last two payloads are intentionally malformed.
    cases = [
        ('{"a": 1.5}', 1.5),
        ('{"a": "1.5"}', None),
        ('{"a": true}', None),
        ('{"a": 1', None),
        ("{'a': 1}", None),
    ]
    check("string", text.parse_json_object("x", "a double").a, cases)


def test_json_parsing_rejects_trailing_content(check):
    # All payloads but the first are intentionally malformed.
    cases = [
        (f'{{"a": 2.5}}{suffix}', not suffix.strip())
        for suffix in (" \n", "}", "garbage", "]", ",1", '{"a": 1}')
    ]
    check("string", text.is_json_object("x"), cases)
    check("string", text.parse_json_object("x", "a double").a.isNotNull(), cases)


def test_parse_date_requires_exact_format_and_valid_date(check):
    invalid_inputs = [
        "2/30/2018",
        "2017-2-5",
        "2/5/17",
        "2017-02-05\n",
        " 2/5/2017",
        "1/1/0000",
        "",
        None,
    ]
    valid_cases = [
        (date_str, date(2017, 2, 5))
        for date_str in ("2/5/2017", "02/05/2017", "2017-02-05")
    ]
    check(
        "string",
        dates.parse_date("x"),
        valid_cases + [(date_str, None) for date_str in invalid_inputs],
    )


def test_parse_timestamp_ntz_ignores_fractional_seconds_and_offset(check):
    cases = [
        ("2020-02-19T09:26:52.900-05:00", datetime(2020, 2, 19, 9, 26, 52)),
        ("2020-02-19T24:00:00", None),
    ]
    check("string", dates.parse_timestamp_ntz("x"), cases)


def test_hour_index_supports_right_closed_intervals(check):
    cases = [
        (datetime(2021, 3, 1, 20), (date(2021, 3, 1), 19)),
        (datetime(2021, 3, 1, 20, 0, 1), (date(2021, 3, 1), 20)),
        (datetime(2021, 3, 1), (date(2021, 2, 28), 23)),
        (datetime(1969, 12, 31, 5, 30), (date(1969, 12, 31), 5)),
    ]
    check(
        "timestamp_ntz",
        F.struct(*dates.split_hour_index(dates.to_hour_index("x", right_closed=True))),
        cases,
    )


def test_epoch_to_local_time_handles_dst(check):
    cases = [
        (1615705199, datetime(2021, 3, 14, 1, 59, 59)),
        (1615705200, datetime(2021, 3, 14, 3)),
        (2**62, None),
    ]
    check(
        "bigint",
        dates.utc_to_local(dates.from_epoch_seconds("x"), F.lit("America/New_York")),
        cases,
    )


def test_elapsed_seconds_includes_whole_days(check):
    since_new_year = dates.elapsed_seconds(
        dates.timestamp_ntz_literal(date(2021, 1, 1)), "x"
    )
    check(
        "timestamp_ntz",
        since_new_year,
        [(datetime(2021, 1, 2, 0, 0, 1, 900_000), 86_401)],
    )


def test_month_offsets_cross_year_boundaries(check):
    check(
        "date",
        dates.month_id("x", -2),
        [(date(2018, 1, 31), 201711), (date(2018, 3, 1), 201801)],
    )
    assert dates.month_start(202112, 1) == date(2022, 1, 1)


def test_tier_boundary_values(check):
    tier_variants = F.struct(
        tiers.tier("x", [1, 2]),
        tiers.tier("x", [1, 2], edge_goes_up=True),
        tiers.descending_tier("x", [1, 2]),
    )
    check(
        "double",
        tier_variants,
        [(0.5, (0, 0, 3)), (1.0, (0, 1, 3)), (2.5, (2, 2, 1)), (None, (2, 2, 3))],
    )


def test_last_bin_includes_upper_bound(check):
    cases = [(0.0, 1), (0.06, 4), (0.2, 10), (0.21, None), (None, None)]
    check("double", tiers.equal_width_bin("x", 0, 0.2, 10), cases)


def test_non_finite_values_become_null_and_clip_preserves_nulls(check):
    cases = [(2.0, 1.0), (float("nan"), None), (float("-inf"), None), (None, None)]
    check("double", numeric.clip(numeric.finite("x"), 0.0, 1.0), cases)


def test_array_aggregates_skip_nulls(check):
    sum_and_median = F.struct(numeric.array_sum("x"), numeric.array_median("x"))
    check(
        "array<int>",
        sum_and_median,
        [([10, None, 1, 3, 2], (16, 2.5)), ([None], (0, None)), (None, (0, None))],
    )


def test_forecast_error_metrics(spark):
    forecasts_df = literal_table(
        spark,
        [(0, 5, 0.1), (10, 12, 0.1), (30, 24, 0.1)],
        "a double, f double, c double",
    )
    metrics_df = forecasts_df.agg(
        aggregates.weighted_error("a", "f"),
        F.avg(aggregates.symmetric_percentage_error("a", "f")),
        aggregates.correlation("a", "c"),
        aggregates.r_squared("c", "f"),
    )
    assert list(metrics_df.first()) == [
        pytest.approx(0.2),
        pytest.approx(0.20202, abs=1e-5),
        None,
        None,
    ]


def test_sampling_is_unbiased_and_independent(spark):
    sample_a = draws.is_sampled("id", 0.2, 1)
    sample_b = draws.is_sampled("id", 0.2, 1, "other")
    rates_df = spark.range(50_000).agg(
        *map(
            aggregates.share,
            (sample_a, sample_a & sample_b, draws.random_bucket("id", 3, 1) == 2),
        )
    )
    assert list(rates_df.first()) == pytest.approx([0.2, 0.04, 1 / 3], abs=0.01)
