"""Test data for a shopper with ten days of tenure, an unconverted applicant and three stores (one missing a snapshot)."""

from datetime import date

from tests.worked import Example, table

SNAPSHOT_DATES = (
    date(2017, 4, 1),
    date(2017, 7, 29),
    date(2017, 10, 28),
    date(2018, 1, 27),
)
MEASURES = (
    "staffing turnover recruiting unemployment pay_gap county acceptance applicants"
)


def august_date(day: int) -> date:
    return date(2019, 8, day)


def scores(*values: float) -> list[dict]:
    return table(
        f"effective {MEASURES}",
        *[(day, *[value] * 8) for day, value in zip(SNAPSHOT_DATES, values)],
    )


WORK_DAYS = table(
    "work_date batches zone_batches running_batches",
    (august_date(10), 2, 10, 2),
    (august_date(18), 3, 10, 5),
    (august_date(18), 1, 0, 6),
    (august_date(19), 9, 10, 15),
)
TABLES = {
    "shoppers": table(
        "shopper_id channel check_date first_trip_date minutes_per_item incidents work_days",
        (1, "paid", august_date(3), august_date(9), 0.0, 2, WORK_DAYS),
        (2, None, august_date(6), None, None, None, None),
        signup_date=august_date(1),
    ),
    "stores": table(
        "store_id scores headcount voluntary_headcount leavers voluntary_leavers",
        (
            1,
            scores(1.0, 2.0, 2.0, 1.0),
            [10, 0],
            [10],
            [1, 1, 1, 1, 1],
            [2, 0, 0, None, 3, 0],
        ),
        (2, scores(1.0, 2.0, 3.0, 4.1), None, None, None, None),
        (3, scores(5.0, 5.0, 5.0), None, None, None, None),
    ),
}

EXAMPLES = {
    "shopper_contribution_scores": Example([(1, 10, 5.0, 8)]),
    "shopper_segments": Example([(1, 6, 6, 10, 0.6, 8, 2, 2, 1, 4, 2)]),
    "shopper_composite_scores": Example(
        [(1, 4, 3, 3, 960, 24, 7, 10 / 1.75, 10 / 2.75)]
    ),
    "shopper_tenure_report": Example(
        [(1, 0, 0, 0.0, None, None), (2, 1, 6, 1.0, 0.0, 2.0)],
        "tenure_tier <= 2",
        "tenure_tier shoppers recent_batches paid_share mean_speed mean_incidents",
    ),
    "shopper_volume_by_tenure": Example(
        [(2, 3, 0, 0.0), (2, 4, 1, 1.0)], "tenure_tier = 2 and recent_tier in (3, 4)"
    ),
    "signup_funnel": Example(
        [
            ("channel", "paid", 1, 1, 0, 1, 1.0, 2.0, None, 8.0),
            ("all", "all", 2, 2, 0, 1, 0.5, 3.5, None, 8.0),
        ],
        "segment is not null",
    ),
    "signup_cohort_conversion": Example(
        [
            (date(2019, 7, 29), august_date(9), 1, 2, 0.5, 0.5),
            (date(2019, 7, 29), None, 1, 2, 0.5, 0.5),
        ]
    ),
    "signup_daily_conversion": Example([(august_date(1), 3, 2, 1, 0.5)]),
    "store_wage_pressure": Example(
        [
            (1, "county", 1.0, 2.0, 2.0, 1.0, -4, 2.5, -10.0),
            (2, "county", 1.0, 2.0, 3.0, 4.1, 9, 2.5, 23.4),
        ],
        "measure = 'county'",
    ),
    "store_trend_density_clusters": Example(
        [(80, 1, 1, "noise", None), (80, 2, 1, "noise", None)], "radius_tenths = 80"
    ),
    "store_turnover_rates": Example(
        [
            (1, 1, 1, 2, 10, 0.2),
            (1, 4, 1, None, 10, None),
            (1, 5, 2, 3, 0, 1.0),
            (1, 6, 2, 0, 0, 0.0),
        ],
        "store_id = 1 and fiscal_week in (1, 4, 5, 6)",
    ),
    "turnover_reconciliation": Example([(1, 1, 2)]),
}
