"""Test data for retained, churned and canceled members, and one user's pickup sessions (three valid, one malformed)."""

import math
from datetime import date, datetime, timedelta

from tests.worked import Example, table


def day(offset: int) -> date:
    return date(2018, 9, 3) + timedelta(days=offset)


def clock(minute: int) -> str:
    return f"2020-02-19T10:{minute:02d}:00.000-05:00"


OFFERS = table("wait_minutes offered", (300.0, 1), (121.0, 0), (None, 1))
TABLES = {
    "visits": table(
        "user_id visit_date retailer_id lost_estimate converted",
        (1, day(0), 5, 0.01, True),
        (1, day(3), 5, 0.03, False),
        (1, day(10), 6, 0.08, False),
        (2, day(1), 5, 0.002, False),
        (2, day(29), 5, 0.5, True),
        (2, day(56), 5, 0.5, False),
        (3, day(0), 5, 0.5, False),
        stage="checkout",
        user_type="paid_express",
        zone_id=4,
    ),
    "accounts": table(
        "user_id email phone gender orders_count active_days cancellations",
        (1, "a@b@Example.com ", "", "male (hidden)", 3, 0, None),
        (3, "nobody", None, "Female", None, None, [datetime(2018, 10, 29, 23)]),
        created_at=datetime(2018, 9, 1, 23),
    ),
    "zones": table(
        "zone_id pickup_orders pickup_sites",
        (4, 200, table("site_no pickup_orders", (1, 10), (2, 90))),
    ),
    "pickup_sessions": table(
        "visit_token start_time end_time event_count cart_items reached_checkout placed_order offers",
        ("a", clock(0), clock(10), 3, 2, 1, 1, OFFERS),
        ("b", clock(10), clock(20), 5, None, 0, 0, None),
        ("c", clock(40), clock(50), 2, 21, 0, 0, None),
        ("d", "unreadable", None, None, None, 1, 0, None),
        session_date=date(2020, 2, 19),
        zone_id=4,
        site_no=3,
        user_id=1,
    ),
}

EXAMPLES = {
    "retention_cohort_labels": Example(
        [
            (1, day(0), False, 0, 0, True, True),
            (2, day(1), False, 2, 1, False, False),
            (3, day(0), True, 0, 0, True, True),
        ]
    ),
    "retention_activity_features": Example(
        [(1, 3, 1, 2, 1.0, 7.0, "paid_express", "paid_express", True)], "user_id = 1"
    ),
    "retention_exposure_features": Example(
        [
            (
                1,
                0.12,
                0.08,
                0.04,
                0.03,
                0.04,
                0.11,
                0.08,
                0.055,
                0.055,
                0.11 / 3,
                0.36,
                math.log(1.12),
                1.01 / 28,
            )
        ],
        "user_id = 1",
    ),
    "retention_exposure_flag": Example([(1, 1.12, 1), (2, 0.056, 0)]),
    "retention_account_features": Example(
        [(1, 1, 0, 1, 0, 30, "Example.com"), (3, 0, 0, 0, 0, 30, None)]
    ),
    "churn_rate_by_segment": Example(
        [("paid_express", 2, 0.5, 0.5, 1.0), ("all", 2, 0.5, 0.5, 1.0)]
    ),
    "churn_by_exposure": Example(
        [("paid_express", 1, 1, 0, 0.0), ("paid_express", 2, 1, 1, 1.0)]
    ),
    "conversion_by_exposure": Example(
        [(0, 1, 0), (1, 1, 1), (3, 1, 0), (8, 1, 0)], columns="bin visits conversions"
    ),
    "exposure_by_activity": Example(
        [("paid_express", "visit_days", 2, 0.054, 1.0)], "feature = 'visit_days'"
    ),
    "zone_retention_comparison": Example(
        [(4, "paid_express", 2, -1.0, 1, 1, 0.002, 0.11 / 3)]
    ),
    "checkout_offer_features": Example([("a", 121.0, 0, 1, 2), ("d", None, 0, 0, 0)]),
    "session_neighbor_totals": Example(
        [
            ("a", 0, 0, 0, 2, 0, 0),
            ("b", 0, 0, 0, 2, 0, 0),
            ("c", 8, 1, 1, 0, 0, 0),
            ("d", 0, 0, 0, 0, 0, 0),
        ]
    ),
    "session_neighbor_windows": Example(
        [("a", 0, 0, 2), ("b", 0, 2, 2), ("c", 5, 0, 0), ("d", 0, 0, 0)],
        columns="visit_token events_before_30 events_after_30 events_after_60",
    ),
    # A null cart size is treated as zero, but a null session length or event count falls into the highest tier.
    "session_behavior_features": Example(
        [
            ("a", 4, 2, 1, 0, 1),
            ("b", 4, 2, 0, 0, 1),
            ("c", 4, 1, 5, 3, 1),
            ("d", 8, 5, 0, 0, 0),
        ],
        columns="visit_token length_tier events_tier cart_tier before_tier morning",
    ),
    "session_tier_shares": Example(
        [(0, 0, 1, 0.5), (0, 1, 1, 0.5), (1, 0, 0, 0.0), (1, 1, 1, 0.5)],
        "feature = 'cart_tier' and tier <= 1",
        "tier reached_checkout sessions share",
    ),
    "session_volume_features": Example(
        [("a", 200, 50.0, 3.0, 1, 1, 7)], "visit_token = 'a'"
    ),
}
