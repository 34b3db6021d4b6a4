"""Supply test data for one UTC-7 zone on Monday 2021-02-01 and the following two Mondays."""

import json
from datetime import date, datetime

from tests.worked import table

MONDAY, SNOWY = date(2021, 2, 1), date(2021, 2, 8)


def utc(hour: int, minute: int = 0, day: int = 1) -> datetime:
    return datetime(2021, 2, day, hour, minute)


RAIN = {
    "period": "hourly",
    "precip_type": "rain",
    "probability": 0.5,
    "summary": "Light Rain",
}
FEED_RECORDS = [
    ("capacity", utc(17), {"capacity_on": True}),
    ("capacity", utc(17, 30), {"capacity_on": None}),
    ("capacity", utc(17, day=8), {"capacity_on": "true"}),
    ("capacity", utc(17, day=15), {"capacity_on": False}),
    (
        "batching",
        utc(17),
        {
            "run_type": "matching",
            "eligible": 10,
            "work_summary": {"working": 6},
            "with_batches": 3,
        },
    ),
    ("batching", utc(17, 5), {"run_type": "matching", "eligible": 20}),
    (
        "batching",
        utc(17, 9),
        {"run_type": "matching", "eligible": 99, "simulation_id": 4},
    ),
    ("lost", utc(17), {"lost": 10}),
    ("wait", utc(17), {"median_wait": 1}),
    ("wait", utc(18), {"median_wait": 3}),
    ("wait", utc(17, day=8), {"median_wait": 10}),
    ("weather", utc(17, day=8), {"precip_type": "snow", "precip_rate": 0.25}),
    ("weather", utc(18, day=8), {"precip_type": "snow", "precip_rate": 0.009}),
    *[
        ("weather_forecast", utc(3, day=2), RAIN | {"precip_rate": rate})
        for rate in (1, 2, 3, 4)
    ],
]

TABLES = {
    "zones": table(
        "zone_id region_id zone_name time_zone", (1, 7, "Desert", "America/Phoenix")
    ),
    "deliveries": table(
        "order_id delivery_type workflow_state created_at window_ends_at delivered_at amount",
        (1, "scheduled", "delivered", utc(16), utc(18), utc(17, 50), 10.0),
        (1, "scheduled", "delivered", utc(16), utc(18), utc(17, 50), 10.0),
        (2, "on_demand", "delivered", utc(17), utc(17, 30), utc(18, 10), 5.0),
        (3, "on_demand", "canceled", utc(17), utc(18), None, 99.0),
        (4, "scheduled", "rescheduled", utc(17), utc(21), None, 99.0),
        (
            5,
            "on_demand",
            "delivered",
            utc(17, day=8),
            utc(18, 30, day=8),
            utc(19, day=8),
            30.0,
        ),
        zone_id=1,
        user_id=9,
    ),
    "zone_feeds": table(
        "record_id feed observed_at payload",
        *[
            (record_id, feed, ts, json.dumps(payload))
            for record_id, (feed, ts, payload) in enumerate(FEED_RECORDS)
        ],
        zone_id=1,
        logged_at=utc(23),
    ),
    "zone_days": table(
        "local_date fulfilled lost_demand demand supply_state",
        (MONDAY, 36, 4.0, 40.0, None),
        (SNOWY, 14, 6.0, 20.0, None),
        (date(2022, 1, 17), 70, 10.0, 80.0, "oversupplied"),
        (date(2022, 1, 24), 100, 20.0, 120.0, "balanced"),
        zone_id=1,
        deleted_ind="N",
    ),
}

FIRST_DAY_FILTER = "local_date = '2021-02-01'"
