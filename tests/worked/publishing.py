"""Publishing test data: one UTC zone with two orders due 21 hours apart and one day of hourly demand."""

from datetime import date, datetime

from tests.worked import Example, table

DAY, NEXT_DAY = date(2021, 2, 1), date(2021, 2, 2)
HOURLY_ROWS = table("local_hour fulfilled lost", (9, 1, 0.0), (10, 2, 1.0))

TABLES = {
    "zones": table("zone_id time_zone", (1, "UTC")),
    "deliveries": table(
        "order_id window_ends_at",
        (1, datetime(2021, 2, 1, 1, 30)),
        (2, datetime(2021, 2, 1, 22, 30)),
        zone_id=1,
        workflow_state="rescheduled",
        created_at=datetime(2021, 2, 1),
    ),
    "zone_feeds": [],
    "zone_days": table(
        "zone_id local_date forecast deleted_ind hourly",
        (1, DAY, 8.0, "N", HOURLY_ROWS),
    ),
}

EXAMPLES = {
    "shared_forecast_publish": Example(
        [
            (1, NEXT_DAY, 1, "gap", 1.0),
            (1, DAY, 9, "demand", 2.0),
            (1, DAY, 10, "demand", 6.0),
        ]
    ),
}
