"""Traffic test data for one store: 1 entry and 2 exits per hour for a year, then 3 entries per hour on a July Sunday."""

import math
from datetime import date

from tests.made_up import days
from tests.worked import table

LAST_YEAR = date(2017, 7, 2)
SUNDAY = date(2018, 7, 1)
CHRISTMAS_EVE = date(2017, 12, 24)
TRAFFIC_COLUMNS = "traffic_date sale_hour in_count out_count provider_a"
FULL_YEAR_ROWS = [
    (str(day), hour, 1, 2, None)
    for day in days(date(2017, 2, 1), date(2018, 1, 31))
    for hour in range(24)
]
PROVIDER_TRIAL_ROWS = [("7/1/2018", hour, 3, -1, 4.0) for hour in (*range(25), 9)]

TABLES = {
    "store_traffic": table(
        TRAFFIC_COLUMNS,
        *FULL_YEAR_ROWS,
        *PROVIDER_TRIAL_ROWS,
        ("2/30/2018", 9, 5, 5, None),
        store_id=1,
        counter_id=1
    ),
    "stores": table(
        "store_id trading_days",
        (
            1,
            table(
                "trade_date hours_text net_sales labor_hours",
                (LAST_YEAR, "8a - 6p", 100.0, 10.0),
                (SUNDAY, "CLOSED", 0.0, 0.0),
                (SUNDAY, "9a - 1p", 200.0, 30.0),
                (CHRISTMAS_EVE, "7a - 12a", None, None),
            ),
        ),
    ),
    "calendar_days": table(
        "cal_date comparable_date observed_holiday promo1_name promo1_channel promo3_name",
        (LAST_YEAR, None, "St. Olaf's Day", "n/a", None, None),
        (SUNDAY, LAST_YEAR, None, "Buy & Save", "In store", "Sun "),
        (CHRISTMAS_EVE, None, None, None, None, None),
    ),
}

SUNDAY_FILTER = "cal_date = '2018-07-01'"
