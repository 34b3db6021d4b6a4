"""Test data for four listing nights and one order with its shopping trip and ride."""

import math
from datetime import UTC, date, datetime

from tests.worked import table

NIGHT = date(2019, 7, 6)
BASKET = table(
    "item_id department quantity",
    (1, "Dairy", 2.5),
    (1, "dairy", -4.0),
    (2, None, None),
)
TRIP = {
    "retailer_id": 3,
    "started_at": datetime(2021, 2, 1, 23),
    "ended_at": datetime(2021, 2, 3),
    "basket": BASKET,
}
RIDE = {"start_lng": -74.0, "start_lat": 40.73, "end_lng": -73.875, "end_lat": 40.125}
RIDE["start_epoch"] = int(datetime(2021, 3, 15, 9, tzinfo=UTC).timestamp())

TABLES = {
    "listing_nights": table(
        "row_id requested click_score price",
        (1, True, 0.8, 1.0),
        (2, True, 0.5, 2.0),
        (3, False, 0.5, 3.0),
        (4, False, 0.2, 10.0),
        night=NIGHT,
        market="Coast",
        room_type="entire home",
        cleaning_fee=2.0,
        guests=3,
    ),
    "calendar_days": table(
        "cal_date observed_holiday peak_markets",
        (NIGHT, None, ["Coast"]),
        (date(2021, 3, 15), "Ides", []),
    ),
    "deliveries": table("order_id trip ride", (1, TRIP, RIDE), (1, TRIP, RIDE)),
}
