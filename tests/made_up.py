"""Small synthetic input tables with known signals and dirty rows. All names, addresses and records are fictitious."""

import json
import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.plans.stores.pressure import MEASURES, SNAPSHOT_DATES
from aislewise.sources.schemas import SCHEMAS

NAN, INF = float("nan"), float("inf")
WEEKDAY_FACTORS = (0.8, 0.7, 0.8, 0.9, 1.1, 1.5, 1.2)
PROMOTION_LIFT = 1.5
TIME_ZONES = (
    "America/New_York",
    "America/St_Johns",
    "America/Phoenix",
    "America/Los_Angeles",
    "Asia/Kolkata",
)
ZONES = range(1, 15)
BUSY_ZONES = (1, 2, 3)
WAIT_SLOPES = {1: -0.5, 2: -0.7, 3: -0.6, 4: -0.4, 5: -0.8, 6: -0.6}


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        write_parquet_file(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def generate_all_tables() -> dict[str, list[dict]]:
    generators = (
        calendar_days,
        zones,
        zone_days,
        zone_feeds,
        deliveries,
        accounts,
        visits,
        pickup_sessions,
        shoppers,
        listing_nights,
        stores,
        store_traffic,
    )
    return {
        generator.__name__: generator(random.Random(generator.__name__))
        for generator in generators
    }


def days(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def get_time_zone(zone_id: int) -> str:
    return TIME_ZONES[(zone_id - 1) % len(TIME_ZONES)]


def has_promotion(day: date) -> bool:
    return day.toordinal() // 3 % 5 == 0


def day_factor(day: date) -> float:
    return WEEKDAY_FACTORS[day.weekday()] * (
        PROMOTION_LIFT if has_promotion(day) else 1
    )


def inject_missing_values(
    draw: random.Random,
    rows: list[dict],
    keep: tuple[str, ...] = (),
    rate: float = 0.01,
) -> list[dict]:
    """Randomly null values in place, including fields nested in lists and structs; floats may become NaN or infinite."""
    for row in rows:
        for name, value in row.items():
            if name not in keep and draw.random() < rate:
                row[name] = (
                    draw.choice([None, NAN, INF, -INF])
                    if isinstance(value, float)
                    else None
                )
            elif isinstance(value, dict):
                inject_missing_values(draw, [value], rate=rate)
            elif isinstance(value, list):
                inject_missing_values(
                    draw,
                    [entry for entry in value if isinstance(entry, dict)],
                    rate=rate,
                )
    return rows


def inject_duplicates(draw: random.Random, rows: list[dict]) -> list[dict]:
    return rows + draw.choices(rows, k=len(rows) // 30)


def sample_bernoulli(draw: random.Random, log_odds: float) -> bool:
    return draw.random() < 1 / (1 + math.exp(-log_odds))


def calendar_days(draw):
    holidays = {
        (12, 25): "Christmas Day",
        (1, 1): "New Year's Day",
        (4, 1): "Easter",
        (6, 14): "Natl. Flag Day",
    }
    rows = [
        {
            "cal_date": day,
            "comparable_date": day - timedelta(days=364),
            "holiday": (holidays | {(8, 8): " . "}).get((day.month, day.day)),
            "observed_holiday": (
                "NewYears Day" if (day.month, day.day) == (1, 2) else None
            ),
            "promo1_name": (
                draw.choice(["Big & Bold", " Big Bold"])
                if has_promotion(day)
                else "n/a"
            ),
            "promo1_channel": "In App" if has_promotion(day) else "n / a",
            "promo2_name": draw.choice(["n/a", "n/a", "Flash"]),
            "promo2_channel": draw.choice(["n/a", "Mail", None]),
            "promo3_name": draw.choice(["n/a", None, "Flash"]),
            "holiday_markets": ["North", None] if day.day == 1 else [],
            "peak_markets": ["South"] if day.month == 7 else None,
        }
        for day in days(date(2017, 1, 1), date(2022, 1, 29))
        if day != date(2018, 7, 11)
    ]
    return inject_missing_values(draw, rows, keep=("cal_date", "holiday"))


def zones(draw):
    name_overrides = {7: "Harbor PickupOnly", 9: "Old Town (test)", 11: None}
    return [
        {
            "zone_id": zone_id,
            "region_id": None if zone_id == 12 else (zone_id + 1) // 2,
            "zone_name": name_overrides.get(zone_id, f"Zone {zone_id}"),
            "time_zone": "Mars/Olympus" if zone_id == 14 else get_time_zone(zone_id),
            "pickup_orders": draw.choice([None, 100, 450, 3000]),
            "pickup_sites": (
                None
                if zone_id == 3
                else [
                    {
                        "site_no": draw.choice([1, 2, 3, None]),
                        "pickup_orders": draw.choice([None, 20, 75, 300]),
                    }
                    for _ in range(draw.randint(2, 5))
                ]
            ),
        }
        for zone_id in ZONES
    ]


def zone_days(draw):
    rows = []
    for zone_id in ZONES:
        for age, day in enumerate(
            days(
                date(2020, 11, 1) if zone_id < 13 else date(2021, 2, 10),
                date(2022, 1, 31),
            )
        ):
            baseline = 12 * zone_id * (1 + age / 900) * WEEKDAY_FACTORS[day.weekday()]
            fulfilled = (
                0 if draw.random() < 0.01 else round(baseline * draw.gauss(1, 0.05))
            )
            lost_demand = round(fulfilled * draw.uniform(0, 0.2), 1)
            hourly = [
                {"local_hour": h, "fulfilled": draw.randint(0, 4), "lost": h % 3 / 2}
                for h in (9, 12, 12, 17)
            ]
            rows.append(
                {
                    "zone_id": zone_id,
                    "local_date": day,
                    "fulfilled": fulfilled,
                    "lost_demand": lost_demand,
                    "demand": fulfilled + lost_demand,
                    "forecast": round(baseline * draw.gauss(1.1, 0.15), 1),
                    "supply_state": (
                        draw.choice(["oversupplied", "balanced", "short"])
                        if day.weekday() == 0
                        else None
                    ),
                    "deleted_ind": draw.choices("NYn", [98, 1, 1])[0],
                    "hourly": hourly if zone_id < 3 else None,
                }
            )
    return inject_duplicates(
        draw, inject_missing_values(draw, rows, keep=("zone_id", "local_date"))
    )


def zone_feeds(draw):
    rows = []

    def append_record(zone_id, feed, observed_at, **fields):
        text = json.dumps(inject_missing_values(draw, [fields])[0])
        # Deliberately corrupt some payloads: truncate them, null them, or encode a number as a string.
        payload = draw.choices(
            [text, text[:-2], None, text.replace(": 1,", ': "1",')], [95, 2, 1, 2]
        )[0]
        logged_at = observed_at + timedelta(minutes=draw.choice([1, 5, 5, 50]))
        record = dict(
            zone_id=zone_id,
            feed=feed,
            observed_at=observed_at,
            logged_at=logged_at,
            payload=payload,
        )
        rows.append({"record_id": len(rows), **record})

    for day in days(date(2021, 1, 22), date(2021, 3, 23)):
        for zone_id in ZONES:
            observed_at = datetime.combine(day, time(draw.choice([2, 15])))
            if draw.random() < 0.25:
                precip_type = draw.choice(["snow", "rain"])
                rate = draw.randint(0, 9) / 200
                append_record(
                    zone_id,
                    "weather",
                    observed_at,
                    precip_type=precip_type,
                    precip_rate=rate,
                )
                for _ in range(draw.randint(1, 5)):
                    rate = draw.random()
                    probability = draw.choice([0, 0.5, 1])
                    summary = draw.choice(["Light RAIN", "Fog"])
                    fields = dict(
                        precip_type="rain",
                        precip_rate=rate,
                        probability=probability,
                        summary=summary,
                    )
                    append_record(
                        zone_id,
                        "weather_forecast",
                        observed_at,
                        period="hourly",
                        **fields,
                    )
            if zone_id in WAIT_SLOPES and draw.random() < (0.1 if zone_id == 6 else 1):
                ratio = round(draw.uniform(0.5, 4.8), 1)
                wait = math.exp(
                    2 + zone_id / 10 + WAIT_SLOPES[zone_id] * ratio + draw.gauss(0, 0.1)
                )
                append_record(
                    zone_id,
                    "wait",
                    observed_at,
                    supply_ratio=ratio,
                    median_wait=round(wait, 2),
                )
            for hour in range(14, 22) if zone_id in BUSY_ZONES[:2] else ():
                observed_at = datetime.combine(day, time(hour, 15))
                append_record(
                    zone_id,
                    "capacity",
                    observed_at,
                    capacity_on=draw.choice([True, True, False, "true", "yes"]),
                )
                append_record(
                    zone_id, "lost", observed_at, lost=draw.choice([0.5, 2, "3", True])
                )
                counts = dict(
                    eligible=draw.randint(0, 4),
                    work_summary={"working": draw.randint(0, 3)},
                    with_batches=1,
                )
                append_record(
                    zone_id,
                    "batching",
                    observed_at,
                    run_type="matching",
                    simulation_id=draw.choice([None] * 9 + [4]),
                    **counts,
                )
    return inject_duplicates(
        draw, inject_missing_values(draw, rows, keep=("record_id", "feed", "logged_at"))
    )


def deliveries(draw):
    rows = []
    for day in days(date(2021, 1, 22), date(2021, 3, 23)):
        for zone_id in (*ZONES, 99):
            hours = [hour for hour in range(15, 23) for _ in range(draw.randint(1, 3))]
            for hour in (
                hours if zone_id in BUSY_ZONES else [draw.choice([4, 5, 7, 18])]
            ):
                due_at = datetime.combine(day, time(hour))
                # Orders due at 13:00 local time are always late, which creates a known gap.
                force_late = (
                    due_at.replace(tzinfo=UTC)
                    .astimezone(ZoneInfo(get_time_zone(zone_id)))
                    .hour
                    == 13
                )
                delivered_at = due_at + timedelta(
                    minutes=(
                        45 if force_late else draw.choices([-10, 0, 45], [6, 1, 2])[0]
                    )
                )
                rows.append(
                    {
                        "order_id": len(rows),
                        "zone_id": zone_id,
                        "user_id": int(draw.expovariate(1 / 150))
                        + (day.toordinal() // 15) * 100,
                        "delivery_type": draw.choice(
                            ["on_demand", "scheduled", "limited_availability", "pickup"]
                        ),
                        "workflow_state": draw.choices(
                            ["delivered", "canceled", "rescheduled"], [94, 3, 3]
                        )[0],
                        "created_at": due_at - timedelta(minutes=draw.randint(90, 400)),
                        "window_ends_at": due_at,
                        "delivered_at": delivered_at,
                        "trip": _generate_trip(draw, due_at) if zone_id == 2 else None,
                        "ride": _generate_ride(draw, due_at) if zone_id == 1 else None,
                    }
                )
                rows[-1]["amount"] = round(
                    draw.gammavariate(5, 4 + rows[-1]["user_id"] % 9) - 2, 2
                )
    return inject_duplicates(
        draw, inject_missing_values(draw, rows, keep=("order_id", "created_at"))
    )


def _generate_trip(draw, due_at):
    basket = [
        dict(
            item_id=draw.randint(1, 30),
            department=draw.choice(["Deli", "deli ", "Dairy"]),
            quantity=float(count),
        )
        for count in draw.choices([-2, 1, 1, 2], k=draw.randint(0, 15))
    ]
    retailer_id = draw.randint(1, 4)
    started_at = due_at - timedelta(hours=2)
    seconds = (
        -60
        if draw.random() < 0.05
        else 200 * retailer_id + 90 * len(basket) + draw.gauss(100, 40)
    )
    ended_at = started_at + timedelta(seconds=seconds)
    return dict(
        retailer_id=retailer_id,
        fulfillment=draw.choice("ab"),
        started_at=started_at,
        ended_at=ended_at,
        basket=basket,
    )


def _generate_ride(draw, due_at):
    lngs = [round(draw.gauss(-70.4, 0.02), 3) for _ in "se"]
    lats = [round(draw.gauss(38.2, 0.02), 3) for _ in "se"]
    duration = (
        200
        + 9000 * (abs(lngs[0] - lngs[1]) + abs(lats[0] - lats[1]))
        + draw.gauss(0, 30)
    )
    return {
        **dict(zip(("start_lng", "end_lng", "start_lat", "end_lat"), lngs + lats)),
        **({"end_lat": 138.2} if draw.random() < 0.01 else {}),
        "start_epoch": int((due_at - datetime(1970, 1, 1)).total_seconds()),
        "duration": None if draw.random() < 0.1 else duration,
    }


def accounts(draw):
    rows = [
        {
            "user_id": user_id,
            "created_at": datetime(2018, 11, 1)
            - timedelta(hours=draw.randint(0, 9000)),
            "email": draw.choice(
                ["a@shop.test", "b@c@Mail.Test ", "nobody", "d@", "e@ x"]
            ),
            "phone": draw.choice([None, "", "555-0100"]),
            "gender": draw.choice(["male", "male (hidden)", "female", "Female", None]),
            "receive_emails": draw.random() < 0.5,
            "orders_count": draw.randint(0, 20),
            "active_days": draw.choice([0, 10, 100, 400]),
            "cancellations": [
                None,
                datetime(2018, 8, 1) + timedelta(days=draw.randint(0, 150)),
            ]
            * (user_id % 9 == 0),
        }
        for user_id in range(1, 1190)
    ]
    return inject_missing_values(draw, rows, keep=("user_id", "created_at"))


def visits(draw):
    rows = []
    for user_id in range(1, 1200):
        first_visit_date = date(2018, 9, 1) + timedelta(days=draw.randint(0, 31))
        exposure = draw.uniform(0, 0.25)
        primary_type = draw.choices(
            ["non_express", "paid_express", "free_express"], [5, 5, 1]
        )[0]
        # Churn probability increases with the user's exposure to lost demand.
        return_offsets = (
            []
            if sample_bernoulli(draw, 25 * (exposure - 0.125))
            else draw.sample(range(28, 60), 4)
        )
        for day_offset in [
            0,
            *draw.choices(range(28), k=400 if user_id == 1 else draw.randint(1, 5)),
            *return_offsets,
        ]:
            rows.append(
                {
                    "user_id": user_id,
                    "visit_date": first_visit_date + timedelta(days=day_offset),
                    "visit_hour": draw.choice([9, 18]),
                    "retailer_id": draw.randint(1, 4),
                    "user_type": draw.choices(
                        [primary_type, "new", "discount_express", "staff"],
                        [94, 2, 2, 2],
                    )[0],
                    "stage": draw.choices(["checkout", "precheckout"], [9, 1])[0],
                    "lost_estimate": round(exposure * draw.uniform(0.8, 1.2), 3),
                    "converted": draw.random() < 0.2,
                }
            )
    rows = inject_duplicates(
        draw, inject_missing_values(draw, rows, keep=("stage", "visit_date"))
    )
    return [row | {"zone_id": index % 4 or None} for index, row in enumerate(rows)]


def pickup_sessions(draw):
    rows = []
    for session_index in range(1800):
        at_kiosk = session_index % 3 == 0
        wait = draw.choice([30.0, 120.0, 200.0, 600.0])
        start = datetime(2020, 2, draw.randint(21, 24), 6) + timedelta(
            minutes=10 * draw.randint(0, 90)
        )
        end = start + timedelta(minutes=draw.choice([-40, -10, 0, 1, 10, 20, 50, 1500]))
        offers = [
            {"wait_minutes": wait + 60 * slot, "offered": draw.randint(0, 1)}
            for slot in range(5)
        ]
        reached_checkout = sample_bernoulli(draw, 1.5 if wait <= 120 else -1)
        rows.append(
            {
                "visit_token": f"token-{session_index}",
                "session_date": start.date(),
                "zone_id": 1 if at_kiosk else draw.choice([1, 2, 3, 99]),
                "site_no": 1 if at_kiosk else draw.randint(1, 2),
                "user_id": 1 if at_kiosk else draw.randint(1170, 1199),
                "start_time": f"{start.isoformat()}.000-05:00",
                "end_time": draw.choices(
                    [end.isoformat(), "n/a", "2020-02-30T10:00:00", str(end)],
                    [94, 2, 2, 2],
                )[0],
                "event_count": draw.randint(0, 25),
                "cart_items": draw.randint(0, 25),
                "express_ind": draw.choice([-1, 0, 1]),
                "wait_minutes": wait,
                "offers": offers,
                "reached_checkout": 2 if session_index == 5 else int(reached_checkout),
                "placed_order": int(
                    reached_checkout
                    and sample_bernoulli(
                        draw, 1.2 * sum(offer["offered"] for offer in offers) - 3
                    )
                ),
            }
        )
    return inject_duplicates(
        draw, inject_missing_values(draw, rows, keep=("visit_token", "session_date"))
    )


def shoppers(draw):
    rows = []
    for shopper_id in range(700):
        signup_date = date(2019, 8, 15) - timedelta(days=int(draw.expovariate(1 / 300)))
        channel_index = draw.randrange(4)
        days_to_check = draw.choice([None, -1, 2, 9, 40])
        days_to_vehicle = draw.choice([None, 3, 12, 25])
        converted = sample_bernoulli(
            draw, -3 if days_to_vehicle is None else 4 - days_to_vehicle / 5
        )
        work_days = [
            {
                "work_date": date(2019, 8, 20) - timedelta(days=draw.randint(0, 35)),
                "batches": draw.randint(0, 12),
                "zone_batches": draw.choice([0, 40, 200]),
                "running_batches": draw.randint(0, 3000),
            }
            for _ in range(draw.randint(0, 12))
        ]
        rows.append(
            {
                "shopper_id": shopper_id,
                "city": draw.choice(["Dorvex", "all"]),
                "signup_os": draw.choice(["ios 1.2", "android`web"]),
                "channel": ("organic", "paid", "referral", "Flyer")[channel_index],
                "signup_date": signup_date,
                "check_date": days_to_check
                and signup_date + timedelta(days=days_to_check),
                "vehicle_date": days_to_vehicle
                and signup_date + timedelta(days=days_to_vehicle),
                "vehicle_year": draw.choice([0, 2010, 2017]),
                "first_trip_date": (
                    signup_date + timedelta(days=draw.randint(-1, 20))
                    if converted
                    else None
                ),
                "minutes_per_item": draw.choice([0.0, 1.2, 1.5, 2.0, 3.1]),
                "late_share": draw.random(),
                "incidents": (
                    0 if channel_index == 2 else draw.randint(-1, 3 + 3 * channel_index)
                ),
                "work_days": [*work_days, None],
            }
        )
    return inject_missing_values(
        draw, rows, keep=("shopper_id", "signup_date"), rate=0.02
    )


def listing_nights(draw):
    rows = []
    for row_id in range(1500):
        market = draw.choices(["North", "South", "Nowhere"], [10, 10, 1])[0]
        occupancy = draw.random()
        requested = market != "Nowhere" and sample_bernoulli(
            draw, 6 * (occupancy - 0.5)
        )
        rows.append(
            {
                "row_id": row_id,
                "listing_id": f"listing-{row_id % 90}",
                "night": date(2019, 1, 1) + timedelta(days=draw.randint(0, 364)),
                "market": market,
                "room_type": draw.choice(
                    ["entire home", "private room", "Shared Room"]
                ),
                "requested": requested,
                "instant_book": draw.random() < 0.3,
                "price": draw.choice([-5.0, 0.0, 40.0, 90.0, 2500.0]),
                "cleaning_fee": draw.choice([0.0, 2.0, 60.0]),
                "guests": draw.randint(0, 4),
                "minimum_nights": 2,
                "reviews": draw.randint(0, 30),
                "page_views": 0.1,
                "image_score": round(draw.random(), 2),
                "occupancy": occupancy,
                "click_score": round(occupancy + draw.uniform(-0.2, 0.2), 1),
                "nearby_price": draw.choice([None, 70.0, 80.0]),
            }
        )
    return inject_missing_values(
        draw, rows, keep=("row_id", "listing_id", "night"), rate=0.02
    )


def stores(draw):
    rows = []
    for store_id in range(1, 121):
        trading_days = []
        for day in (
            days(date(2017, 1, 1), date(2018, 8, 11))
            if store_id in (1, 2, 4, 6)
            else ()
        ):
            labor = float(draw.randint(0, 60))
            hours = draw.choices(
                ["9a - 6p", "x 07a - 12p", "7a - 12a", "CLOSED", "9a-9p", "108a - 9p"],
                [95] + [1] * 5,
            )
            sales = round(
                1000 * store_id * day_factor(day) * draw.gauss(1, 0.03)
                + (store_id - 3) * labor,
                2,
            )
            trading_days.append(
                {
                    "trade_date": day,
                    "hours_text": hours[0],
                    "net_sales": sales,
                    "labor_hours": labor,
                }
            )
        scores = [
            {"effective": day}
            | {
                m: round(2 + (store_id % 3 - 1) * n / 2 + draw.gauss(0, 0.2), 1)
                for m in MEASURES
            }
            for n, day in [*enumerate(SNAPSHOT_DATES), (3, SNAPSHOT_DATES[-1])]
        ]
        headcount = draw.choices([None, 0, 20, 30], k=draw.choice([10, 12, 14]))
        rows.append(
            {
                "store_id": store_id,
                "postal_code": draw.choice(["0", "2134", "12345-6789", " 77"]),
                "scores": scores,
                "headcount": headcount,
                "voluntary_headcount": headcount[: draw.choice([11, 12, 13])],
                "leavers": draw.choices([2, 3, None], k=53),
                "voluntary_leavers": draw.choices(
                    [0, 2, 3, None], [30, 30, 1, 3], k=draw.choice([40, 55])
                ),
                "trading_days": trading_days
                + [{**entry, "net_sales": 0.0} for entry in trading_days[::90]],
            }
        )
    return inject_missing_values(
        draw, rows, keep=("store_id", "trading_days"), rate=0.004
    )


def store_traffic(draw):
    """Generate hourly traffic. Store 1 has two counters, store 3 no opening hours, and store 4 insufficient history."""
    rows = []
    start_dates = [
        (1, date(2017, 5, 1)),
        (1, date(2018, 8, 9)),
        (2, date(2017, 9, 1)),
        (3, date(2017, 9, 1)),
    ]
    for counter_id, (store_id, start_date) in enumerate(
        [*start_dates, (4, date(2018, 7, 1))]
    ):
        for day in days(start_date, date(2018, 8, 12)):
            text = draw.choice([day.isoformat(), f"{day.month}/{day.day}/{day.year}"])
            for hour in range(25):
                count = round(
                    (20 * store_id + hour) * day_factor(day) * draw.gauss(1, 0.1)
                )
                rows.append(
                    {
                        "store_id": store_id,
                        "counter_id": counter_id,
                        "traffic_date": draw.choices(
                            [text, "2/30/2018", f"{text}\n", f" {text}"], [997, 1, 1, 1]
                        )[0],
                        "sale_hour": hour,
                        "in_count": -1 if draw.random() < 0.002 else count,
                        "out_count": count // 2,
                        "provider_a": count * 1.1,
                        "provider_b": 30.0 if store_id == 1 else None,
                    }
                )
    return inject_duplicates(
        draw,
        inject_missing_values(draw, rows, keep=("store_id", "counter_id"), rate=0.002),
    )
