"""Demand test data for one zone on two Mondays. The second has an incremental row and a soft-deleted row."""

from datetime import date

from tests.worked import table

FIRST = date(2021, 6, 7)
SECOND = date(2021, 6, 14)


def make_hourly_rows(morning_fulfilled: int, noon_fulfilled: int) -> list[dict]:
    return table(
        "local_hour fulfilled", (9, morning_fulfilled), (12, noon_fulfilled), lost=0.0
    )


TABLES = {
    "zone_days": table(
        "local_date demand forecast deleted_ind hourly",
        (FIRST, 100.0, 110.0, "N", make_hourly_rows(20, 80)),
        (SECOND, 150.0, 140.0, "N", make_hourly_rows(80, 70)),
        (SECOND, 50.0, None, "N", make_hourly_rows(0, 50)),
        (SECOND, 999.0, 999.0, "Y", make_hourly_rows(999, 0)),
        zone_id=1,
    ),
    "calendar_days": table("cal_date holiday", (SECOND, "Flag Day")),
}
