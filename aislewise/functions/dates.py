"""Date and time expressions. All timestamps are TIMESTAMP_NTZ, so the session time zone has no effect."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName, to_column
from aislewise.functions.numeric import to_indicator

_US_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/((?!0000)\d{4})\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``2/5/2017`` (month first) or ``2017-02-05``; null for other formats and invalid dates."""
    text = to_column(text)
    month = F.substring_index(text, "/", 1)
    year = F.substring_index(text, "/", -1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    iso = F.when(text.rlike(_US_DATE_PATTERN), F.concat_ws("-", year, month, day)).when(
        text.rlike(_ISO_DATE_PATTERN), text
    )
    return iso.try_cast("date")


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, ignoring fractional seconds and the UTC offset; null if malformed."""
    text = to_column(text)
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), F.substring(text, 1, 19)
    ).try_cast("timestamp_ntz")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a TIMESTAMP_NTZ in UTC; null outside the years 1 to 9999."""
    seconds = to_column(seconds)
    valid_seconds = F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)
    return timestamp_ntz_literal(date(1970, 1, 1)) + valid_seconds.cast(
        "interval second"
    )


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return elapsed_seconds(timestamp_ntz_literal(date(1970, 1, 1)), timestamp)


def is_valid_time_zone(name: ColumnOrName) -> Column:
    """Return whether the string is an IANA time zone name that Spark supports."""
    name = to_column(name)
    is_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), name
    ).isNotNull()
    return F.when(
        F.array_contains(F.split(F.lit(_time_zone_names()), " "), name), is_supported
    ).otherwise(False)


def utc_to_local(
    utc_timestamp: ColumnOrName, time_zone: ColumnOrName = "time_zone"
) -> Column:
    """Convert a UTC timestamp to local time in the given time zone."""
    return F.convert_timezone(F.lit("UTC"), to_column(time_zone), utc_timestamp)


def to_hour_index(timestamp: ColumnOrName, right_closed: bool = False) -> Column:
    """Convert a timestamp to an hour index (hours since 1970-01-01), which is continuous across midnight.

    With ``right_closed``, a timestamp exactly on the hour belongs to the preceding hour.
    """
    timestamp = to_column(timestamp)
    if right_closed:
        timestamp = timestamp - F.expr("interval 1 microsecond")
    return make_hour_index(timestamp.cast("date"), F.hour(timestamp))


def make_hour_index(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Build an hour index (see ``to_hour_index``) from a date and an hour of the day."""
    return F.unix_date(day).cast("bigint") * 24 + to_column(hour)


def split_hour_index(hour_index: ColumnOrName) -> list[Column]:
    """Split an hour index (see ``to_hour_index``) into ``local_date`` and ``local_hour``."""
    hour_index = to_column(hour_index)
    return [
        F.date_from_unix_date(F.floor(hour_index / 24).cast("int")).alias("local_date"),
        F.pmod(hour_index, F.lit(24)).cast("int").alias("local_hour"),
    ]


def elapsed_seconds(
    start: ColumnOrName, end: ColumnOrName, fractions: bool = False
) -> Column:
    """Return the total seconds from ``start`` to ``end``, truncated to whole seconds unless ``fractions`` is set."""
    interval = to_column(end) - to_column(start)
    return (
        interval.cast("decimal(18, 6)").cast("double")
        if fractions
        else interval.cast("bigint")
    )


def month_id(day: ColumnOrName, month_offset: int = 0) -> Column:
    """Return the month of a date as ``yyyymm``, shifted by ``month_offset`` months."""
    day = F.add_months(day, month_offset) if month_offset else day
    return F.year(day) * 100 + F.month(day)


def month_start(month: int, month_offset: int = 0) -> date:
    """Return the first day of a ``yyyymm`` month, shifted by ``month_offset`` months."""
    year, month_index = divmod(month // 100 * 12 + month % 100 - 1 + month_offset, 12)
    return date(year, month_index + 1, 1)


def is_weekend(day: ColumnOrName, weekend_days: Sequence[int] = (5, 6)) -> Column:
    """Return 1 if the date falls on one of ``weekend_days`` (Monday = 0), else 0."""
    return to_indicator(F.weekday(day).isin(*weekend_days))


def hour_range_flag(timestamp: ColumnOrName, *ranges: tuple[int, int]) -> Column:
    """Return 1 if the hour of the day is in any of the inclusive ranges, else 0."""
    return to_indicator(
        F.hour(timestamp).isin(
            *[hour for low, high in ranges for hour in range(low, high + 1)]
        )
    )


def weekday_on_or_after(year: Column, month: int, day: int, weekday: str) -> Column:
    """Return the first date on or after the given date that falls on ``weekday``."""
    return F.next_day(
        F.date_sub(F.make_date(year, F.lit(month), F.lit(day)), 1), weekday
    )


@cache
def _time_zone_names() -> str:
    return " ".join(sorted(available_timezones()))
