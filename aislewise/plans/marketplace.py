"""Shared transformations for zones, their daily demand and their feeds."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.dates import (
    is_valid_time_zone,
    timestamp_ntz_literal,
    utc_to_local,
)
from aislewise.functions.numeric import finite, fill_null
from aislewise.functions.text import parse_json_object
from aislewise.operators.joins import DimensionTable, lookup
from aislewise.operators.reshape import with_pushdown_barrier
from aislewise.sources.schemas import FEED_FIELDS

ZONE_DAY_KEYS = ["zone_id", "local_date"]
ZONE_HOUR_KEYS = [*ZONE_DAY_KEYS, "local_hour"]


def build_time_zone_lookup(zones: DataFrame) -> DimensionTable:
    """Build a ``zone_id`` to ``time_zone`` lookup table for the zones with a valid time zone."""
    return DimensionTable(
        zones.filter(is_valid_time_zone("time_zone")).select("zone_id", "time_zone")
    )


def with_time_zone(df: DataFrame, zones: DataFrame | DimensionTable) -> DataFrame:
    """Add ``time_zone`` from the zones or a ``build_time_zone_lookup`` result, dropping rows without a valid one."""
    return lookup(
        df,
        zones if isinstance(zones, DimensionTable) else build_time_zone_lookup(zones),
        ["zone_id"],
    )


def utc_pushdown_filter(utc_col: str, first_day: date, last_day: date) -> Column:
    """Build a UTC filter covering a local date range. Unlike a local date filter, it is pushed down to the scan."""
    return F.col(utc_col).between(
        timestamp_ntz_literal(first_day - timedelta(days=1)),
        timestamp_ntz_literal(last_day + timedelta(days=2)),
    )


def drop_withdrawn_rows(zone_days: DataFrame) -> DataFrame:
    """Filter out soft-deleted daily demand rows. Multiple rows for the same day are additive."""
    return zone_days.filter(F.col("deleted_ind") == "N")


def compute_daily_totals(zone_days: DataFrame, *columns: str) -> DataFrame:
    """Sum ``columns`` over non-deleted rows by zone and date. A total is null if all its values are null."""
    return (
        drop_withdrawn_rows(zone_days)
        .groupBy(*ZONE_DAY_KEYS)
        .agg(*[F.sum(name).alias(name) for name in columns])
    )


def lost_ratio(lost_demand: Column, demand: Column) -> Column:
    """Return the fraction of demand that was lost, or 1.0 if demand is null or not positive."""
    return F.when(demand > 0, F.try_divide(fill_null(lost_demand), demand)).otherwise(
        1.0
    )


def parse_feed_records(feeds: DataFrame, zones: DataFrame, feed_name: str) -> DataFrame:
    """Return one feed's deduplicated records, with ``local_date`` and the JSON payload fields as columns."""
    records = with_time_zone(
        feeds.filter((F.col("feed") == feed_name) & F.col("observed_at").isNotNull()),
        zones,
    )
    parsed_df = with_pushdown_barrier(
        records, "fields", parse_json_object("payload", FEED_FIELDS[feed_name])
    ).select(
        "record_id",
        "zone_id",
        "observed_at",
        "logged_at",
        utc_to_local("observed_at").cast("date").alias("local_date"),
        "fields.*",
    )
    return parsed_df.withColumns(
        {name: finite(name) for name, dtype in parsed_df.dtypes if dtype == "double"}
    ).distinct()
