"""Maintain the latest record for each feed, zone and UTC hour."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.dates import timestamp_ntz_literal
from aislewise.sources.keyed_table import KeyedTable
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table

_SCHEMA = """
    zone_id bigint, utc_date date, utc_hour int, feed string, record_id bigint, logged_at timestamp_ntz,
    payload string
"""


def get_record_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the hourly record table, keyed by zone, UTC date and hour, and feed."""
    return KeyedTable(
        spark,
        path,
        _SCHEMA,
        ["zone_id", "utc_date", "utc_hour", "feed"],
        "utc_date",
        "zone_id",
    )


def upsert_records(table: KeyedTable, feeds: DataFrame) -> None:
    """Upsert a batch of feed records. An older record never replaces a newer one."""
    utc_hour_cols = {
        "utc_date": F.col("observed_at").cast("date"),
        "utc_hour": F.hour("observed_at"),
    }
    table.upsert(
        feeds.dropna(subset=["zone_id", "observed_at"]).withColumns(utc_hour_cols),
        ["logged_at", "record_id"],
    )


def hourly_record_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Upsert the full feed history into ``hourly_records``, batched into equal ``logged_at`` intervals."""
    table = get_record_table(spark, Outputs(spark, out_dir).path("hourly_records"))
    feeds = read_table(spark, data_dir, "zone_feeds")
    logged_at = F.col("logged_at")
    min_ts, max_ts = feeds.agg(F.min(logged_at), F.max(logged_at)).first()
    if min_ts is not None:
        start_filters = [
            logged_at
            >= timestamp_ntz_literal(min_ts + (max_ts - min_ts) * i / num_batches)
            for i in range(num_batches)
        ]
        for start_filter, next_start_filter in pairwise([*start_filters, F.lit(False)]):
            upsert_records(table, feeds.filter(start_filter & ~next_start_filter))
    return table.read()
