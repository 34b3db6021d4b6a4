"""Session intervals and aggregates over a user's earlier and later sessions at the same site on the same day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.dates import parse_timestamp_ntz, to_epoch_seconds
from aislewise.operators.intervals import sum_neighbor_intervals
from aislewise.session import materialize
from aislewise.sources.tables import read_table

NEIGHBOR_KEYS = ("session_date", "zone_id", "site_no", "user_id")
AMOUNT_COLUMNS = {
    "events": "event_count",
    "checkouts": "reached_checkout",
    "orders": "placed_order",
}


def build_session_intervals(sessions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return deduplicated sessions with ``AMOUNT_COLUMNS``, and ``start`` and ``end`` as local-time epoch seconds."""
    bound_cols = [
        to_epoch_seconds(parse_timestamp_ntz(f"{bound}_time")).alias(bound)
        for bound in ("start", "end")
    ]
    amount_cols = [
        F.col(source_col).alias(name) for name, source_col in AMOUNT_COLUMNS.items()
    ]
    return materialize(
        sessions.select(
            "visit_token", *NEIGHBOR_KEYS, *bound_cols, *amount_cols, *passthrough_cols
        ).distinct()
    )


def compute_day_totals(intervals: DataFrame) -> DataFrame:
    """Sum events, checkouts and orders over all earlier and all later sessions with the same ``NEIGHBOR_KEYS``."""
    return sum_neighbor_intervals(
        intervals, "visit_token", NEIGHBOR_KEYS, list(AMOUNT_COLUMNS), {"": None}
    )


def session_neighbor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the user's same-day activity at the same site before and after each session."""
    return compute_day_totals(
        build_session_intervals(read_table(spark, data_dir, "pickup_sessions"))
    )


def session_neighbor_windows(
    spark: SparkSession, data_dir: str, minutes: tuple[int, ...] = (30, 60)
) -> DataFrame:
    """Sum the user's events and checkouts before and after each session, for each window size in ``minutes``."""
    intervals = build_session_intervals(read_table(spark, data_dir, "pickup_sessions"))
    window_seconds = {
        f"_{window_minutes}": window_minutes * 60 for window_minutes in minutes
    }
    return sum_neighbor_intervals(
        intervals, "visit_token", NEIGHBOR_KEYS, ["events", "checkouts"], window_seconds
    )
