"""Retention study cohort. Each user's first visit starts their feature window, followed by their label window."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.numeric import fill_null
from aislewise.operators.joins import lookup
from aislewise.session import materialize
from aislewise.sources.tables import read_extracts, read_table, read_tables

COHORT_START = date(2018, 9, 3)
WINDOW_DAYS = 28


@dataclass(frozen=True)
class RetentionStudy:
    """Study inputs: the labeled ``cohort``, its feature-window visits (``feature_rows``) and the ``accounts``."""

    cohort: DataFrame
    feature_rows: DataFrame
    accounts: DataFrame


def build_cohort_labels(
    visits: DataFrame, accounts: DataFrame, start: date
) -> DataFrame:
    """Return label-window outcomes, one row per user who visited within ``WINDOW_DAYS`` of ``start``.

    Visits are pre-aggregated by day so that high-volume bots do not skew the per-user window partitions.
    """
    day_offset = F.datediff("visit_date", "first_date")
    in_label_window = day_offset.between(WINDOW_DAYS, 2 * WINDOW_DAYS - 1)
    users = (
        _filter_visits_in_windows(visits, start, windows=3)
        .groupBy("user_id", "visit_date")
        .agg(F.bool_or("converted").alias("ordered"))
        .withColumn(
            "first_date", F.min("visit_date").over(Window.partitionBy("user_id"))
        )
        .filter(F.col("first_date") < start + timedelta(days=WINDOW_DAYS))
        .groupBy("user_id", "first_date")
        .agg(
            F.count_if(in_label_window).alias("label_visits"),
            F.count_if(in_label_window & F.col("ordered")).alias("label_orders"),
            (F.count_if(day_offset.between(WINDOW_DAYS, WINDOW_DAYS + 6)) == 0).alias(
                "churn_7"
            ),
        )
    )
    cancellation_offsets = F.transform(
        "cancellations", lambda ts: F.datediff(ts.cast("date"), "first_date")
    )
    canceled = F.exists(
        cancellation_offsets, lambda offset: offset.between(0, 2 * WINDOW_DAYS)
    )
    return users.join(
        accounts.filter(F.size("cancellations") > 0), "user_id", "left"
    ).select(
        "user_id",
        "first_date",
        fill_null(canceled, False).alias("canceled"),
        "label_visits",
        "label_orders",
        (F.col("label_visits") == 0).alias("churn_28"),
        "churn_7",
    )


def build_study(visits: DataFrame, accounts: DataFrame, start: date) -> RetentionStudy:
    """Build the labeled cohort and its feature rows.

    Feature rows are the checkout visits of returning, non-canceled users, with a zero-based ``day`` offset.
    """
    cohort = materialize(build_cohort_labels(visits, accounts, start))
    checkouts = _filter_visits_in_windows(visits, start, windows=2).filter(
        "stage = 'checkout' and user_type is distinct from 'new'"
    )
    eligible_users = cohort.filter(~F.col("canceled")).select("user_id", "first_date")
    feature_rows = (
        lookup(checkouts.drop("stage"), eligible_users, ["user_id"])
        .withColumn("day", F.datediff("visit_date", "first_date"))
        .filter(F.col("day") < WINDOW_DAYS)
        .drop("visit_date", "first_date")
    )
    return RetentionStudy(cohort, materialize(feature_rows), accounts)


def read_study(
    spark: SparkSession, data_dir: str, start: date, extracts: tuple[str, ...] = ()
) -> RetentionStudy:
    """Build the study from the input tables, or from visit ``extracts`` unioned by column name."""
    visits = (
        read_extracts(spark, extracts, "visits")
        if extracts
        else read_table(spark, data_dir, "visits")
    )
    return build_study(visits, read_table(spark, data_dir, "accounts"), start)


def retention_cohort_labels(
    spark: SparkSession, data_dir: str, start: date = COHORT_START
) -> DataFrame:
    """Return each cohort user's first visit date, cancellation flag, and visit, order and churn labels."""
    return build_cohort_labels(
        *read_tables(spark, data_dir, "visits", "accounts"), start
    )


def _filter_visits_in_windows(
    visits: DataFrame, start: date, windows: int
) -> DataFrame:
    in_date_range = F.col("visit_date").between(
        start, start + timedelta(days=windows * WINDOW_DAYS)
    )
    return visits.filter(in_date_range & F.col("user_id").isNotNull())
