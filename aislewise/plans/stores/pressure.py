"""Wage pressure metrics that combine the trend and current level of each store's staffing scores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.numeric import all_of, finite, round_for_comparison, total
from aislewise.operators.reshape import stack_columns, with_pushdown_barrier
from aislewise.sources.tables import read_table

MEASURES = (
    "staffing",
    "turnover",
    "recruiting",
    "unemployment",
    "pay_gap",
    "county",
    "acceptance",
    "applicants",
)
SNAPSHOT_DATES = (
    date(2017, 4, 1),
    date(2017, 7, 29),
    date(2017, 10, 28),
    date(2018, 1, 27),
)


def pivot_snapshot_scores(stores: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Pivot to one row per store and ``measure`` with ``score_1``, ``score_2``, ... Drop stores missing a snapshot."""

    def is_complete(entry: Column) -> Column:
        return all_of(finite(entry[name]).isNotNull() for name in MEASURES)

    def get_last_complete_entry(snapshot_date: Column) -> Column:
        complete_entries = F.filter(
            "scores",
            lambda entry: (entry.effective == snapshot_date) & is_complete(entry),
        )
        return F.try_element_at(complete_entries, F.lit(-1))

    return (
        with_pushdown_barrier(
            stores,
            "entries",
            F.array_compact(
                F.transform(F.lit(list(snapshots)), get_last_complete_entry)
            ),
        )
        .filter(F.size("entries") == len(snapshots))
        .select(
            "store_id",
            stack_columns(
                {name: f"entries.{name}" for name in MEASURES}, "measure", "values"
            ),
        )
        .select(
            "store_id",
            "measure",
            *[
                F.col("values")[i].alias(f"score_{i + 1}")
                for i in range(len(snapshots))
            ],
        )
    )


def compute_wage_pressure(
    stores: DataFrame, snapshots: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Add ``trend``, the chain-wide ``baseline`` and ``pressure`` to the snapshot scores.

    The trend is the sum of the signs of consecutive score changes, weighted 1, 3, 5, ... from oldest to newest.
    Pressure is the trend times the absolute deviation from the baseline, increased by one when their signs match.
    """
    scores_df = pivot_snapshot_scores(stores, snapshots)
    latest_score = F.col(f"score_{len(snapshots)}")
    weighted_signs = [
        F.signum(F.col(f"score_{n + 1}") - F.col(f"score_{n}")) * (2 * n - 1)
        for n in range(1, len(snapshots))
    ]
    baselines_df = scores_df.groupBy("measure").agg(
        (round_for_comparison(F.avg(latest_score) * 10).cast("bigint") / 10).alias(
            "baseline"
        )
    )
    trend = F.col("trend")
    deviation = latest_score - F.col("baseline")
    # The baselines have only one row per measure, so they are safe to broadcast.
    return (
        scores_df.join(F.broadcast(baselines_df), "measure")
        .select(
            *scores_df.columns,
            total(weighted_signs).cast("int").alias("trend"),
            "baseline",
        )
        .withColumn(
            "pressure",
            trend * (F.abs(deviation) + ((trend < 0) == (deviation < 0)).cast("int")),
        )
    )


def store_wage_pressure(
    spark: SparkSession, data_dir: str, snapshots: tuple[date, ...] = SNAPSHOT_DATES
) -> DataFrame:
    """Score each store's staffing measures by their trend and their deviation from the chain-wide baseline."""
    return compute_wage_pressure(read_table(spark, data_dir, "stores"), snapshots)
