"""Pre-experiment zone baselines and covariate balance checks between arms."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import fill_null
from aislewise.functions.tiers import map_values
from aislewise.plans.marketplace import (
    compute_daily_totals,
    drop_withdrawn_rows,
    lost_ratio,
)

AS_OF = date(2022, 1, 27)
# Any other supply state scores -1.
SUPPLY_SCORES = {"oversupplied": 1, "balanced": 0}

_DEMAND_LAG_DAYS = 2


def in_recent_weeks(as_of: date, weeks: int) -> Column:
    """Return a predicate for the most recent ``weeks`` whose demand estimates were final by ``as_of``."""
    last_day = as_of - timedelta(days=_DEMAND_LAG_DAYS)
    return F.col("local_date").between(
        last_day - timedelta(weeks=weeks, days=-1), last_day
    )


def zone_baselines(zone_days: DataFrame, as_of: date) -> DataFrame:
    """Compute each zone's one-week ``size``, two-week demand, and mean ``supply_score`` since the third most recent Monday."""
    in_score_period = F.col("local_date").between(
        as_of - timedelta(weeks=2, days=as_of.weekday()), as_of
    )
    is_scored = in_score_period & F.col("supply_state").isNotNull()
    score = F.when(is_scored, fill_null(map_values("supply_state", SUPPLY_SCORES), -1))

    def sum_recent_weeks(column: str, weeks: int) -> Column:
        return fill_null(F.sum(F.when(in_recent_weeks(as_of, weeks), F.col(column))))

    return (
        drop_withdrawn_rows(zone_days)
        .filter(in_score_period | in_recent_weeks(as_of, 2))
        .groupBy("zone_id")
        .agg(
            sum_recent_weeks("fulfilled", 1).alias("size"),
            F.avg(score).alias("supply_score"),
            sum_recent_weeks("demand", 2).alias("demand"),
            sum_recent_weeks("lost_demand", 2).alias("lost_demand"),
            F.bool_or(in_recent_weeks(as_of, 2)).alias("has_demand_rows"),
        )
    )


def arm_label() -> Column:
    """Map the boolean ``treated`` column to an ``arm`` label."""
    return F.when(F.col("treated"), "treatment").otherwise("control").alias("arm")


def compute_arm_balance(
    units: DataFrame,
    covariates: Sequence[str],
    zones: DataFrame,
    zone_days: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute each arm's unit count, covariate means, and daily lost-demand ratio statistics over eight weeks.

    ``zones`` lists the zones that belong to ``units``. Both must have a ``treated`` column.
    """
    ratio_stats = (
        compute_daily_totals(
            zone_days.filter(in_recent_weeks(as_of, 8)), "lost_demand", "demand"
        )
        .join(zones.select("zone_id", "treated"), "zone_id")
        .groupBy("treated", "local_date")
        .agg(lost_ratio(F.sum("lost_demand"), F.sum("demand")).alias("ratio"))
        .groupBy("treated")
        .agg(
            F.count("*").alias("days"),
            F.avg("ratio").alias("mean_ratio"),
            F.stddev_samp("ratio").alias("sd_ratio"),
        )
    )
    means = [
        F.avg(name).alias(name if name.startswith("mean_") else f"mean_{name}")
        for name in covariates
    ]
    arm_stats = (
        units.groupBy("treated")
        .agg(F.count("*").alias("units"), *means)
        .join(ratio_stats, "treated", "left")
    )
    return arm_stats.fillna(0, ["days"]).select(arm_label(), *arm_stats.columns[1:])
