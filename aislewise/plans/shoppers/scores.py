"""Segments and scores for active shoppers. Work days are nested in each shopper's row, so no shuffle is needed."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.aggregates import share
from aislewise.functions.numeric import array_sum, safe_divide, round_for_comparison
from aislewise.functions.tiers import tier
from aislewise.operators.reshape import complete_grid, with_pushdown_barrier
from aislewise.operators.series import sum_over_group
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import fingerprint_inputs, read_table

AS_OF = date(2019, 8, 18)
RECENT_DAYS = 28
TRIAL_DAYS = 7
CHANNELS = ("organic", "paid", "referral")

# Upper bound of each tier. The last tier is unbounded.
DAY_EDGES = (7, 35, 63, 180, 365, 730, 1095, 1460)
TOTAL_EDGES = (50, 100, 200, 500, 1000, 2000, 5000, 10000, 20000)
RECENT_EDGES = (1, 2, 5, 10, 20, 50, 100, 200, 500)
PER_DAY_EDGES = (0.2, 2, 5)
CONTRIBUTION_EDGES = (0.02, 0.05, 0.1, 0.2, 0.5, 1, 2, 5, 10)
SPEED_EDGES = (1.2, 1.4, 1.6, 1.8, 2, 2.4, 2.8)
BATCH_EDGES = (2, 5, 10, 20, 50, 100)
SCORE_EDGES = (40, 100, 192, 336, 540, 810, 1200, 1680, 2520)

# Defaults imputed when a shopper's measurement is missing or invalid.
TYPICAL_MINUTES_PER_ITEM = 1.75
TYPICAL_INCIDENTS = 1


def build_shopper_segments(
    shoppers: DataFrame, as_of: date, *passthrough_cols: str
) -> DataFrame:
    """Compute tenure, volume, time to activation and their tiers for recently active shoppers."""
    window_start = as_of - timedelta(days=RECENT_DAYS - 1)
    recent_days = F.filter(
        "work_days",
        lambda day: day.work_date.between(window_start, as_of)
        & day.batches.isNotNull(),
    )
    indexed_days = F.transform(
        "recent",
        lambda day, i: F.struct(day.work_date, i, day.running_batches.alias("total")),
    )
    metrics_df = (
        with_pushdown_barrier(
            shoppers.filter(F.col("first_trip_date") <= as_of), "recent", recent_days
        )
        .filter(F.size("recent") > 0)
        .withColumns(
            {
                "total_batches": F.array_max(indexed_days).total.cast("bigint"),
                "tenure": _tenure_days(as_of),
            }
        )
        .select(
            "shopper_id",
            *passthrough_cols,
            array_sum("recent.batches", "bigint").alias("recent_batches"),
            "total_batches",
            "tenure",
            F.try_divide("total_batches", "tenure").alias("batches_per_day"),
            F.greatest(F.datediff("first_trip_date", "signup_date"), F.lit(0)).alias(
                "activation_days"
            ),
        )
    )
    return metrics_df.withColumns(
        {
            "tenure_tier": tier("tenure", DAY_EDGES, first=1),
            "activation_tier": tier("activation_days", DAY_EDGES, first=1),
            "total_tier": tier("total_batches", TOTAL_EDGES, first=1),
            "recent_tier": tier("recent_batches", RECENT_EDGES, first=1),
            "per_day_tier": tier("batches_per_day", PER_DAY_EDGES, first=1),
        }
    )


def compute_contributions(shoppers: DataFrame, as_of: date) -> DataFrame:
    """Compute each shopper's percentage of their zone's daily batches, averaged over their days of tenure."""
    daily_shares = F.transform(
        "work_days",
        lambda day: F.when(
            (day.work_date <= as_of) & (day.zone_batches > 0),
            day.batches / day.zone_batches,
        ),
    )
    contribution = F.when(
        F.size(F.array_compact(daily_shares)) > 0,
        F.try_divide(100 * array_sum(daily_shares), "tenure"),
    )
    post_trial_df = shoppers.withColumn("tenure", _tenure_days(as_of)).filter(
        F.col("tenure") > TRIAL_DAYS
    )
    return (
        with_pushdown_barrier(post_trial_df, "contribution", contribution)
        .filter(F.col("contribution").isNotNull())
        .select("shopper_id", "tenure", "contribution")
        .withColumn(
            "contribution_tier",
            tier(round_for_comparison("contribution"), CONTRIBUTION_EDGES, first=1),
        )
    )


def with_composite_scores(shoppers: DataFrame) -> DataFrame:
    """Add scores that combine contribution, speed, recent volume and reliability."""
    minutes_per_item = F.when(
        F.col("minutes_per_item") > 0, F.col("minutes_per_item")
    ).otherwise(TYPICAL_MINUTES_PER_ITEM)
    incident_penalty = (
        F.when(F.col("incidents") >= 0, F.col("incidents").cast("bigint")).otherwise(
            TYPICAL_INCIDENTS
        )
        + 1
    )
    tier_cols = {
        "speed_tier": tier(minutes_per_item, SPEED_EDGES, first=1),
        "batch_tier": tier("recent_batches", BATCH_EDGES, first=1),
        "incident_tier": F.least(incident_penalty, F.lit(10)).cast("int"),
    }
    contribution_score = F.col("contribution_tier")
    volume_score = F.col("batch_tier")
    speed_score = 9 - F.col("speed_tier")
    reliability_score = 11 - F.col("incident_tier")
    weighted_volume = F.col("contribution") * F.col("recent_batches")
    return shoppers.withColumns(tier_cols).select(
        "shopper_id",
        "tenure_tier",
        *tier_cols,
        (contribution_score * speed_score * volume_score * reliability_score).alias(
            "product_score"
        ),
        (contribution_score + speed_score + volume_score + reliability_score).alias(
            "sum_score"
        ),
        tier(
            contribution_score * speed_score * volume_score * reliability_score,
            SCORE_EDGES,
            first=1,
        ).alias("score_tier"),
        (weighted_volume / minutes_per_item / incident_penalty).alias("ratio_score"),
        (weighted_volume / (minutes_per_item + 1) / incident_penalty).alias(
            "damped_score"
        ),
    )


def shopper_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Segment active shoppers by tenure, volume and time to activation. Writes ``shopper_segments``."""
    outputs = Outputs(spark, out_dir)
    segments_df = build_shopper_segments(read_table(spark, data_dir, "shoppers"), as_of)
    outputs.write_csv(
        f"shopper_segments/{as_of}",
        segments_df,
        inputs=fingerprint_inputs(spark, data_dir, "shoppers"),
    )
    return outputs.read_table(f"shopper_segments/{as_of}")


def shopper_contribution_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Score shoppers by their share of their zone's batches. Writes ``shopper_contributions``."""
    outputs = Outputs(spark, out_dir)
    contributions_df = compute_contributions(
        read_table(spark, data_dir, "shoppers"), as_of
    )
    outputs.write_csv(
        f"shopper_contributions/{as_of}",
        contributions_df,
        inputs=fingerprint_inputs(spark, data_dir, "shoppers"),
    )
    return outputs.read_table(f"shopper_contributions/{as_of}")


def shopper_composite_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    resume: bool = True,
) -> DataFrame:
    """Compute composite shopper value scores from the stored contributions and segments for ``as_of``.

    Either stage is rebuilt if it is missing or its input has changed. Writes ``shoppers_by_tenure_and_score``.
    """
    outputs = Outputs(spark, out_dir)
    shoppers = read_table(spark, data_dir, "shoppers")
    fingerprint = fingerprint_inputs(spark, data_dir, "shoppers")
    contributions_df = outputs.stage(
        f"shopper_contributions/{as_of}",
        lambda: compute_contributions(shoppers, as_of),
        fingerprint,
        resume,
    )
    segments_df = outputs.stage(
        f"shopper_segments/{as_of}",
        lambda: build_shopper_segments(shoppers, as_of),
        fingerprint,
        resume,
    )
    scores_df = with_composite_scores(
        contributions_df.join(segments_df, "shopper_id").join(shoppers, "shopper_id")
    )
    counts_df = scores_df.groupBy("tenure_tier", "score_tier").agg(
        F.count("*").alias("shoppers")
    )
    outputs.write_csv("shoppers_by_tenure_and_score", counts_df)
    return scores_df.drop("tenure_tier")


def shopper_tenure_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize volume, recruiting channel and service quality by tenure tier, including empty tiers."""
    mean_cols = {
        "mean_speed": "minutes_per_item",
        "mean_late_share": "late_share",
        "mean_hours": "recent_hours",
        "mean_incidents": "incidents",
        "mean_top_rated": "top_rated_share",
    }
    zero_filled_aggs = {
        "shoppers": F.count("*"),
        "recent_batches": F.sum("recent_batches"),
        **{
            f"{channel}_share": share(F.col("channel") == channel)
            for channel in CHANNELS
        },
    }
    agg_exprs = zero_filled_aggs | {
        name: F.avg(column) for name, column in mean_cols.items()
    }
    summary_df = (
        build_shopper_segments(
            read_table(spark, data_dir, "shoppers"),
            as_of,
            "channel",
            *mean_cols.values(),
        )
        .groupBy("tenure_tier")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return complete_grid(summary_df, {"tenure_tier": _tier_range(DAY_EDGES)}).fillna(
        0, list(zero_filled_aggs)
    )


def shopper_volume_by_tenure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the distribution of recent volume tiers within each tenure tier, including empty combinations."""
    counts_df = (
        build_shopper_segments(read_table(spark, data_dir, "shoppers"), as_of)
        .groupBy("tenure_tier", "recent_tier")
        .agg(F.count("*").alias("shoppers"))
    )
    grid_df = complete_grid(
        counts_df,
        {
            "tenure_tier": _tier_range(DAY_EDGES),
            "recent_tier": _tier_range(RECENT_EDGES),
        },
    )
    share_within_tenure = safe_divide(
        "shoppers", sum_over_group("shoppers", "tenure_tier"), on_zero=0.0
    )
    return grid_df.fillna(0, ["shoppers"]).withColumn("share", share_within_tenure)


def _tier_range(edges: tuple[float, ...]) -> range:
    return range(1, len(edges) + 2)


def _tenure_days(as_of: date) -> Column:
    return F.datediff(F.lit(as_of), "first_trip_date") + 1
