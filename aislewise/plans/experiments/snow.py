"""Zone-level snow experiment with 2:1 randomization in matched triples."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.draws import DEFAULT_SEED
from aislewise.functions.numeric import clip, to_indicator, round_for_comparison
from aislewise.operators.sampling import block_randomize, with_decile_tiers
from aislewise.plans.experiments.baselines import (
    AS_OF,
    compute_arm_balance,
    zone_baselines,
)
from aislewise.plans.experiments.service import compute_service_rates
from aislewise.plans.marketplace import (
    ZONE_DAY_KEYS,
    parse_feed_records,
    utc_pushdown_filter,
)
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import fingerprint_inputs, read_table

WINTER_START = date(2021, 1, 25)
WINTER_END = date(2021, 3, 21)
MIN_SNOW_RATE = 0.01
MIN_BUSY_DEMAND = 20
MAX_SNOWY_TIER = 8

# Delta column -> (source measure, lower clip bound, upper clip bound).
DELTA_SPECS = {
    "lost_delta": ("lost_ratio", -0.1, 0.3),
    "late_delta": ("late_pct", -25.0, 45.0),
}
TIER_MEASURES = {
    "size_tier": "size",
    "days_tier": "snow_days",
    "positive_tier": "positive_days",
    "snow_tier": "mean_snow",
    "loss_tier": "mean_lost_delta",
    "supply_tier": "supply_score",
}


def compute_snow_deltas(rates: DataFrame, weather: DataFrame) -> DataFrame:
    """Add snowfall to each zone-day and, on snow days, deltas from the zone's snow-free mean for that weekday."""
    daily_snow = (
        weather.filter(
            (F.col("precip_type") == "snow") & (F.col("precip_rate") >= MIN_SNOW_RATE)
        )
        .groupBy(*ZONE_DAY_KEYS)
        .agg(
            F.count("*").alias("snow_hours"), F.sum("precip_rate").alias("snow_amount")
        )
    )
    is_snow_day = F.col("snow_hours") > 0
    weekday_window = Window.partitionBy("zone_id", F.weekday("local_date"))

    def compute_delta(measure: str) -> Column:
        return F.when(
            is_snow_day,
            F.col(measure)
            - F.avg(F.when(~is_snow_day, F.col(measure))).over(weekday_window),
        )

    return (
        rates.join(daily_snow, ZONE_DAY_KEYS, "left")
        .fillna(0, ["snow_hours"])
        .withColumns(
            {
                f"unclipped_{name}": compute_delta(measure)
                for name, (measure, _, _) in DELTA_SPECS.items()
            }
        )
        .withColumns(
            {
                name: clip(f"unclipped_{name}", low, high)
                for name, (_, low, high) in DELTA_SPECS.items()
            }
        )
    )


def is_busy() -> Column:
    """Return a predicate for zone-days with enough demand for their rates to be reliable."""
    return round_for_comparison("demand") >= MIN_BUSY_DEMAND


def build_covariates(days: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each zone's snowfall and lost-demand response. Low-demand days are too noisy to use for the response."""
    is_snow_day = F.col("snow_hours") > 0
    is_busy_day = is_busy()
    is_busy_snow_day = is_snow_day & is_busy_day
    responses = days.groupBy("zone_id").agg(
        F.bool_or(is_busy_day).alias("has_busy_day"),
        F.count_if(is_snow_day).alias("snow_days"),
        F.avg(F.when(is_busy_snow_day, F.col("snow_amount"))).alias("mean_snow"),
        F.avg(F.when(is_busy_snow_day, F.col("lost_delta"))).alias("mean_lost_delta"),
        F.sum(
            F.when(
                is_busy_snow_day, to_indicator(round_for_comparison("lost_delta") > 0)
            )
        ).alias("positive_days"),
        F.sum(
            F.when(
                is_busy_snow_day, to_indicator(round_for_comparison("lost_delta") < 0)
            )
        ).alias("negative_days"),
    )
    has_increase = F.col("positive_days") > 0
    has_decrease = F.col("negative_days") > 0
    return (
        baselines.select("zone_id", "size", "supply_score")
        .dropna()
        .join(responses.filter("has_busy_day").drop("has_busy_day"), "zone_id")
        .withColumn(
            "response_class",
            F.when(has_increase & ~has_decrease, 1)
            .when(has_increase & has_decrease, 2)
            .otherwise(3),
        )
    )


def assign_triples(zones: DataFrame, seed: int) -> DataFrame:
    """Group similar snowy zones into blocks of three and randomly assign one per block to control."""
    snowy_zones = with_decile_tiers(zones, TIER_MEASURES).filter(
        F.col("snow_tier") <= MAX_SNOWY_TIER
    )
    *ascending_tiers, descending_tier = TIER_MEASURES
    triples = block_randomize(
        snowy_zones,
        ["response_class", *ascending_tiers, F.desc(descending_tier), "zone_id"],
        3,
        seed,
    )
    return triples.select(
        "zone_id",
        "response_class",
        *TIER_MEASURES,
        "place",
        "block",
        (~F.col("picked")).alias("treated"),
    )


def load_snow_deltas(
    spark: SparkSession, data_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Read the input tables for a local date range and apply ``compute_snow_deltas``."""
    in_date_range = F.col("local_date").between(first_day, last_day)
    zones = read_table(spark, data_dir, "zones")
    deliveries = read_table(spark, data_dir, "deliveries").filter(
        utc_pushdown_filter("window_ends_at", first_day, last_day)
    )
    feeds = read_table(spark, data_dir, "zone_feeds").filter(
        utc_pushdown_filter("observed_at", first_day, last_day)
    )
    rates = compute_service_rates(
        deliveries,
        read_table(spark, data_dir, "zone_days").filter(in_date_range),
        zones,
    )
    return compute_snow_deltas(rates, parse_feed_records(feeds, zones, "weather"))


def snow_day_deltas(
    spark: SparkSession,
    data_dir: str,
    first_day: date = WINTER_START,
    last_day: date = WINTER_END,
) -> DataFrame:
    """Compute snow-day changes in lost demand and lateness relative to the zone's weekday baseline."""
    days = load_snow_deltas(spark, data_dir, first_day, last_day)
    return days.select(
        *ZONE_DAY_KEYS, "demand", "snow_hours", "snow_amount", *DELTA_SPECS
    )


def zone_snow_covariates(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    first_day: date = WINTER_START,
    last_day: date = WINTER_END,
) -> DataFrame:
    """Compute the covariates used to match zones: size, supply score, snowfall and snow response."""
    days = snow_day_deltas(spark, data_dir, first_day, last_day)
    return build_covariates(
        days, zone_baselines(read_table(spark, data_dir, "zone_days"), as_of)
    )


def zone_snow_randomization(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    first_day: date = WINTER_START,
    last_day: date = WINTER_END,
    seed: int = DEFAULT_SEED,
    resume: bool = True,
) -> DataFrame:
    """Assign snowy zones to treatment and control, and write ``zone_assignment``.

    The zone-day table and baselines are checkpointed; with ``resume``, a rerun on the same input reads only the checkpoints.
    """
    outputs = Outputs(spark, out_dir)
    input_fingerprint = fingerprint_inputs(
        spark, data_dir, "zones", "zone_days", "zone_feeds", "deliveries"
    )
    run_stage = partial(outputs.stage, inputs=input_fingerprint, resume=resume)
    days = run_stage(
        f"snow_zone_days/{first_day}_{last_day}",
        lambda: load_snow_deltas(spark, data_dir, first_day, last_day),
    )
    baselines = run_stage(
        f"zone_baselines/{as_of}",
        lambda: zone_baselines(read_table(spark, data_dir, "zone_days"), as_of),
    )
    outputs.write_csv(
        "zone_assignment",
        assign_triples(materialize(build_covariates(days, baselines)), seed),
    )
    return outputs.read_table("zone_assignment")


def zone_snow_balance_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report pre-experiment balance in size, snow and lost demand between treatment and control zones."""
    zones = materialize(zone_snow_covariates(spark, data_dir, as_of))
    units = materialize(
        zones.join(assign_triples(zones, seed).select("zone_id", "treated"), "zone_id")
    )
    zone_days = read_table(spark, data_dir, "zone_days")
    balance = compute_arm_balance(
        units, ["size", "snow_days", "mean_snow"], units, zone_days, as_of
    )
    return balance.withColumnRenamed("units", "zones")
