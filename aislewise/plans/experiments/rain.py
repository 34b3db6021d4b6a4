"""Region-level rain experiment with matched-pair randomization."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.draws import DEFAULT_SEED
from aislewise.functions.numeric import round_for_comparison
from aislewise.operators.profiling import compute_histogram
from aislewise.operators.ranking import get_nth_row
from aislewise.operators.sampling import block_randomize, with_decile_tiers
from aislewise.plans.experiments.baselines import (
    AS_OF,
    compute_arm_balance,
    zone_baselines,
)
from aislewise.plans.marketplace import (
    parse_feed_records,
    lost_ratio,
    utc_pushdown_filter,
)
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table, read_tables

# Zone name substrings that identify zones without real deliveries.
NON_DELIVERY_TAGS = ("pickup only", "pickuponly", "cnc", "test")
SETTLED_REVISION = 3
TIERS = ("rain_tier", "size_tier", "loss_tier")


def get_rain_forecasts(
    feeds: DataFrame, zones: DataFrame, revision: int = SETTLED_REVISION
) -> DataFrame:
    """Return the nth most recent revision of each hourly rain forecast, excluding hours with fewer revisions."""
    delivery_zones = zones.filter(
        ~F.lower("zone_name").rlike("|".join(NON_DELIVERY_TAGS))
    )
    records = parse_feed_records(feeds, delivery_zones, "weather_forecast").filter(
        "period = 'hourly' and precip_type = 'rain'"
    )
    forecasts = get_nth_row(
        records,
        ["zone_id", "observed_at"],
        [F.desc("logged_at"), F.desc("record_id")],
        revision,
    )
    return forecasts.select(
        "zone_id",
        "observed_at",
        "record_id",
        "local_date",
        "precip_rate",
        "probability",
        "summary",
    )


def build_covariates(
    zones: DataFrame, zone_days: DataFrame, feeds: DataFrame, as_of: date
) -> DataFrame:
    """Compute each region's size, lost demand, size-weighted supply score, and prior-year rain for the upcoming month."""
    first_day = as_of - timedelta(days=367)
    last_day = first_day + timedelta(days=31)
    is_rain = (
        (F.col("precip_rate") >= 0)
        & (F.col("probability") > 0)
        & F.col("summary").ilike("%rain%")
    )
    rain_totals = (
        get_rain_forecasts(
            feeds.filter(utc_pushdown_filter("observed_at", first_day, last_day)), zones
        )
        .filter(F.col("local_date").between(first_day, last_day) & is_rain)
        .groupBy("zone_id")
        .agg(F.sum("precip_rate").alias("rain"))
    )
    supply_weight = F.when(F.col("supply_score").isNotNull(), F.col("size"))
    return (
        zones.filter(F.col("region_id").isNotNull())
        .join(zone_baselines(zone_days, as_of), "zone_id", "left")
        .join(rain_totals, "zone_id", "left")
        .groupBy("region_id")
        .agg(
            F.sum("size").alias("size"),
            lost_ratio(F.sum("lost_demand"), F.sum("demand")).alias("lost_ratio"),
            F.when(F.bool_or("has_demand_rows"), F.sum("demand") / 2).alias(
                "weekly_demand"
            ),
            (
                F.sum(F.col("supply_score") * supply_weight)
                / (F.sum(supply_weight) + 0.001)
            ).alias("supply_score"),
            F.sum("rain").alias("rain"),
        )
        .fillna(0, ["rain"])
        .dropna(subset=["weekly_demand", "supply_score"])
    )


def assign_pairs(regions: DataFrame, seed: int) -> DataFrame:
    """Sort regions by rain, size, loss and supply, pair adjacent rows, and randomly assign one per pair to treatment."""
    tiered = with_decile_tiers(
        regions, {"rain_tier": "rain", "size_tier": "size"}, {"loss_tier": "lost_ratio"}
    )
    pairs = block_randomize(
        tiered,
        [*TIERS, round_for_comparison("supply_score").desc(), "region_id"],
        2,
        seed,
    )
    return pairs.select(
        "region_id", *TIERS, "place", "block", F.col("picked").alias("treated")
    )


def rain_forecast_revisions(
    spark: SparkSession, data_dir: str, revision: int = SETTLED_REVISION
) -> DataFrame:
    """Return one revision per hourly rain forecast; the default, third most recent, was available in time to act on."""
    return get_rain_forecasts(
        *read_tables(spark, data_dir, "zone_feeds", "zones"), revision
    )


def region_covariates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the covariates used to match regions, as of the given date."""
    return build_covariates(
        *read_tables(spark, data_dir, "zones", "zone_days", "zone_feeds"), as_of
    )


def region_rain_randomization(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign regions to treatment and control, and write ``region_covariates`` and ``region_assignment``."""
    regions = materialize(region_covariates(spark, data_dir, as_of))
    assignment = materialize(assign_pairs(regions, seed))
    Outputs(spark, out_dir).write_reports(
        region_covariates=regions, region_assignment=assignment
    )
    return assignment


def experiment_balance_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report pre-experiment balance in size, rain and lost demand between treatment and control regions."""
    regions = materialize(region_covariates(spark, data_dir, as_of))
    units = materialize(regions.join(assign_pairs(regions, seed), "region_id"))
    zones = read_table(spark, data_dir, "zones").join(units, "region_id")
    balance = compute_arm_balance(
        units, ["size", "rain"], zones, read_table(spark, data_dir, "zone_days"), as_of
    )
    return balance.withColumnRenamed("units", "regions")


def experiment_tier_balance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count treatment and control regions in each covariate's decile tiers, since means alone can hide skew."""
    assignment = assign_pairs(
        materialize(region_covariates(spark, data_dir, as_of)), seed
    )
    tiers = assignment.unpivot("treated", TIERS, "covariate", "tier")
    histogram = compute_histogram(
        tiers, ["covariate", "treated"], "tier", 0.5, 10.5, 10
    )
    return histogram.withColumnsRenamed({"bin": "tier", "rows": "regions"})
