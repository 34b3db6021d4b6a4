"""Effects of snow on lost demand and lateness: by zone, overall, and by experiment arm."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.draws import DEFAULT_SEED
from aislewise.functions.numeric import to_indicator, fill_null, round_for_comparison
from aislewise.operators.reshape import complete_grid, stack_columns
from aislewise.operators.series import sum_over_group
from aislewise.plans.experiments.baselines import AS_OF, arm_label, zone_baselines
from aislewise.plans.experiments.snow import (
    DELTA_SPECS,
    WINTER_END,
    WINTER_START,
    assign_triples,
    build_covariates,
    is_busy,
    load_snow_deltas,
)
from aislewise.session import materialize
from aislewise.sources.tables import read_table

SIZE_BINS, SIZE_BIN_WIDTH = 29, 500
DEFAULT_NUM_BINS = 10


def load_study_zones(
    spark: SparkSession, data_dir: str, as_of: date, first_day: date, last_day: date
) -> tuple[DataFrame, DataFrame]:
    """Return the eligible zones with their covariates, and the busy days of those zones."""
    days = materialize(load_snow_deltas(spark, data_dir, first_day, last_day))
    zones = materialize(
        build_covariates(
            days, zone_baselines(read_table(spark, data_dir, "zone_days"), as_of)
        )
    )
    return zones, days.filter(is_busy()).join(zones, "zone_id", "left_semi")


def compute_lateness_response(busy_days: DataFrame) -> DataFrame:
    """Compute each zone's mean late-delivery percentage and its change on snow days."""
    is_snow_day = F.col("snow_hours") > 0
    delta = round_for_comparison("late_delta")
    return busy_days.groupBy("zone_id").agg(
        F.count("*").alias("busy_days"),
        round_for_comparison(F.avg("late_pct")).alias("mean_late_pct"),
        F.count_if(is_snow_day).alias("busy_snow_days"),
        round_for_comparison(F.avg("late_delta")).alias("mean_late_delta"),
        round_for_comparison(F.avg("unclipped_late_delta")).alias(
            "mean_unclipped_delta"
        ),
        F.sum(F.when(is_snow_day, to_indicator(delta > 0))).alias("positive_days"),
        F.sum(F.when(is_snow_day, to_indicator(delta < 0))).alias("negative_days"),
    )


def summarize_effects(busy_days: DataFrame) -> DataFrame:
    """Compute each delta's mean and standard deviation for all snow days, days it was positive, and zones with only increases."""
    delta = round_for_comparison("delta")
    zone_window = Window.partitionBy("zone_id", "measure")
    scopes = {
        "all": F.lit(True),
        "positive_days": delta > 0,
        "positive_zones": (F.max(delta).over(zone_window) > 0)
        & (F.min(delta).over(zone_window) >= 0),
    }
    summary = (
        busy_days.unpivot("zone_id", list(DELTA_SPECS), "measure", "delta")
        .dropna(subset=["delta"])
        .withColumns(scopes)
        .unpivot(["zone_id", "measure", "delta"], list(scopes), "scope", "taken")
        .filter("taken")
        .groupBy("measure", "scope")
        .agg(
            F.count_distinct("zone_id").alias("zones"),
            F.count("*").alias("days"),
            round_for_comparison(F.avg("delta")).alias("mean_delta"),
            round_for_comparison(F.stddev_samp("delta")).alias("sd_delta"),
        )
    )
    return complete_grid(summary, {"measure": DELTA_SPECS, "scope": scopes}).fillna(
        0, ["zones", "days"]
    )


def compute_arm_distributions(units: DataFrame, busy_days: DataFrame) -> DataFrame:
    """Compute per-arm histograms of zone size, snow days and daily lost-demand delta, using the same bins for both arms."""
    zone_measures = stack_columns(
        {name: F.col(name).cast("double") for name in ("size", "snow_days")},
        "measure",
        "value",
    )
    daily_deltas = busy_days.join(units, "zone_id").select(
        "treated", F.lit("lost_delta"), "lost_delta"
    )
    values = materialize(
        units.select("treated", zone_measures).union(daily_deltas).dropna()
    )

    def override_for_size(size_value: int, default: Column | int) -> Column:
        return F.when(F.col("measure") == "size", size_value).otherwise(default)

    def bin_edge(index: Column) -> Column:
        interpolated = F.col("low") + (F.col("high") - F.col("low")) * index / F.col(
            "bins"
        )
        return round_for_comparison(
            F.when(index == F.col("bins"), F.col("high")).otherwise(interpolated)
        )

    bounds = [
        override_for_size(0, F.min("value")).alias("low"),
        override_for_size(SIZE_BINS * SIZE_BIN_WIDTH, F.max("value")).alias("high"),
    ]
    bins = materialize(
        values.groupBy("measure")
        .agg(*bounds, override_for_size(SIZE_BINS, DEFAULT_NUM_BINS).alias("bins"))
        .withColumn("bin", F.explode(F.sequence(F.lit(1), "bins")))
        .withColumns(
            {
                "lower_edge": bin_edge(F.col("bin") - 1),
                "upper_edge": bin_edge(F.col("bin")),
            }
        )
    )
    value = round_for_comparison("value")
    is_last_bin = F.col("bin") == F.col("bins")
    in_bin = value.between(F.col("lower_edge"), F.col("upper_edge")) & (
        (value < F.col("upper_edge")) | is_last_bin
    )
    # Safe to broadcast: there are at most 49 bins.
    counts = values.join(F.broadcast(bins), "measure").groupBy(
        "treated", "measure", "bin"
    )
    counts = counts.agg(
        F.count_if(in_bin).alias("arm_count"),
        F.avg(to_indicator(in_bin)).alias("share"),
    )
    arms = F.lit(
        [row.treated for row in units.select("treated").distinct().collect()]
    ).cast("array<boolean>")
    return complete_grid(
        counts, {}, bins.withColumn("treated", F.explode(arms))
    ).select(
        arm_label(),
        "measure",
        "bin",
        "lower_edge",
        "upper_edge",
        sum_over_group("arm_count", "measure", "bin").alias("all_count"),
        *[fill_null(name).alias(name) for name in ("arm_count", "share")],
    )


def zone_snow_lateness_response(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    first_day: date = WINTER_START,
    last_day: date = WINTER_END,
) -> DataFrame:
    """Report each zone's mean late-delivery rate and its response to snow."""
    return compute_lateness_response(
        load_study_zones(spark, data_dir, as_of, first_day, last_day)[1]
    )


def snow_effect_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    first_day: date = WINTER_START,
    last_day: date = WINTER_END,
) -> DataFrame:
    """Summarize the magnitude and variability of snow's effect on lost demand and lateness, for sample size planning."""
    return summarize_effects(
        load_study_zones(spark, data_dir, as_of, first_day, last_day)[1]
    )


def zone_snow_arm_distributions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    first_day: date = WINTER_START,
    last_day: date = WINTER_END,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the treatment and control distributions of size, snow days and snow response."""
    zones, busy_days = load_study_zones(spark, data_dir, as_of, first_day, last_day)
    units = materialize(
        zones.join(assign_triples(zones, seed).select("zone_id", "treated"), "zone_id")
    )
    return compute_arm_distributions(units, busy_days)
