"""Model how long a batch waits for a shopper as a function of the supply ratio."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.numeric import fill_null, vector
from aislewise.functions.tiers import one_hot_encode
from aislewise.models.distributions import normal_two_sided_p_value
from aislewise.models.linear import fit_ridge_by
from aislewise.models.mixed import MixedModel, fit_mixed_model
from aislewise.models.passes import compute_cross_products
from aislewise.models.reml import MixedModelInference, fit_reml
from aislewise.operators.quantiles import exact_quantiles
from aislewise.operators.ranking import with_row_number
from aislewise.plans.marketplace import (
    ZONE_DAY_KEYS,
    compute_daily_totals,
    parse_feed_records,
)
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import literal_table, read_table, read_tables

MAX_SUPPLY_RATIO = 4.5
PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
TERMS = ("intercept", "slope", *[f"weekday_{day}" for day in range(1, 7)])

_INFERENCE_SCHEMA = """
    kind string, term string, other_term string, zones bigint, records bigint, estimate double, std_error double,
    z_value double, p_value double
"""


def read_wait_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated hourly wait records that have a non-null ``median_wait``."""
    records = parse_feed_records(
        *read_tables(spark, data_dir, "zone_feeds", "zones"), "wait"
    )
    return records.filter(F.col("median_wait").isNotNull())


def build_wait_examples(records: DataFrame) -> DataFrame:
    """Build training examples with the log wait time as ``label``.

    ``features`` holds the supply ratio and the one-hot encoded weekday, with Monday as the reference level.
    """
    weekday_flags = one_hot_encode(F.weekday("local_date"), range(1, 7), "weekday")
    return records.filter(
        (F.col("median_wait") > 0) & (F.col("supply_ratio") <= MAX_SUPPLY_RATIO)
    ).select(
        "zone_id",
        "observed_at",
        "record_id",
        vector(["supply_ratio", *weekday_flags.values()]).alias("features"),
        F.log("median_wait").alias("label"),
    )


def assign_contiguous_folds(num_folds: int) -> Column:
    """Assign rows to contiguous folds using their row number (``place``) and group size (``places``).

    If the rows do not divide evenly, the first folds each get one extra row.
    """
    row_index = F.col("place") - 1
    remainder = F.col("places") % num_folds
    fold_size = (F.col("places") - remainder) / num_folds
    in_larger_fold = row_index < remainder * (fold_size + 1)
    return F.floor(
        F.when(in_larger_fold, row_index / (fold_size + 1)).otherwise(
            F.try_divide(row_index - remainder, fold_size)
        )
    )


def wait_time_zone_ridge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folds: int = 10,
    min_records: int = 20,
) -> DataFrame:
    """Fit a ridge regression of log wait time for each zone with at least ``min_records`` records.

    Writes ``wait_ridge_models``.
    """
    numbered = with_row_number(
        build_wait_examples(read_wait_records(spark, data_dir)),
        ["zone_id"],
        ["observed_at", "record_id"],
    )
    eligible = numbered.filter(F.col("places") >= min_records)
    models = fit_ridge_by(
        eligible,
        "zone_id",
        F.col("features"),
        F.col("label"),
        assign_contiguous_folds(folds),
        PENALTIES,
    )
    coefficient_cols = _coefficient_columns(F.concat(F.array("intercept"), "weights"))
    flattened = models.select(
        "zone_id", F.col("rows").alias("records"), "penalty", *coefficient_cols
    )
    return Outputs(spark, out_dir).write_table("wait_ridge_models", flattened)


def wait_time_mixed_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a mixed-effects model of log wait time, shrinking zones with few records toward the fixed effects.

    Writes ``wait_mixed_model`` and ``wait_variance_components``.
    """
    outputs = Outputs(spark, out_dir)
    cross_products = _compute_zone_cross_products(spark, data_dir)
    model = MixedModel.from_table(
        outputs.write_table(
            "wait_mixed_model",
            fit_mixed_model(cross_products, len(TERMS)).to_table(spark),
        )
    )

    components = [("residual", "residual", model.residual_variance)]
    components += [
        (a, b, model.covariance[i, j])
        for i, a in enumerate(TERMS)
        for j, b in enumerate(TERMS[: i + 1])
    ]
    report = literal_table(
        spark, components, "term string, other_term string, covariance double"
    )
    outputs.write_csv("wait_variance_components", report)
    return model.group_coefficients(cross_products, "zone_id").select(
        "zone_id",
        F.col("rows").alias("records"),
        *_coefficient_columns(F.col("coefficients")),
        *[
            F.lit(value).alias(f"fixed_{term}")
            for term, value in zip(TERMS[:2], model.fixed.tolist())
        ],
    )


def wait_time_mixed_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate supply and weekday effects on log wait time across zones by restricted maximum likelihood.

    Returns a 'fixed' row per term with its standard error and two-sided p-value, a 'covariance' row per pair
    of zone-level random effects, and a 'residual' variance row. All estimates are null if the variance
    components are not identifiable. Writes the log-likelihood and convergence status to ``wait_mixed_fit``.
    """
    cross_products = _compute_zone_cross_products(spark, data_dir)
    counts = cross_products.agg(
        F.count("*"), fill_null(F.sum(F.col("moments")[0])).cast("bigint")
    ).first()
    fit = fit_reml(cross_products)
    fit_summary = (fit.log_likelihood, fit.converged) if fit else (None, False)
    report = literal_table(
        spark, [fit_summary], "restricted_log_likelihood double, converged boolean"
    )
    Outputs(spark, out_dir).write_csv("wait_mixed_fit", report)
    return literal_table(
        spark,
        [(*key, *counts, *values) for key, values in _iter_estimate_rows(fit)],
        _INFERENCE_SCHEMA,
    )


def wait_time_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians of hourly wait time, daily wait time and lost demand share for each zone."""
    # Copy each record with a null date as a zone-level rollup, so one ranking yields both daily and overall medians.
    with_rollup = read_wait_records(spark, data_dir).withColumn(
        "local_date", F.explode(F.array("local_date", F.lit(None)))
    )
    medians = exact_quantiles(with_rollup, ZONE_DAY_KEYS, "median_wait", {"wait": 0.5})
    daily_totals = compute_daily_totals(
        read_table(spark, data_dir, "zone_days"), "lost_demand", "demand"
    ).filter("demand > 0")
    # Each zone now has one row per date, which is small enough for the built-in median.
    is_rollup = F.col("local_date").isNull()
    return (
        medians.join(daily_totals, ZONE_DAY_KEYS, "left")
        .groupBy("zone_id")
        .agg(
            F.max(F.when(is_rollup, F.col("wait"))).alias("hourly_median"),
            F.median(F.when(~is_rollup, F.col("wait"))).alias("daily_median"),
            F.median(fill_null("lost_demand") / F.col("demand")).alias("lost_median"),
        )
        .dropna()
    )


def _compute_zone_cross_products(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = build_wait_examples(read_wait_records(spark, data_dir))
    return materialize(
        compute_cross_products(examples, ["zone_id"], F.col("features"), F.col("label"))
    )


def _iter_estimate_rows(
    fit: MixedModelInference | None,
) -> Iterator[tuple[tuple, tuple]]:
    """Yield ``(kind, term, other_term), (estimate, std_error, z_value, p_value)`` for each output row."""
    null_stats = (None, None, None)
    for i, term in enumerate(TERMS):
        z_value = fit and fit.fixed[i] / fit.std_errors[i]
        stats = (
            (fit.std_errors[i], z_value, normal_two_sided_p_value(z_value))
            if fit
            else null_stats
        )
        yield ("fixed", term, term), (fit and fit.fixed[i], *stats)
    for (i, term), (j, other_term) in combinations_with_replacement(
        enumerate(TERMS), 2
    ):
        yield ("covariance", term, other_term), (
            fit and fit.covariance[i, j],
            *null_stats,
        )
    yield ("residual",) * 3, (fit and fit.residual_variance, *null_stats)


def _coefficient_columns(coefficients: Column) -> list[Column]:
    return [coefficients[i].alias(term) for i, term in enumerate(TERMS)]
