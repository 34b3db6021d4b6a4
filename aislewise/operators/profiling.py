"""Data profiling: column statistics, correlations, histograms and rates by segment."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName
from aislewise.functions.aggregates import correlation
from aislewise.functions.tiers import equal_width_bin
from aislewise.operators.partitioning import repartition_for_aggregation
from aislewise.operators.quantiles import quantile_agg, rank_distinct_values
from aislewise.operators.reshape import complete_grid, stack_columns


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with null and distinct counts, moments, min, max and exact quartiles."""
    long_df = df.select(
        stack_columns(
            {c: F.col(c).cast("double") for c in columns}, "column_name", "value"
        )
    )
    moments = long_df.groupBy("column_name").agg(
        F.count("value").alias("filled"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
    )
    quartiles = {"minimum": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "maximum": 1.0}
    order_stats = (
        rank_distinct_values(long_df, ["column_name"], "value")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            *[quantile_agg(p).alias(k) for k, p in quartiles.items()],
        )
    )
    count_cols = ["filled", "missing", "distinct_values"]
    profile = moments.join(order_stats, "column_name", "left")
    return (
        complete_grid(profile, {"column_name": columns})
        .fillna(0, count_cols)
        .select("column_name", *count_cols, "mean", "sd", *quartiles)
    )


def count_duplicates(
    df: DataFrame, keys: Sequence[str], dedup_keys: Sequence[str]
) -> DataFrame:
    """Count each group's ``rows``, duplicate rows (``surplus``) and maximum rows per dedup key (``most_copies``)."""
    return (
        repartition_for_aggregation(df, [*keys, *dedup_keys])
        .groupBy(*keys, *dedup_keys)
        .agg(F.count("*").alias("copies"))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(F.col("copies") - 1).alias("surplus"),
            F.max("copies").alias("most_copies"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass, using the rows where both columns are non-null."""
    column_pairs = list(combinations(sorted(columns), 2))
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    value_pairs = F.array(
        *[F.expr(f"named_struct('x', `{a}`, 'y', `{b}`)") for a, b in column_pairs]
    )
    pair_names = F.lit([list(pair) for pair in column_pairs])[F.col("couple")]
    return (
        numeric_df.select(F.posexplode(value_pairs).alias("couple", "cell"))
        .filter("cell.x is not null and cell.y is not null")
        .groupBy("couple")
        .agg(
            F.count("*").alias("pairs"),
            correlation("cell.x", "cell.y").alias("correlation"),
        )
        .select(
            pair_names[0].alias("column_a"),
            pair_names[1].alias("column_b"),
            "pairs",
            "correlation",
        )
    )


def compute_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    low: float,
    high: float,
    num_bins: int,
) -> DataFrame:
    """Compute ``rows`` and ``share`` per group and equal-width ``bin``, including empty bins.

    Out-of-range values are not binned but still count towards the denominator of ``share``.
    """
    binned_df = df.select(
        *keys, equal_width_bin(value, low, high, num_bins).alias("bin")
    )
    bin_counts = F.array(
        *[
            F.count_if(F.col("bin") == bin_number)
            for bin_number in range(1, num_bins + 1)
        ]
    )
    return (
        binned_df.groupBy(*keys)
        .agg(bin_counts.alias("per_bin"), F.count("*").alias("all_rows"))
        .select(*keys, "all_rows", F.posexplode("per_bin").alias("position", "rows"))
        .select(
            *keys,
            (F.col("position") + 1).alias("bin"),
            "rows",
            (F.col("rows") / F.col("all_rows")).alias("share"),
        )
    )


def group_by_segment(
    df: DataFrame, dimensions: Sequence[str], overall_label: str = "all"
) -> GroupedData:
    """Group by each dimension separately and once overall, keyed by ``dimension`` and ``segment``.

    Null is treated as a separate segment.
    """
    segments = {name: F.col(name).cast("string") for name in dimensions} | {
        overall_label: F.lit(overall_label)
    }
    return df.select("*", stack_columns(segments, "dimension", "segment")).groupBy(
        "dimension", "segment"
    )
