"""Exact quantiles computed without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName, to_column
from aislewise.operators.ranking import with_running_totals


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Return each distinct non-null ``value`` per group with its count (``copies``), running count and group total."""
    value_counts = (
        df.select(*keys, to_column(value).cast("double").alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
    )
    return with_running_totals(
        value_counts, keys, ["value"], {"copies": F.col("copies")}
    )


def quantile_agg(probability: float) -> Column:
    """Aggregate the output of ``rank_distinct_values`` into a linearly interpolated quantile."""
    position = (F.col("copies_total") - 1) * probability
    lower = F.min(F.when(F.col("copies_running") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("copies_running") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.min(position - F.floor(position))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute one quantile column per named probability for each group that has a non-null value."""
    quantile_cols = [
        quantile_agg(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return rank_distinct_values(df, keys, value).groupBy(*keys).agg(*quantile_cols)


def exact_median(df: DataFrame, value: ColumnOrName) -> float | None:
    """Return a column's median for null imputation, or None if it has no non-null values."""
    return exact_quantiles(df, [], value, {"median": 0.5}).first().median
