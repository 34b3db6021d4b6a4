"""Numeric expressions that treat missing and invalid values as null instead of raising."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName, to_column


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = to_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def fill_null(value: ColumnOrName, default: float | bool | str = 0) -> Column:
    """Replace nulls with ``default``."""
    return F.coalesce(value, F.lit(default))


def to_indicator(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(to_column(condition), 1).otherwise(0)


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, on_zero: float | Column
) -> Column:
    """Return ``numerator / denominator``, or ``on_zero`` if the denominator is 0."""
    denominator = to_column(denominator)
    return F.when(denominator == 0, on_zero).otherwise(
        F.try_divide(numerator, denominator)
    )


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp to an inclusive range, preserving nulls."""
    value = to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to 9 decimals so that floating-point summation order cannot affect tiers or tie-breaking."""
    return F.round(value, 9)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns; 0 if there are none."""
    terms = list(terms)
    return reduce(operator.add, terms) if terms else F.lit(0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def array_sum(values: ColumnOrName, data_type: str = "double") -> Column:
    """Sum an array, ignoring null elements; 0 for a null or empty array."""
    summed = F.aggregate(
        values, F.lit(0).cast(data_type), lambda acc, value: acc + fill_null(value)
    )
    return fill_null(summed)


def array_median(values: ColumnOrName) -> Column:
    """Return the interpolated median of an array's non-null elements; null if there are none."""
    sorted_values = F.sort_array(F.array_compact(values))
    size = F.size(sorted_values)
    lower_median = F.get(sorted_values, F.floor((size - 1) / 2).cast("int")).cast(
        "double"
    )
    return (lower_median + F.get(sorted_values, F.floor(size / 2).cast("int"))) / 2


def vector(features: Iterable[ColumnOrName]) -> Column:
    """Assemble feature columns into an array of doubles, replacing nulls with 0."""
    # Models have dozens of named features, and one SQL expression builds much faster than three Column API calls.
    filled = [
        F.expr(f"coalesce(double(`{v}`), 0)") if isinstance(v, str) else fill_null(v)
        for v in features
    ]
    return F.array(*filled).cast("array<double>")


def dot_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays of equal length."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
