"""Error metrics and statistics that return null instead of raising when they are undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName, to_column
from aislewise.functions.numeric import to_indicator, fill_null


def varies(value: ColumnOrName) -> Column:
    """Aggregate: return whether the group has at least two distinct non-null values."""
    return fill_null(F.min(value) < F.max(value), False)


def share(condition: ColumnOrName) -> Column:
    """Aggregate: return the fraction of rows where the condition is true."""
    return F.avg(to_indicator(condition))


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Aggregate: return the Pearson correlation over rows with both values non-null; null if either is constant."""
    left, right = to_column(left), to_column(right)
    x = F.when(right.isNotNull(), left)
    y = F.when(left.isNotNull(), right)
    return F.when(
        varies(x) & varies(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate: return the least-squares slope of y on x; null if x is constant. Inputs must be non-null."""
    return F.when(
        varies(x),
        F.when(varies(y), F.try_divide(F.covar_pop(y, x), F.var_pop(x))).otherwise(0.0),
    )


def absolute_percentage_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the per-row absolute error as a fraction of the actual; null unless the actual is positive."""
    actual = to_column(actual)
    return F.when(actual > 0, F.try_divide(F.abs(to_column(forecast) - actual), actual))


def r_squared(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Aggregate: return the coefficient of determination (R-squared); null if the actual is constant."""
    mse = F.avg(F.pow(to_column(forecast) - to_column(actual), 2))
    return F.when(varies(actual), 1 - F.try_divide(mse, F.var_pop(actual)))


def regression_metrics(actual: ColumnOrName, forecast: ColumnOrName) -> list[Column]:
    """Return the aggregate columns ``mse``, ``mae`` and ``r2``."""
    error = to_column(forecast) - to_column(actual)
    return [
        F.avg(F.pow(error, 2)).alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        r_squared(actual, forecast).alias("r2"),
    ]


def weighted_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Aggregate: return the weighted absolute percentage error (WAPE), excluding rows where the actual is 0."""
    actual = to_column(actual)
    total_abs_error = F.sum(F.when(actual != 0, F.abs(to_column(forecast) - actual)))
    return F.try_divide(total_abs_error, F.sum(F.abs(actual)))


def symmetric_percentage_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the per-row absolute error divided by the mean of actual and forecast; null if the actual is 0."""
    actual = to_column(actual)
    forecast = to_column(forecast)
    return F.when(
        actual != 0, F.try_divide(2 * F.abs(actual - forecast), actual + forecast)
    )


def f1_score(
    true_positives: Column, false_positives: Column, false_negatives: Column
) -> Column:
    """Compute F1 from confusion matrix counts; 0 if the class is neither present nor predicted."""
    return fill_null(
        F.try_divide(
            2 * true_positives, 2 * true_positives + false_positives + false_negatives
        )
    )
