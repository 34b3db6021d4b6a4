"""Time series operators for panel data. With one row per entity and period, the calendar bounds every window's size."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName
from aislewise.session import get_parallelism


def value_at_offset(value_col: str, key: str, period_col: str, offset: int) -> Column:
    """Return the value exactly ``offset`` numeric periods away. Unlike ``lag``, this is null if that period has no row."""
    bound = f"{abs(offset):d} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
    return F.expr(
        f"max(`{value_col}`) OVER (PARTITION BY `{key}` ORDER BY `{period_col}` RANGE BETWEEN {bound} AND {bound})"
    )


def sum_over_group(value: ColumnOrName, *keys: ColumnOrName) -> Column:
    """Return the sum of ``value`` over a window partitioned by ``keys``."""
    return F.sum(value).over(Window.partitionBy(*keys))


def hourly_sums_agg(value_col: str, hour_col: str) -> Column:
    """Aggregate into an array of sums for hours 0 to 23, with null for hours that have no value."""
    return F.expr(
        f"array({', '.join(f'sum(if(`{hour_col}` = {hour}, `{value_col}`, null))' for hour in range(24))})"
    )


def with_trend(
    df: DataFrame, key: str, date_col: str, value_col: str, is_training: Column
) -> DataFrame:
    """Add ``trend``, each entity's least-squares fit on its training days. Entities with fewer than two are dropped."""
    window = Window.partitionBy(key)
    x = F.when(is_training, F.unix_date(date_col))
    y = F.when(is_training, F.col(value_col))
    trend = F.avg(y).over(window) + F.regr_slope(y, x).over(window) * (
        F.unix_date(date_col) - F.avg(x).over(window)
    )
    return df.withColumn("trend", trend).filter(F.col("trend").isNotNull())


def extend_hourly(
    df: DataFrame,
    keys: Sequence[str],
    start_date: date,
    end_date: date,
    fill_values: Mapping[str, object],
) -> DataFrame:
    """Add each entity's missing hours in an inclusive date range, flagging the new rows with ``is_future``.

    ``keys`` names the entity, date and hour columns. Existing rows are unchanged.
    """
    entity_col, date_col, hour_col = keys
    future_df = (
        df.filter(F.lit(start_date <= end_date))
        .select(entity_col)
        .distinct()
        # The ids are small but each explodes into thousands of rows, so Spark must not coalesce their partitions.
        .repartition(get_parallelism(df.sparkSession), entity_col)
        .withColumn(date_col, F.explode(F.sequence(F.lit(start_date), F.lit(end_date))))
        .withColumn(hour_col, F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(
            df.filter(F.col(date_col).between(start_date, end_date)).hint("merge"),
            list(keys),
            "left_anti",
        )
        .withColumns(
            {
                name: F.lit(value)
                for name, value in {**fill_values, "is_future": True}.items()
            }
        )
    )
    return df.withColumn("is_future", F.lit(False)).unionByName(
        future_df, allowMissingColumns=True
    )
