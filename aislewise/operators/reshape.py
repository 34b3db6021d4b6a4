"""Reshaping operators: unpivoting columns, completing grids and exploding arrays."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName, to_column


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed text, blocking predicate pushdown so filters do not recompute it."""
    return df.withColumn(name, F.explode(F.array(value)))


def explode_literals(values: Iterable) -> Column:
    """Explode a short list of literals into one row per value."""
    return F.explode(F.array(*[F.lit(value) for value in values]))


def stack_columns(
    columns: Mapping[object, ColumnOrName], label_col: str, value_col: str
) -> Column:
    """Unpivot ``columns`` into one row per entry, with its label in ``label_col`` and its value in ``value_col``."""
    entries = [
        F.struct(F.lit(k).alias(label_col), to_column(v).alias(value_col))
        for k, v in columns.items()
    ]
    return F.inline(F.array(*entries))


def complete_grid(
    df: DataFrame, domains: Mapping[str, Iterable], base_df: DataFrame | None = None
) -> DataFrame:
    """Left join ``df`` onto the cross product of ``domains`` and ``base_df``; missing combinations get nulls."""
    grid = df.sparkSession.range(0, 1, 1, 1).select() if base_df is None else base_df
    for name, values in domains.items():
        grid = grid.withColumn(name, explode_literals(values))
    return grid.join(df, [name for name in grid.columns if name in df.columns], "left")


def explode_latest_entries(
    df: DataFrame,
    key: str,
    entries: ColumnOrName,
    date_field: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Explode an array of dated entries and deduplicate by key and date, keeping the last entry in the array.

    ``values`` are expressions on ``entry``. Entries whose ``date_field`` is null are skipped.
    """
    return (
        df.select(key, F.posexplode(entries).alias("_position", "entry"))
        .filter(F.col("entry")[date_field].isNotNull())
        .groupBy(key, F.col("entry")[date_field].alias(date_field))
        .agg(
            *[
                F.max_by(value, "_position").alias(name)
                for name, value in values.items()
            ]
        )
    )


def collect_distinct_values(df: DataFrame, value: Column) -> list:
    """Collect the sorted distinct non-null values of a low-cardinality calendar expression, such as month or holiday."""
    return sorted(
        row[0] for row in df.select(value.alias("level")).dropna().distinct().collect()
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop all-null columns, such as the blank columns around a spreadsheet's data."""
    non_null_counts = df.agg(*[F.count(f"`{name}`") for name in df.columns]).first()
    return df.drop(
        *[name for name, count in zip(df.columns, non_null_counts) if count == 0]
    )
