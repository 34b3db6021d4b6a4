"""Joins between a fact table and a dimension table whose size grows with it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from aislewise.functions.numeric import fill_null, total
from aislewise.session import materialize

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 2_000_000
_MAX_SALTED_KEYS = 100_000


class DimensionTable:
    """A dimension table whose row count and byte size are computed once and reused across lookups."""

    def __init__(self, df: DataFrame):
        column_sizes = [
            _estimate_bytes(F.col(f"`{field.name}`"), field.dataType)
            for field in df.schema
        ]
        row_count, size_bytes = df.agg(
            F.count("*"), fill_null(F.sum(total(column_sizes)))
        ).first()
        self.frame = df
        self.is_small = row_count <= BROADCAST_ROWS and size_bytes <= BROADCAST_BYTES


def lookup(
    facts: DataFrame,
    dimension: DataFrame | DimensionTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension, using a broadcast join if it is small and a salted join otherwise.

    Supports inner, left, semi and anti joins. Estimating the size scans the dimension, so materialize it
    first if it is expensive to compute.
    """
    dim_table = (
        dimension
        if isinstance(dimension, DimensionTable)
        else DimensionTable(dimension)
    )
    if not dim_table.is_small:
        return salted_join(facts, dim_table.frame, keys, how)
    if (
        len(keys) == 1
        and _has_date_column(facts, keys[0])
        and _has_date_column(dim_table.frame, keys[0])
    ):
        return join_by_date(facts, dim_table.frame, keys[0], how)
    return facts.join(F.broadcast(dim_table.frame), list(keys), how)


def join_by_date(
    facts: DataFrame, dates_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join (inner, left, semi or anti) with a small date-keyed table, such as the calendar.

    Regardless of row count, a broadcast reserves a whole memory page of up to 64 MB unless its join key is
    an integer, so dates are joined as days since the epoch.
    """
    date_col = F.col(f"`{key}`")
    other_cols = [F.col(f"`{name}`") for name in facts.drop(key).columns]
    epoch_day = F.unix_date(date_col).alias("_date_number")
    lookup_df = F.broadcast(dates_df.select("*", epoch_day).drop(key))
    return (
        facts.select(date_col, *other_cols, epoch_day)
        .join(lookup_df, "_date_number", how)
        .drop("_date_number")
    )


def salted_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join that salts each hot key, including null, in proportion to its row count.

    Only the dimension rows of hot keys are replicated. At most ``_MAX_SALTED_KEYS`` keys are salted, which
    bounds the broadcast size without changing the result.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    salt_counts = facts.groupBy(key_hash).agg(
        F.ceil(F.count("*") / ROWS_PER_TASK).alias("_ways")
    )
    hot_keys = F.broadcast(
        materialize(
            salt_counts.filter("_ways > 1")
            .orderBy(F.desc("_ways"))
            .limit(_MAX_SALTED_KEYS)
        )
    )
    num_salts = fill_null("_ways", 1)
    key_casts = {
        name: F.col(name).cast(facts.schema.toNullable()[name].dataType)
        for name in keys
    }
    left = (
        facts.select("*", key_hash)
        .join(hot_keys, "_key", "left")
        .select(
            *facts.columns,
            F.pmod(F.xxhash64(*map(_to_hashable, facts.schema)), num_salts).alias(
                "_salt"
            ),
        )
    )
    right = (
        dimension.withColumns(key_casts)
        .select("*", key_hash)
        .join(hot_keys, "_key", "left")
        .select(
            *dimension.columns,
            F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1)).alias(
                "_salt"
            ),
        )
    )
    # Force a sort-merge join: Spark's estimates ignore compression and array lengths, so it might broadcast either side.
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _has_date_column(df: DataFrame, name: str) -> bool:
    return name in df.columns and isinstance(df.schema[name].dataType, DateType)


def _to_hashable(field: StructField) -> Column:
    """Return the column, cast to string if it contains maps or variants, which Spark cannot hash."""
    column = F.col(f"`{field.name}`")
    type_name = field.dataType.simpleString()
    return (
        column.cast("string")
        if "map<" in type_name or "variant" in type_name
        else column
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in bytes. Fixed-width columns are not read."""
    if isinstance(data_type, StructType):
        return total(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType | MapType):
        return fill_null(8 * F.size(value) + F.octet_length(F.to_json(value))) + 8
    return (
        fill_null(F.octet_length(value)) + 8
        if isinstance(data_type, StringType | BinaryType)
        else F.lit(8)
    )
