"""Running totals and row numbers over groups of any size.

A plain window function sends a whole group to one task. Here the rows are range-partitioned by group and
sort order instead, so a large group spans many partitions, and each partition is offset by the totals of
the preceding ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName
from aislewise.session import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<name>_running`` (including the current row) and ``<name>_total`` for each amount.

    ``order_by`` must be unique within each group, and amounts must not be null. If ``num_partitions`` is
    omitted, Spark chooses the partition count.
    """
    # Range boundaries are sampled, so materialize the partitions before they are read twice.
    helper_cols = {"_slice": F.spark_partition_id(), "_all": F.lit(0)}
    ranged_df = (
        df.repartitionByRange(num_partitions, *keys, *order_by)
        if num_partitions
        else df.repartitionByRange(*keys, *order_by)
    )
    partitioned_df = materialize(ranged_df.withColumns(helper_cols))
    # Wrapping the keys in a struct makes the join null-safe and supports an empty key list.
    partitioned_df = partitioned_df.withColumn("_group", F.struct(*keys, "_all"))

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            "_group",
            "_slice",
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"_{name}_start"
                )
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ],
        )
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    shuffled_df = (
        partitioned_df.repartition(num_partitions, "_group", "_slice")
        if num_partitions
        else partitioned_df
    )
    local_sums_df = shuffled_df.withColumns(
        {
            f"_{name}": F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        }
    )
    return local_sums_df.join(offsets_df, ["_group", "_slice"]).select(
        *df.columns,
        *[
            (F.col(f"_{name}_start") + F.col(f"_{name}")).alias(f"{name}_running")
            for name in amounts
        ],
        *[f"{name}_total" for name in amounts],
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the 1-based row number within each group as ``place`` and the group size as ``places``."""
    numbered_df = with_running_totals(df, keys, order_by, {"rows": F.lit(1)})
    return numbered_df.withColumnsRenamed(
        {"rows_running": "place", "rows_total": "places"}
    )


def get_nth_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int = 1
) -> DataFrame:
    """Return the n-th row of each group, dropping smaller groups. Each task shuffles at most n rows per group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == n)
        .drop("_position")
    )
