"""Repartitioning for high-cardinality aggregations that barely reduce the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions import ColumnOrName
from aislewise.session import get_parallelism

GROUPS_PER_TASK = 1_000_000


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that bounds the rows per task, regardless of how well they compress."""
    return max(get_parallelism(spark), math.ceil(row_count / GROUPS_PER_TASK))


def repartition_for_aggregation(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition before grouping by these keys or a superset of them. Triggers a count of the input.

    Otherwise, partial aggregation would hold each scan task's distinct rows in memory while merging very few.
    """
    return df.repartition(estimate_num_partitions(df.sparkSession, df.count()), *keys)


def repartition_for_reuse(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Repartition once for several steps that group by these keys or a superset of them.

    Each task then does the work of two stages, so the partition count is doubled to halve its rows.
    """
    return df.repartition(2 * get_parallelism(df.sparkSession), *keys)
