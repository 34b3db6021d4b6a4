"""Sums over the intervals preceding and following each interval, without a range self-join."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.numeric import all_of, fill_null
from aislewise.operators.reshape import explode_literals


def sum_neighbor_intervals(
    intervals: DataFrame,
    row_key: str,
    keys: Sequence[str],
    amount_cols: Sequence[str],
    max_gaps: Mapping[str, int | None],
) -> DataFrame:
    """Sum amounts over same-key intervals that ended before, or started after, each interval.

    ``intervals`` has one row per ``row_key``, with ``start`` and ``end`` in whole seconds. ``max_gaps``
    maps a column suffix to a maximum gap in seconds, or None for no limit; all bounds are exclusive.
    Returns ``<amount>_before<suffix>`` and ``<amount>_after<suffix>``. Null keys and timestamps never
    match.

    Amounts are pre-aggregated by key and second, so even a hot key contributes at most one row per
    second to the cumulative sums from which all results are derived.
    """
    has_keys = all_of(F.col(key).isNotNull() for key in keys)
    is_start = F.col("is_start")
    endpoints = (
        intervals.fillna(0, list(amount_cols))
        .withColumn("is_start", explode_literals([True, False]))
        .withColumn("second", F.when(is_start, F.col("start")).otherwise(F.col("end")))
    )
    per_second_totals = (
        endpoints.filter(has_keys & F.col("second").isNotNull())
        .groupBy(*keys, "second")
        .agg(
            *[
                F.sum(F.when(~is_start, F.col(name))).alias(f"{name}_ended")
                for name in amount_cols
            ],
            *[
                F.sum(F.when(is_start, F.col(name))).alias(f"{name}_started")
                for name in amount_cols
            ],
        )
    )

    window_exprs, agg_exprs = {}, []
    start_minus_end = F.when(has_keys, F.col("start") - F.col("end"))
    for (suffix, max_gap), side, name in product(
        max_gaps.items(), ("before", "after"), amount_cols
    ):
        output_col = f"{name}_{side}{suffix}"
        window_exprs[output_col] = (
            _sum_ended_before(name, keys, max_gap)
            if side == "before"
            else _sum_started_after(name, keys, max_gap)
        )
        # An interval that ends before it starts would otherwise count as its own neighbour.
        is_self_match = (
            start_minus_end > 0
            if max_gap is None
            else start_minus_end.between(1, max_gap - 1)
        )
        neighbor_sum = fill_null(output_col) - F.when(
            is_self_match, F.col(name)
        ).otherwise(0)
        agg_exprs.append(
            F.sum(F.when(is_start == (side == "before"), neighbor_sum)).alias(
                output_col
            )
        )

    window_sums = per_second_totals.select(
        *keys, "second", *[expr.alias(name) for name, expr in window_exprs.items()]
    )
    # Most intervals have no neighbours, so drop all-zero rows to shrink the join.
    window_sums = window_sums.filter(~all_of(F.col(name) == 0 for name in window_exprs))
    return (
        endpoints.join(window_sums, [*keys, "second"], "left")
        .groupBy(row_key)
        .agg(*agg_exprs)
    )


def _sum_ended_before(
    amount_col: str, keys: Sequence[str], max_gap: int | None
) -> Column:
    ended_sum = _cumulative_sum(f"{amount_col}_ended", keys, -1)
    return (
        ended_sum
        if max_gap is None
        else ended_sum - _cumulative_sum(f"{amount_col}_ended", keys, -max_gap)
    )


def _sum_started_after(
    amount_col: str, keys: Sequence[str], max_gap: int | None
) -> Column:
    upper_bound = Window.unboundedFollowing if max_gap is None else max_gap - 1
    return _cumulative_sum(
        f"{amount_col}_started", keys, upper_bound
    ) - _cumulative_sum(f"{amount_col}_started", keys, 0)


def _cumulative_sum(column: str, keys: Sequence[str], offset: int) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy("second")
        .rangeBetween(Window.unboundedPreceding, offset)
    )
    return fill_null(F.sum(column).over(window))
