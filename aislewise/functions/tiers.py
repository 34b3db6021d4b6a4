"""Expressions for binning numeric values and encoding categorical values."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName, to_column
from aislewise.functions.numeric import to_indicator


def tier(
    value: ColumnOrName,
    edges: Sequence[float],
    first: int = 0,
    edge_goes_up: bool = False,
) -> Column:
    """Bin a value by ascending ``edges``, numbering tiers from ``first``; nulls go to the highest tier.

    A value equal to an edge goes to the lower tier, or to the upper tier if ``edge_goes_up`` is set.
    """
    value = to_column(value)
    return _first_match_index(
        [value < edge if edge_goes_up else value <= edge for edge in edges], first
    )


def descending_tier(
    value: ColumnOrName, edges: Sequence[float], first: int = 1
) -> Column:
    """Return ``first`` plus the number of edges at or above the value; nulls go to the last tier."""
    value = to_column(value)
    return _first_match_index(
        [value > edge for edge in sorted(edges, reverse=True)], first
    )


def equal_width_bin(
    value: ColumnOrName, low: float, high: float, n_bins: int
) -> Column:
    """Return the 1-based bin number; null if out of range. Bins are left-closed, and the last includes ``high``."""
    value = to_column(value)
    edges = [round(low + (high - low) * i / n_bins, 12) for i in range(1, n_bins)]
    return F.when(
        value.between(low, high), tier(value, edges, first=1, edge_goes_up=True)
    )


def map_values(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up values in a small mapping; unmapped values become null."""
    return F.try_element_at(
        F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair]), value
    )


def one_hot_encode(
    value: ColumnOrName, categories: Iterable, prefix: str
) -> dict[str, Column]:
    """Return one 0/1 column per category. Null and unseen values encode as all zeros, so the schema is fixed."""
    value = to_column(value)
    return {
        f"{prefix}_{category}": to_indicator(value == category)
        for category in categories
    }


def _first_match_index(conditions: Sequence[Column], first: int) -> Column:
    case_expr = F.when(F.lit(False), first)
    for index, condition in enumerate(conditions):
        case_expr = case_expr.when(condition, first + index)
    return case_expr.otherwise(first + len(conditions))
