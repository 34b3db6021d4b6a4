"""Exact k-nearest-neighbour search using equi-joins, for points with highly skewed density.

Candidates are indexed along a Z-order curve, and each run of 16, 256, ... of them gets a bounding box.
A query takes an initial distance bound from the adjacent candidates on the curve, then descends from the
largest runs to individual candidates, pruning boxes beyond that bound. Runs have a fixed length,
so dense regions cost no more than sparse ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.numeric import to_indicator, total
from aislewise.operators import joins
from aislewise.operators.ranking import with_running_totals
from aislewise.operators.reshape import explode_literals
from aislewise.session import materialize, get_parallelism

_RUN_BITS = 4
_CURVE_BITS = 30
_BITS_PER_LOOKUP = 6
_TOLERANCE_FACTOR = 1 + 1e-9


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    axes: Sequence[str],
    k: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``place`` (rank), ``neighbor_id`` and Euclidean ``distance``.

    Ties are broken by the smaller id. All candidates are returned if there are fewer than ``k``.
    ``extra_cols`` must exist in both tables and are returned with the neighbour's values.
    """
    coords = [f"x{i}" for i in range(len(axes))]
    point_cols = [
        F.col(key),
        *[F.col(axis).cast("double").alias(x) for axis, x in zip(axes, coords)],
        *extra_cols,
    ]
    # Among candidates with identical coordinates, only the k smallest ids can ever be returned.
    duplicate_rank = F.row_number().over(Window.partitionBy(*coords).orderBy(key))
    eligible = (
        candidates.select(*point_cols)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k)
        .drop("copy")
    )
    points = eligible.withColumn("is_candidate", F.lit(True)).union(
        queries.select(*point_cols, F.lit(False))
    )
    points = _with_z_order_position(materialize(points), key, coords)
    targets = points.filter("is_candidate").select(
        "position",
        F.col(key).alias("neighbor_id"),
        *[F.col(x).alias(f"at_{x}") for x in coords],
        *extra_cols,
    )
    target_count = targets.count()

    frontier = _with_initial_distance_bounds(
        points.filter(~F.col("is_candidate")), targets, target_count, key, coords, k
    )
    *lower_levels, (top_boxes, top_count) = _build_bounding_box_levels(
        targets, coords, target_count
    )
    frontier = frontier.withColumn("run", explode_literals(range(top_count)))
    frontier = _descend_box_level(
        frontier, top_boxes.withColumn("run", F.col("box")), top_count, key, coords, k
    )
    for boxes, box_count in reversed(lower_levels):
        frontier = _descend_box_level(
            frontier,
            boxes.withColumn("run", F.shiftright("box", _RUN_BITS)),
            box_count,
            key,
            coords,
            k,
        )

    distance_window = Window.partitionBy(key).orderBy("distance", "neighbor_id")
    return (
        _join_search_table(
            frontier,
            targets.withColumn("run", F.shiftright("position", _RUN_BITS)),
            "run",
            target_count,
        )
        .filter(_squared_distance(coords) <= F.col("limit"))
        .withColumn("distance", F.sqrt(_squared_distance(coords)))
        .select(
            key,
            F.row_number().over(distance_window).alias("place"),
            "neighbor_id",
            "distance",
            *extra_cols,
        )
        .filter(F.col("place") <= k)
    )


def _with_z_order_position(
    points: DataFrame, key: str, coords: Sequence[str]
) -> DataFrame:
    """Add ``position``: a candidate's index on the Z-order curve or, for a query, the preceding candidate's index."""
    low, high = points.agg(
        F.min(F.array_min(F.array(*coords))), F.max(F.array_max(F.array(*coords)))
    ).first()
    scale = (2**_CURVE_BITS - 1) / (high - low) if low != high else 0.0
    cells = {
        f"cell_{x}": ((F.col(x) - (low or 0.0)) * scale).cast("bigint") for x in coords
    }
    sort_keys = _z_order_sort_keys(list(cells))
    keyed_df = points.withColumns(cells).withColumns(sort_keys).drop(*cells)
    indexed_df = with_running_totals(
        keyed_df, [], [*sort_keys, key], {"candidates": to_indicator("is_candidate")}
    )
    return materialize(
        indexed_df.select(
            *points.columns, (F.col("candidates_running") - 1).alias("position")
        )
    )


def _z_order_sort_keys(cell_cols: Sequence[str]) -> dict[str, Column]:
    """Build sort keys that interleave the bits of the cell columns, most significant bit first."""
    width = min(_BITS_PER_LOOKUP, 62 // len(cell_cols))
    # Entry n holds the bits of n, spread out so they can be interleaved with those of the other columns.
    spread_bits = [
        sum((n >> bit & 1) << bit * len(cell_cols) for bit in range(width))
        for n in range(2**width)
    ]
    lookup_table = F.lit(spread_bits).cast("array<bigint>")
    return {
        f"curve_{shift}": total(
            F.shiftleft(
                lookup_table[(F.shiftright(cell, shift) % 2**width).cast("int")], i
            )
            for i, cell in enumerate(cell_cols)
        )
        for shift in reversed(range(0, _CURVE_BITS, width))
    }


def _with_initial_distance_bounds(
    queries: DataFrame,
    targets: DataFrame,
    target_count: int,
    key: str,
    coords: Sequence[str],
    k: int,
) -> DataFrame:
    """Add ``limit``, the squared distance from each query to the k-th nearest of its adjacent candidates on the curve."""
    adjacent_position = F.explode(
        F.sequence(F.col("position") - 2 * k, F.col("position") + 2 * k)
    )
    partitioned_df = queries.repartition(get_parallelism(queries.sparkSession), key)
    distances = F.sort_array(F.collect_list(_squared_distance(coords)))
    return (
        _join_search_table(
            partitioned_df.select(key, *coords, adjacent_position.alias("position")),
            targets,
            "position",
            target_count,
        )
        .groupBy(key, *coords)
        .agg(
            (
                F.element_at(distances, F.least(F.lit(k), F.size(distances)))
                * _TOLERANCE_FACTOR
            ).alias("limit")
        )
    )


def _build_bounding_box_levels(
    targets: DataFrame, coords: Sequence[str], count: int
) -> list[tuple[DataFrame, int]]:
    """Build ``(boxes, box count)`` levels bottom-up, until at most ``2**_RUN_BITS`` boxes cover all candidates."""
    boxes = targets.select(
        F.col("position").alias("box"),
        F.lit(1).alias("members"),
        *[
            F.col(f"at_{x}").alias(f"{bound}_{x}")
            for x in coords
            for bound in ("low", "high")
        ],
    )
    levels = []
    while not levels or count > 2**_RUN_BITS:
        count = max(1, math.ceil(count / 2**_RUN_BITS))
        boxes = materialize(
            boxes.groupBy(F.shiftright("box", _RUN_BITS).alias("box")).agg(
                F.sum("members").alias("members"),
                *[F.min(f"low_{x}").alias(f"low_{x}") for x in coords],
                *[F.max(f"high_{x}").alias(f"high_{x}") for x in coords],
            )
        )
        levels.append((boxes, count))
    return levels


def _descend_box_level(
    frontier: DataFrame,
    boxes: DataFrame,
    box_count: int,
    key: str,
    coords: Sequence[str],
    k: int,
) -> DataFrame:
    """Expand each ``run`` into its child boxes within the distance bound, and use them to tighten the bound."""
    gaps = [
        (F.col(f"low_{x}") - F.col(x), F.col(x) - F.col(f"high_{x}")) for x in coords
    ]
    min_sq_distance = total(
        _square(F.greatest(below, above, F.lit(0.0))) for below, above in gaps
    )
    max_sq_distance = total(_square(F.least(below, above)) for below, above in gaps)
    # A box with at least k members guarantees k candidates no farther away than its farthest corner.
    upper_bound = F.when(F.col("members") >= k, max_sq_distance)
    return (
        _join_search_table(frontier, boxes, "run", box_count)
        .filter(min_sq_distance <= F.col("limit"))
        .select(
            key,
            *coords,
            "limit",
            "box",
            min_sq_distance.alias("nearest"),
            upper_bound.alias("reach"),
        )
        .withColumn(
            "limit",
            F.least(
                "limit",
                F.min("reach").over(Window.partitionBy(key)) * _TOLERANCE_FACTOR,
            ),
        )
        .filter(F.col("nearest") <= F.col("limit"))
        .select(key, *coords, "limit", F.col("box").alias("run"))
    )


def _join_search_table(
    frontier: DataFrame, lookup_df: DataFrame, on: str, lookup_row_count: int
) -> DataFrame:
    if (
        lookup_row_count <= joins.BROADCAST_ROWS
        and joins.DimensionTable(lookup_df).is_small
    ):
        return frontier.join(F.broadcast(lookup_df), on)
    return joins.salted_join(materialize(frontier), lookup_df, [on])


def _squared_distance(coords: Sequence[str]) -> Column:
    return total(_square(F.col(x) - F.col(f"at_{x}")) for x in coords)


def _square(value: Column) -> Column:
    return value * value
