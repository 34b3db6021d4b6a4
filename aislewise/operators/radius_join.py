"""An exact self-join by Euclidean distance, in any number of dimensions.

Oversized cells are recursively split at their mean along their widest axes, as in a k-d tree. Cell pairs are
refined after each split and pruned as soon as their bounding boxes are too far apart (Gray and Moore 2000).
Each remaining pair is a tile of bounded size, which one task aggregates without emitting its point pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import total
from aislewise.operators.joins import lookup
from aislewise.session import materialize, get_parallelism

_MAX_PARTITION_AXES = 4


class RadiusJoin:
    """Partitions distinct points into tiles so that each pair at most ``radius`` apart is compared exactly once.

    ``points`` is the input DataFrame with a ``cell`` column added. Its ``point`` column is an array of finite numbers.
    """

    def __init__(
        self, points: DataFrame, dimensions: int, radius: float, cell_points: int = 512
    ):
        self._axes = range(dimensions)
        self._radius = radius
        self.points = materialize(
            points.withColumns(
                dict.fromkeys(("parent", "cell"), F.lit(0).cast("bigint"))
            )
        )
        cells = self._cells()
        pairs = cells.select("cell", F.col("cell").alias("partner"))
        needs_split = (F.col("size") > cell_points) & (F.col("low") != F.col("high"))
        while not cells.filter(needs_split).isEmpty():
            joined_df = lookup(
                self.points, cells.filter(needs_split).drop("parent"), ["cell"], "left"
            )
            child_id = F.when(
                needs_split, F.xxhash64("cell", self._sides(cell_points))
            ).otherwise(F.col("cell"))
            self.points = materialize(
                joined_df.select(
                    *points.columns,
                    F.col("cell").alias("parent"),
                    child_id.alias("cell")
                )
            )
            cells = self._cells()
            pairs = materialize(self._refined(pairs, cells))
        self._partners = materialize(
            pairs.join(
                cells.select(F.col("cell").alias("partner"), "low", "high"), "partner"
            )
        )

    def summarize(
        self,
        points: DataFrame,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each tile's rows and squared distance matrix; ``points`` may have additional columns.

        The distance is infinite for pairs that belong to another tile. Each row is also paired with itself once.
        """

        def process_tile(tile: pa.Table) -> pa.Table:
            coordinates = (
                tile["point"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(tile), -1)
            )
            cell = tile["cell"].to_numpy()
            partner = tile["partner"].to_numpy()
            left_idx = np.flatnonzero(cell == cell[0])
            right_idx = np.flatnonzero(cell == partner[0])
            pairwise = sum(
                (axis[left_idx, None] - axis[right_idx]) ** 2 for axis in coordinates.T
            )
            distances = np.full((len(tile), len(tile)), np.inf)
            (
                distances[np.ix_(left_idx, right_idx)],
                distances[np.ix_(right_idx, left_idx)],
            ) = (pairwise, pairwise.T)
            return func(tile, distances)

        tile_keys = {
            "first": F.least("cell", "partner"),
            "second": F.greatest("cell", "partner"),
        }
        replicated_df = lookup(points, self._partners, ["cell"]).filter(
            self._within_reach("point", "point", "low", "high")
        )
        tiles = (
            replicated_df.drop("low", "high")
            .withColumns(tile_keys)
            .repartition(get_parallelism(points.sparkSession), *tile_keys)
        )
        return tiles.groupBy(*tile_keys).applyInArrow(process_tile, schema)

    def _cells(self) -> DataFrame:
        agg_funcs = {"low": F.min, "high": F.max, "mean": F.avg}
        coordinates = [F.col("point")[axis] for axis in self._axes]
        cell_stats = [
            F.array(*map(agg_func, coordinates)).alias(name)
            for name, agg_func in agg_funcs.items()
        ]
        return materialize(
            self.points.groupBy("parent", "cell").agg(
                F.count("*").alias("size"), *cell_stats
            )
        )

    def _sides(self, cell_points: int) -> Column:
        """Return a point's side on each split axis. The min and max are separated however the mean is rounded."""
        low = F.col("low")
        high = F.col("high")
        point = F.col("point")
        widths = F.array(
            *[
                F.struct((low[i] - high[i]).alias("rank"), F.lit(i).alias("axis"))
                for i in self._axes
            ]
        )
        num_splits = F.least(
            F.ceil(F.log2(F.col("size") / cell_points)), F.lit(_MAX_PARTITION_AXES)
        ).cast("int")
        return F.transform(
            F.slice(F.sort_array(widths)["axis"], 1, num_splits),
            lambda i: (point[i] == high[i])
            | (point[i] > F.greatest(F.col("mean")[i], low[i])),
        )

    def _refined(self, pairs: DataFrame, cells: DataFrame) -> DataFrame:
        """Return the pairs of child cells whose bounding boxes are still within the radius of each other."""
        children = cells.select("parent", "cell", "low", "high")
        return (
            pairs.toDF("ours", "theirs")
            .join(children.toDF("ours", "cell", "low", "high"), "ours")
            .join(
                children.toDF("theirs", "partner", "partner_low", "partner_high"),
                "theirs",
            )
            .filter(self._within_reach("low", "high", "partner_low", "partner_high"))
            .select("cell", "partner")
        )

    def _within_reach(self, *corners: str) -> Column:
        low, high, other_low, other_high = map(F.col, corners)
        gaps = [
            F.greatest(low[i] - other_high[i], other_low[i] - high[i], F.lit(0.0))
            for i in self._axes
        ]
        return total(gap * gap for gap in gaps) <= self._radius**2
