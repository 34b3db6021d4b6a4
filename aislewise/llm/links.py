"""Shared helpers for similarity joins: splitting skewed groups into bounded tiles and pre-aggregating edges.

The joins never emit matched pairs. For each ``node`` with an edge, a task emits its number of neighboring rows
and the smallest node reachable within the task, which is enough to compute degrees and connected components.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from aislewise.operators.components import connected_components
from aislewise.operators.joins import lookup
from aislewise.session import materialize, get_parallelism

NODE_SCHEMA = "struct<id: long, content: long>"
EDGE_SUMMARY_SCHEMA = f"node {NODE_SCHEMA}, root {NODE_SCHEMA}, links long"


def make_node_key(id_column: str, content: Column) -> Column:
    """Build a key that sorts by id and uses a content hash to distinguish rows with the same id."""
    return F.struct(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(content).alias("content")
    )


def assign_tiles(
    df: DataFrame,
    load: Column,
    block_load: int,
    is_comparable: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``tile`` and ``side`` so each pair of rows in a ``region`` with comparable ``kind`` is compared in one tile.

    A small region is a single tile. In a larger one, each kind is hash-partitioned into blocks of about
    ``block_load``, and a tile is either a self-join of one block (side 0) or a cross join of two (sides 1 and 2).
    """
    kind_loads_df = df.groupBy("region", "kind").agg(F.sum(load).alias("load"))
    kind_blocks = F.struct("kind", F.ceil(F.col("load") / block_load).alias("blocks"))
    regions_df = kind_loads_df.groupBy("region").agg(
        F.sum("load").alias("load"), F.collect_list(kind_blocks).alias("kinds")
    )
    skewed_df = materialize(
        regions_df.filter(F.col("load") > 2 * block_load).drop("load")
    )

    def make_block_key(kind: Column, block_idx: Column) -> Column:
        return F.struct(kind.alias("kind"), block_idx.alias("number"))

    def list_blocks(entry: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), entry["blocks"] - 1),
            lambda i: make_block_key(entry["kind"], i),
        )

    kind_entry = F.get(
        F.filter("kinds", lambda entry: entry["kind"] == F.col("kind")), 0
    )
    row_block = make_block_key(
        F.col("kind"), F.pmod(F.xxhash64("node"), kind_entry["blocks"])
    )
    partner_block = F.col("partner")
    partner_blocks = F.flatten(
        F.transform(
            F.filter(
                "kinds", lambda entry: is_comparable(F.col("kind"), entry["kind"])
            ),
            list_blocks,
        )
    )
    block_pair = F.when(
        partner_block.isNotNull(),
        F.array(
            F.least(row_block, partner_block), F.greatest(row_block, partner_block)
        ),
    )
    side = (
        F.when(row_block < partner_block, 1)
        .when(row_block > partner_block, 2)
        .otherwise(0)
    )
    replicated_df = lookup(df, skewed_df, ["region"], "left").withColumn(
        "partner", F.explode_outer(partner_blocks)
    )
    return replicated_df.select(
        *df.columns, F.xxhash64("region", block_pair).alias("tile"), side.alias("side")
    )


def group_by_tile(tiles_df: DataFrame) -> GroupedData:
    """Group by tile, repartitioning to use all cores because Spark would otherwise coalesce the small partitions."""
    return tiles_df.repartition(get_parallelism(tiles_df.sparkSession), "tile").groupBy(
        "tile"
    )


def tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a boolean matrix of the row pairs to compare in this tile."""
    sides = tile["side"].to_numpy().astype(np.uint8)
    mask = (sides[:, None] & sides) == 0
    np.fill_diagonal(mask, False)
    return mask


def summarize_tile_edges(tile: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Reduce a tile's symmetric adjacency matrix to each node's component root and degree, weighted by ``copies``."""
    nodes = tile["node"].combine_chunks()
    degrees = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy())
    sort_order = np.lexsort([nodes.field("content"), nodes.field("id")])
    connected = sort_order[degrees[sort_order] > 0]
    roots = np.full(len(tile), -1)
    for root in connected.tolist():
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return pa.table(
        {
            "node": nodes.take(connected),
            "root": nodes.take(roots[connected]),
            "links": degrees[connected],
        }
    )


def summarize_clique_edges(members_df: DataFrame, clique_col: str) -> DataFrame:
    """Summarize the edges of groups that form cliques because all nodes are within half the radius of one center."""
    members_df = members_df.select(clique_col, "node", "copies")
    totals_df = materialize(
        members_df.groupBy(clique_col).agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    return lookup(members_df, totals_df, [clique_col]).select(
        "node", "root", (F.col("total") - F.col("copies")).alias("links")
    )


def with_connected_components(
    df: DataFrame, nodes_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component`` to each row. ``nodes_df`` holds one representative node per ``digest``."""
    summaries_df = materialize(summaries_df)
    components_df = connected_components(
        summaries_df.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    duplicate_links_df = nodes_df.select(
        "node",
        "digest",
        (F.col("copies") - 1).alias("links"),
        F.col("node").alias("component"),
    )
    combined_df = duplicate_links_df.unionByName(
        summaries_df.drop("root"), True
    ).unionByName(components_df, True)
    node_stats_df = combined_df.groupBy("node").agg(
        F.max("digest").alias("digest"),
        F.sum("links").alias("n_links"),
        F.min("component").alias("component"),
    )
    joined_df = lookup(
        df,
        materialize(node_stats_df.filter("n_links > 0").drop("node")),
        ["digest"],
        "left",
    )
    return joined_df.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component": F.coalesce("component", "node"),
        }
    )
