"""Seeded sampling, holdout splits and block randomization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName
from aislewise.functions.draws import seeded_hash, random_bucket
from aislewise.functions.numeric import round_for_comparison
from aislewise.functions.tiers import descending_tier, tier
from aislewise.operators.quantiles import quantile_agg, rank_distinct_values
from aislewise.operators.ranking import with_row_number
from aislewise.operators.reshape import stack_columns


def sample_keys(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` distinct keys uniformly, regardless of how many rows each key has."""
    return (
        df.select(key)
        .distinct()
        .orderBy(seeded_hash(key, seed, "sample"), key)
        .limit(sample_size)
    )


def with_stratified_holdout(
    df: DataFrame, key: str, strata: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Add ``held_out``, true for exactly ``fraction`` of each stratum, rounded half up."""
    ranked_df = with_row_number(df, strata, [seeded_hash(key, seed, "holdout"), key])
    holdout_size = F.floor(round_for_comparison(F.col("places") * fraction) + 0.5)
    return ranked_df.select(
        *df.columns, (F.col("place") <= holdout_size).alias("held_out")
    )


def with_decile_tiers(
    df: DataFrame,
    descending_cols: Mapping[str, str],
    ascending_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add tiers 1 to 10 based on exact deciles. Both mappings are from tier column name to measure column name.

    Equal values share a tier, a value on a decile boundary gets the higher-numbered tier, and null gets tier 10.
    """
    measures = {**descending_cols, **(ascending_cols or {})}
    long_df = df.select(
        stack_columns(
            {k: F.col(v).cast("double") for k, v in measures.items()}, "tier", "value"
        )
    )
    deciles = F.array(
        *[round_for_comparison(quantile_agg(decile / 10)) for decile in range(1, 10)]
    )
    edges_by_name = dict(
        rank_distinct_values(long_df, ["tier"], "value")
        .groupBy("tier")
        .agg(deciles)
        .collect()
    )
    tiers = dict.fromkeys(measures, F.lit(10))
    for name, edges in edges_by_name.items():
        value = round_for_comparison(F.col(measures[name]).cast("double"))
        is_ascending = name not in descending_cols
        tiers[name] = (
            tier(value, edges, first=1, edge_goes_up=True)
            if is_ascending
            else descending_tier(value, edges)
        )
    return df.withColumns(tiers)


def block_randomize(
    df: DataFrame, order_by: Sequence[ColumnOrName], block_size: int, seed: int
) -> DataFrame:
    """Sort rows, split them into blocks and select one row uniformly at random from each full block.

    Adds ``place`` and ``block``, both 1-based, and ``picked``. Rows in a trailing partial block are never selected.
    """
    blocks_df = with_row_number(df, [], order_by).withColumn(
        "block", F.expr(f"(place - 1) div {block_size:d} + 1")
    )
    is_selected = (F.col("place") - 1) % block_size == random_bucket(
        "block", block_size, seed, "block"
    )
    return blocks_df.withColumn(
        "picked", is_selected & (F.col("block") * block_size <= F.col("places"))
    ).drop("places")
