"""Store segmentation and clustering by wage pressure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.draws import DEFAULT_SEED
from aislewise.functions.text import normalize_zip5
from aislewise.models.clustering import bisecting_kmeans_segments, kmeans_sweep
from aislewise.operators.dbscan import dbscan
from aislewise.operators.density import dbscan_2d
from aislewise.operators.reshape import complete_grid, stack_columns
from aislewise.operators.series import sum_over_group
from aislewise.plans.stores.pressure import (
    MEASURES,
    SNAPSHOT_DATES,
    store_wage_pressure,
)
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table

WORSENING_THRESHOLD = 1
# Keeps points exactly on the radius from being excluded by floating-point error.
_RADIUS_TOLERANCE = 1e-9


def pivot_store_measures(pressure_df: DataFrame, *value_cols: str) -> DataFrame:
    """Pivot to one row per store, with a ``<measure>_<column>`` column for each measure and value column."""
    pivot_exprs = [
        F.max(F.when(F.col("measure") == measure, F.col(column))).alias(
            f"{measure}_{column}"
        )
        for column in value_cols
        for measure in MEASURES
    ]
    return materialize(pressure_df.groupBy("store_id").agg(*pivot_exprs))


def build_pressure_segments(
    pressure_df: DataFrame, measures: Sequence[str], num_segments: int, seed: int
) -> DataFrame:
    """Pivot pressure, trend and latest score per store, and assign a ``segment`` by pressure on ``measures``."""
    features_df = pivot_store_measures(
        pressure_df.withColumnRenamed(f"score_{len(SNAPSHOT_DATES)}", "score"),
        "pressure",
        "trend",
        "score",
    )
    return bisecting_kmeans_segments(
        features_df, [f"{measure}_pressure" for measure in measures], num_segments, seed
    )


def store_pressure_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: tuple[str, ...] = MEASURES,
    num_segments: int = 7,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Segment stores by wage pressure. Writes ``store_segments`` with the latest scores and postal codes."""
    zip_codes_df = read_table(spark, data_dir, "stores").select(
        "store_id", normalize_zip5("postal_code").alias("zip")
    )
    segments_df = zip_codes_df.join(
        build_pressure_segments(
            store_wage_pressure(spark, data_dir), measures, num_segments, seed
        ),
        "store_id",
    )
    export_df = segments_df.select(
        "store_id", "zip", "segment", *[f"{measure}_score" for measure in MEASURES]
    )
    Outputs(spark, out_dir).write_csv("store_segments", export_df)
    return segments_df.select("store_id", "zip", "segment")


def store_segment_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: tuple[str, ...] = MEASURES,
    num_segments: int = 7,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the share of stores with a worsening trend per segment and measure. Writes ``segment_profile``."""
    profile_df = (
        build_pressure_segments(
            store_wage_pressure(spark, data_dir), measures, num_segments, seed
        )
        .select(
            "segment",
            stack_columns(
                {measure: f"{measure}_trend" for measure in MEASURES},
                "measure",
                "trend",
            ),
        )
        .groupBy("segment", "measure")
        .agg(
            F.count("*").alias("stores"),
            F.count_if(F.col("trend") > WORSENING_THRESHOLD).alias("worsening"),
        )
        .select(
            "segment",
            "measure",
            sum_over_group("stores", "measure").alias("all_stores"),
            sum_over_group("worsening", "measure").alias("all_worsening"),
            "stores",
            "worsening",
            (F.col("worsening") / F.col("stores")).alias("share"),
        )
    )
    outputs = Outputs(spark, out_dir)
    outputs.write_csv("segment_profile", profile_df)
    return outputs.read_table("segment_profile")


def store_kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    k_values: tuple[int, ...] = (2, 3, 4, 5),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means on store score trends and return the cluster assignments and inertia for each k."""
    features_df = pivot_store_measures(store_wage_pressure(spark, data_dir), "trend")
    return kmeans_sweep(features_df, features_df.columns[1:], k_values, seed).select(
        "k", "store_id", "cluster", "inertia"
    )


def store_density_clusters(
    spark: SparkSession,
    data_dir: str,
    radius_tenths: tuple[int, ...] = tuple(range(2, 10)),
    min_stores: int = 10,
) -> DataFrame:
    """Run DBSCAN on staffing and turnover pressure to find store clusters and outliers at each radius."""
    features_df = pivot_store_measures(store_wage_pressure(spark, data_dir), "pressure")
    radii = {tenths: tenths / 10 + _RADIUS_TOLERANCE for tenths in radius_tenths}
    clusters_df = dbscan_2d(
        features_df,
        "store_id",
        "staffing_pressure",
        "turnover_pressure",
        radii,
        min_stores,
    )
    return clusters_df.withColumnRenamed("setting", "radius_tenths")


def store_trend_density_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius_tenths: tuple[int, ...] = (*range(2, 11), 20, 40, 80),
    min_stores: int = 10,
) -> DataFrame:
    """Run DBSCAN on the trends of all eight measures to find store clusters and outliers at each radius.

    Writes ``trend_cluster_counts`` with the number of clusters and outliers per radius.
    """
    features_df = pivot_store_measures(store_wage_pressure(spark, data_dir), "trend")
    radii = {tenths: tenths / 10 + _RADIUS_TOLERANCE for tenths in radius_tenths}
    dbscan_df = dbscan(
        features_df, "store_id", features_df.columns[1:], radii, min_stores
    )
    clusters_df = dbscan_df.withColumnRenamed("setting", "radius_tenths")
    counts_df = clusters_df.groupBy("radius_tenths").agg(
        F.count_if(F.col("store_id") == F.col("cluster_id")).alias("clusters"),
        F.count_if(F.col("role") == "noise").alias("outliers"),
    )
    Outputs(spark, out_dir).write_csv(
        "trend_cluster_counts",
        complete_grid(counts_df, {"radius_tenths": radii}).fillna(0),
    )
    return clusters_df
