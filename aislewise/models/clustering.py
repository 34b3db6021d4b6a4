"""K-means and bisecting k-means. MLlib is fitted on deduplicated points, weighted by their counts."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import total, vector
from aislewise.models import warn_unconverged
from aislewise.session import materialize, run_concurrently

_POINTS_PER_TASK = 200_000
_MAX_INIT_ATTEMPTS = 5


def bisecting_kmeans_segments(
    df: DataFrame, features: Sequence[str], num_segments: int, seed: int
) -> DataFrame:
    """Add a zero-based ``segment`` by repeatedly applying 2-means to the segment with the highest SSE.

    MLlib's bisecting k-means splits the segment with the most points, so it fails to separate small, distant clusters.
    """
    points_df, _ = _distinct_points(df, features)
    weight = F.col("copies")
    coordinates = [
        vector_to_array(F.col("features"))[axis] for axis in range(len(features))
    ]
    sse = total(
        F.sum(weight * x * x) - F.pow(F.sum(weight * x), 2) / F.sum(weight)
        for x in coordinates
    )
    points_df, labelled_df = (
        source_df.withColumn("segment", F.lit(0)) for source_df in (points_df, df)
    )
    for new_segment in range(1, num_segments):
        stats_df = points_df.groupBy("segment").agg(
            F.count("*").alias("distinct"), sse.cast("float").alias("spread")
        )
        split_target = (
            stats_df.filter(F.col("distinct") > 1)
            .orderBy(F.desc("spread"), "segment")
            .first()
        )
        if split_target is None:
            break
        in_segment = F.col("segment") == split_target.segment
        model = _fit_kmeans(
            points_df.filter(in_segment), split_target.distinct, 2, seed
        )
        updated_segment = F.when(
            in_segment & (F.col("cluster") == 1), new_segment
        ).otherwise(F.col("segment"))
        points_df = materialize(
            model.transform(points_df)
            .withColumn("segment", updated_segment)
            .drop("cluster")
        )
        labelled_df = (
            _with_cluster(labelled_df, features, model)
            .withColumn("segment", updated_segment)
            .drop("cluster")
        )
    return labelled_df


def kmeans_sweep(
    df: DataFrame, features: Sequence[str], k_values: Sequence[int], seed: int
) -> DataFrame:
    """Return each row once per ``k``, with its ``cluster`` and that clustering's ``inertia``."""
    points_df, num_points = _distinct_points(df, features)

    def assign_clusters(k: int) -> DataFrame:
        if min(k, num_points) < 2:
            return df.withColumns({"cluster": F.lit(0), "k": F.lit(k)})
        return _with_cluster(
            df, features, _fit_kmeans(points_df, num_points, k, seed)
        ).withColumn("k", F.lit(k))

    clustered_df = materialize(
        reduce(
            DataFrame.unionByName,
            run_concurrently(df.sparkSession, assign_clusters, k_values),
        )
    )
    inertia_df = (
        clustered_df.groupBy("k", "cluster")
        .agg(
            (F.count("*") * total(F.var_pop(name) for name in features)).alias("spread")
        )
        .groupBy("k")
        .agg(F.sum("spread").alias("inertia"))
    )
    # Safe to broadcast: there is only one row per k.
    return clustered_df.join(F.broadcast(inertia_df), "k")


def _distinct_points(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the distinct points and their count, partitioned and sorted by value so seeded fits are reproducible."""
    points_df = materialize(
        df.groupBy(vector(features).alias("point")).agg(F.count("*").alias("copies"))
    )
    num_points = points_df.count()
    points_df = points_df.repartition(
        max(1, math.ceil(num_points / _POINTS_PER_TASK)), "point"
    ).sortWithinPartitions("point")
    return (
        materialize(
            points_df.select(
                array_to_vector(F.col("point")).alias("features"), "copies"
            )
        ),
        num_points,
    )


def _fit_kmeans(
    points_df: DataFrame, num_points: int, k: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty.

    With at most ``k`` points, random initialization gives each point its own cluster.
    """
    init_mode = "k-means||" if num_points > k else "random"
    estimator = KMeans(
        k=min(k, num_points),
        initMode=init_mode,
        maxIter=300,
        weightCol="copies",
        predictionCol="cluster",
    )
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = estimator.setSeed(seed + attempt).fit(points_df)
        if all(model.summary.clusterSizes):
            return model
    warn_unconverged("K-means", f"{_MAX_INIT_ATTEMPTS} starts")
    return model


def _with_cluster(
    df: DataFrame, features: Sequence[str], model: KMeansModel
) -> DataFrame:
    return model.transform(
        df.withColumn("features", array_to_vector(vector(features)))
    ).drop("features")
