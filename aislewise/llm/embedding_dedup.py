"""Near-duplicate detection for embeddings, using binary codes for candidates and full vectors for verification.

Bit-sampling LSH assigns the codes to buckets in several hash tables, so only codes are shuffled at this
stage. Within each bucket, confidence bounds on the estimated cosine similarity prune nearly all pairs.
Full vectors are joined back only for rows that still have a candidate pair, and exact similarity is
computed only for those pairs.

Embeddings often share a common direction, which would skew the buckets. Codes therefore quantize each
vector's residual from the mean, and the residual norm is stored as a third correction factor.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import finite
from aislewise.llm.arrays import RaggedArray
from aislewise.llm.binary_codes import (
    BinaryQuantizer,
    select_lsh_bits,
    buckets,
    residual_threshold,
    compute_residuals,
)
from aislewise.llm.links import (
    NODE_SCHEMA,
    EDGE_SUMMARY_SCHEMA,
    group_by_tile,
    summarize_clique_edges,
    tile_pair_mask,
    summarize_tile_edges,
    make_node_key,
    with_connected_components,
    assign_tiles,
)
from aislewise.session import materialize

_CENTROID_SAMPLE_SIZE = 2048
_SAMPLES_PER_CENTROID = 4
_SAMPLES_PER_ORIGIN = 256
_PAIR_BATCH_SIZE = 1 << 13
_QUANTIZED_SCHEMA = (
    f"node {NODE_SCHEMA}, dimension int, code binary, factors array<float>, kind long"
)


def find_embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    confidence: float = 3.5,
    bucket_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    Matched pairs always have a cosine similarity of at least ``threshold`` in double precision. A pair
    exactly at the threshold shares a bucket with probability ``recall`` (higher for more similar pairs),
    and is then pruned only if its similarity is underestimated by ``confidence`` standard errors. The mean
    is fitted on a sample of 2,048 vectors; the 1% of vectors closest to it are less likely to share a
    bucket with their matches.

    Vectors that are null, empty, all zeros or contain a null or non-finite value never match, nor do rows
    with a null id. Vectors of different dimensions never match each other. Each row counts as a separate
    vector, so duplicate rows match each other. Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "Expected a threshold above 0 and at most 1, and a recall between 0 and 1"
        )
    hashed_df = _with_digests(embeddings)
    duplicate_groups = hashed_df.filter("digest is not null").groupBy("digest")
    nodes_df = materialize(
        duplicate_groups.agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    sample = (
        nodes_df.orderBy(F.xxhash64("node", F.lit(seed)))
        .limit(_CENTROID_SAMPLE_SIZE)
        .select("vector")
        .toArrow()["vector"]
    )
    origins, bucket_cosine = fit_origins(sample, threshold)
    lsh_bits = select_lsh_bits(
        nodes_df.count(), bucket_rows, bucket_cosine, recall, seed
    )
    edge_summaries_df = _find_similarity_edges(
        nodes_df.drop("digest"),
        sample,
        origins,
        lsh_bits,
        threshold,
        confidence,
        4 * bucket_rows,
        seed,
    )
    vec_id = F.col("node.id")
    component_id = F.col("component.id")
    return with_connected_components(
        hashed_df.drop("vector"), nodes_df, edge_summaries_df
    ).select(
        vec_id.alias("vec_id"),
        "n_links",
        component_id.alias("component_id"),
        vec_id.eqNullSafe(component_id).alias("kept"),
    )


def fit_origins(
    sample: pa.Array | pa.ChunkedArray, threshold: float
) -> tuple[dict[int, np.ndarray], float]:
    """Return the residual origin for each dimension, and the cosine threshold for the residuals of matching vectors.

    Each origin is the mean scaled by the factor that best separates the codes of matching and unrelated pairs.
    Vectors with a match in the sample are excluded, so that a large near-duplicate cluster does not bias it.
    """

    def evaluate_origin(
        unit_vectors: np.ndarray, origin: np.ndarray
    ) -> tuple[float, float]:
        """Return the LSH exponent rho (table count grows as n**rho) and the residual cosine threshold for matches."""
        directions, norms = compute_residuals(unit_vectors, origin)
        match_cosine = residual_threshold(threshold, *np.quantile(norms, [0.01, 0.01]))
        unrelated_cosine = np.median(
            np.einsum("ij,ij->i", directions[1:], directions[:-1])
        )
        log_collision_probs = np.log1p(
            -np.arccos(np.clip([match_cosine, unrelated_cosine], -0.999, 0.999))
            / math.pi
        )
        return log_collision_probs[0] / log_collision_probs[1], float(match_cosine)

    origins, cosines = {}, [threshold]
    for dimension, _, vectors in _group_by_dimension(sample):
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        unit_vectors = unit_vectors[
            (unit_vectors @ unit_vectors.T >= threshold).sum(axis=1) <= 1
        ]
        if len(unit_vectors) >= _SAMPLES_PER_ORIGIN:
            origins[dimension] = min(
                np.outer([0, 0.5, 0.8, 0.99], unit_vectors.mean(axis=0)),
                key=partial(evaluate_origin, unit_vectors),
            )
            cosines.append(evaluate_origin(unit_vectors, origins[dimension])[1])
    return origins, min(cosines)


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return each row's ``node``, ``vector`` and a ``digest`` for exact deduplication (null for invalid rows)."""
    is_finite = F.forall("embedding", lambda x: finite(x).isNotNull())
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.array(*[F.xxhash64(F.lit(salt), "embedding") for salt in range(2)])
    return embeddings.select(
        make_node_key("vec_id", F.col("embedding")).alias("node"),
        F.col("embedding").alias("vector"),
        F.when(is_valid, digest).alias("digest"),
    )


def _find_similarity_edges(
    nodes_df: DataFrame,
    sample: pa.ChunkedArray,
    origins: dict[int, np.ndarray],
    lsh_bits: np.ndarray,
    threshold: float,
    confidence: float,
    block_rows: int,
    seed: int,
) -> DataFrame:
    spark = nodes_df.sparkSession
    # Vectors within half the threshold angle of a centroid form a clique, so dense clusters skip pairwise comparison.
    clique_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    broadcast_state = spark.sparkContext.broadcast(
        {"centres": _find_dense_centroids(sample, clique_cosine)}
    )

    def get_quantizer(dimension: int) -> BinaryQuantizer:
        if dimension not in broadcast_state.value:
            broadcast_state.value[dimension] = BinaryQuantizer(dimension, seed)
        return broadcast_state.value[dimension]

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension, row_idx, vectors in _group_by_dimension(batch["vector"]):
                unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                directions, norms = compute_residuals(
                    unit_vectors, origins.get(dimension, 0.0)
                )
                codes, factors = get_quantizer(dimension).encode(directions)
                centroids = broadcast_state.value["centres"].get(
                    dimension, np.zeros((1, dimension))
                )
                centroid_idx = (unit_vectors @ centroids.T >= clique_cosine).argmax(
                    axis=1
                )
                yield pa.record_batch(
                    {
                        "node": batch["node"].take(row_idx),
                        "dimension": np.full(len(row_idx), dimension, np.int32),
                        "code": pa.array(map(bytes, codes), pa.binary()),
                        "factors": pa.array(
                            list(np.c_[factors, norms].astype(np.float32))
                        ),
                        "kind": np.where(
                            centroid_idx,
                            dimension * _CENTROID_SAMPLE_SIZE + centroid_idx,
                            0,
                        ),
                        "buckets": pa.array(list(buckets(codes, lsh_bits))),
                    }
                )

    def build_candidate_mask(tile: pa.Table) -> np.ndarray:
        codes = RaggedArray.of_texts(tile["code"].combine_chunks()).values.reshape(
            len(tile), -1
        )
        factors, norms = np.hsplit(
            RaggedArray.of_lists(tile["factors"]).values.reshape(-1, 3), [2]
        )
        clique_ids = tile["kind"].to_numpy()
        pair_thresholds = residual_threshold(threshold, norms, norms.T)
        mask = get_quantizer(tile["dimension"][0].as_py()).undecided(
            codes, factors, pair_thresholds, confidence
        )
        mask &= tile_pair_mask(tile) & (
            (clique_ids[:, None] != clique_ids) | (clique_ids == 0)
        )
        # Deduplicate pairs across hash tables by keeping each only in the first table where it collides.
        for earlier_buckets in buckets(codes, lsh_bits[: tile["table"][0].as_py()]).T:
            mask &= earlier_buckets[:, None] != earlier_buckets
        return mask

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.filter(build_candidate_mask(tile).any(axis=1))

    def verify_candidates(tile: pa.Table) -> pa.Table:
        ((_, _, vectors),) = _group_by_dimension(tile["vector"])
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        pairs = np.argwhere(np.triu(build_candidate_mask(tile)))
        adjacency = np.zeros((len(tile), len(tile)), bool)
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            a, b = pairs[start : start + _PAIR_BATCH_SIZE].T
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / np.sqrt(
                squared_norms[a] * squared_norms[b]
            )
            adjacency[a, b] = adjacency[b, a] = cosines >= threshold
        return summarize_tile_edges(tile, adjacency)

    quantized_df = materialize(
        nodes_df.mapInArrow(
            quantize_batches, f"{_QUANTIZED_SCHEMA}, buckets array<long>"
        )
    )
    bucketed_df = quantized_df.select(
        "*", F.posexplode("buckets").alias("table", "bucket")
    )
    bucketed_df = bucketed_df.withColumn(
        "region", F.xxhash64("dimension", "table", "bucket")
    ).drop("buckets", "bucket")
    tiles_df = assign_tiles(
        bucketed_df,
        F.lit(1),
        block_rows,
        lambda kind, other_kind: (kind != other_kind) | (kind == 0),
    ).drop("region")
    candidates_df = group_by_tile(tiles_df).applyInArrow(
        filter_candidates, f"{_QUANTIZED_SCHEMA}, table int, tile long, side int"
    )
    edge_summaries_df = group_by_tile(
        candidates_df.join(nodes_df, "node")
    ).applyInArrow(verify_candidates, EDGE_SUMMARY_SCHEMA)
    return edge_summaries_df.unionByName(
        summarize_clique_edges(
            quantized_df.filter("kind != 0").join(nodes_df, "node"), "kind"
        )
    )


def _find_dense_centroids(
    sample: pa.ChunkedArray, clique_cosine: float
) -> dict[int, np.ndarray]:
    """Return, per dimension, a zero sentinel row followed by the centroids of dense clusters in a fixed-size sample."""
    centroids_by_dimension = {}
    for dimension, _, vectors in _group_by_dimension(sample):
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        adjacency = unit_vectors @ unit_vectors.T >= 2 * clique_cosine**2 - 1
        centroids = [np.zeros(dimension)]
        while (
            cluster_mask := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _SAMPLES_PER_CENTROID:
            cluster_sum = unit_vectors[cluster_mask].sum(axis=0)
            centroids.append(cluster_sum / np.linalg.norm(cluster_sum))
            adjacency[cluster_mask] = adjacency[:, cluster_mask] = False
        centroids_by_dimension[dimension] = np.stack(centroids)
    return centroids_by_dimension


def _group_by_dimension(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each dimension with its row indices and float64 vectors, scaled by a power of two to avoid overflow when squared."""
    vectors = RaggedArray.of_lists(column)
    for dimension in np.unique(vectors.lengths).tolist():
        row_idx = np.flatnonzero(vectors.lengths == dimension)
        matrix = vectors.take(row_idx).values.reshape(-1, dimension).astype(np.float64)
        yield dimension, row_idx, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
