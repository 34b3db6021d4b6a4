"""Distributed array aggregations that compute the models' sufficient statistics."""

import io
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName
from aislewise.functions.numeric import vector
from aislewise.session import cached, materialize, get_parallelism

BlockAggregator = Callable[[np.ndarray], np.ndarray]
AggregationPass = Callable[[BlockAggregator], np.ndarray]

_BLOCK_ROWS = 2048
_FAN_IN = 32
_MAX_COLLECTED_PER_KEY = 4
_KEYED_SUMS_SCHEMA = "name string, part binary"


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


@contextmanager
def repeated_passes(frame: DataFrame, row: Column) -> Iterator[AggregationPass]:
    """Cache one numeric array per row of a non-empty DataFrame, and yield a function that runs an aggregation pass.

    A pass applies a function to blocks of rows on the executors and returns the sum of the resulting
    arrays. Partial sums are merged by tree aggregation, so no process receives more than a few of them.
    """
    packed_df = materialize(frame.select(row.alias("row")))
    num_partitions = packed_df.rdd.getNumPartitions()
    if num_partitions < get_parallelism(frame.sparkSession):
        num_partitions = max(
            1,
            min(
                get_parallelism(frame.sparkSession),
                math.ceil(packed_df.count() / _BLOCK_ROWS),
            ),
        )
        packed_df = packed_df.repartition(num_partitions)

    def run_pass(aggregate_block: BlockAggregator) -> np.ndarray:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (as_matrix(batch["row"]) for batch in batches if batch.num_rows)
            blocks = (
                m[offset : offset + _BLOCK_ROWS]
                for m in matrices
                for offset in range(0, len(m), _BLOCK_ROWS)
            )
            return _serialize_total(map(aggregate_block, blocks))

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_total(
                _deserialize_array(payload.as_py())
                for batch in batches
                for payload in batch["total"]
            )

        partials_df = packed_df.mapInArrow(aggregate_partition, "total binary")
        num_partials = num_partitions
        while num_partials > _FAN_IN:
            num_partials = math.ceil(num_partials / _FAN_IN)
            partials_df = partials_df.repartition(num_partials).mapInArrow(
                merge_partials, "total binary"
            )
        return sum(
            _deserialize_array(partial.total) for partial in partials_df.collect()
        )

    with cached(packed_df):
        yield run_pass


def repeated_weighted_passes(
    frame: DataFrame, columns: Iterable[ColumnOrName]
) -> AbstractContextManager[AggregationPass]:
    """Set up ``repeated_passes`` over the distinct rows of ``columns``, each prefixed with its count.

    Tiers, flags and whole days have low cardinality, so the cost of a pass stops growing with the table.
    """
    distinct_df = frame.groupBy(vector(columns).alias("values")).agg(
        F.count("*").cast("double").alias("copies")
    )
    return repeated_passes(distinct_df, F.array_prepend("values", F.col("copies")))


def sum_matrices_by_key[K: Hashable](
    frame: DataFrame,
    num_partitions: int,
    aggregate_batch: Callable[[pa.RecordBatch], Iterable[tuple[K, np.ndarray]]],
) -> Iterator[tuple[K, np.ndarray]]:
    """Sum by key, in one pass, the matrices that ``aggregate_batch`` produces for each record batch.

    A matrix column whose first entry is 0 must be all zeros, and is not serialized. With many partitions,
    partial sums are merged on the executors first, so the driver collects only a few per key.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for key, matrix in chain.from_iterable(map(aggregate_batch, batches)):
            sums[key] = sums[key] + matrix if key in sums else matrix
        return _serialize_sparse_sums(sums.items())

    partials_df = frame.mapInArrow(aggregate_partition, _KEYED_SUMS_SCHEMA)
    while num_partitions > _MAX_COLLECTED_PER_KEY:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partials_df = (
            partials_df.withColumn(
                "branch", F.pmod(F.xxhash64("part"), F.lit(num_partitions))
            )
            .repartition(
                frame.sparkSession.sparkContext.defaultParallelism, "name", "branch"
            )
            .sortWithinPartitions("name")
            .mapInArrow(
                lambda batches: _serialize_sparse_sums(_merge_sparse_sums(batches)),
                _KEYED_SUMS_SCHEMA,
            )
        )
    return _merge_sparse_sums(partials_df.toArrow().sort_by("name").to_batches())


def compute_cross_products(
    frame: DataFrame, keys: Sequence[str], features: Column, label: Column
) -> DataFrame:
    """Compute, per group, the flattened matrix ``moments`` = Z'Z, where Z = [1, features, label].

    ``label_varies`` is true if the group has at least two distinct labels. Each task pre-aggregates its
    own rows, so a large group shuffles one matrix per task.
    """
    row = F.concat(F.array(F.lit(1.0)), features, F.array(label.cast("double")))
    sorted_df = frame.select(*keys, row.alias("row")).sortWithinPartitions(*keys)

    def aggregate_sorted_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = as_matrix(batch["row"])
            group_keys = batch.select(keys)
            group_starts = np.flatnonzero(
                ~group_keys.to_pandas(integer_object_nulls=True).duplicated()
            )
            moments = [
                (group.T @ group).ravel()
                for group in np.split(matrix, group_starts[1:])
            ]
            min_labels = np.minimum.reduceat(matrix[:, -1], group_starts)
            max_labels = np.maximum.reduceat(matrix[:, -1], group_starts)
            columns = [
                *group_keys.take(group_starts).columns,
                pa.array(moments),
                pa.array(min_labels),
                pa.array(max_labels),
            ]
            yield pa.record_batch(columns, names=[*keys, "moments", "low", "high"])

    schema = f"{frame.select(*keys).schema.toNullable().toDDL()}, moments array<double>, low double, high double"
    return (
        sorted_df.mapInArrow(aggregate_sorted_groups, schema)
        .groupBy(*keys)
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("moments")))).alias(
                "moments"
            ),
            (F.min("low") < F.max("high")).alias("label_varies"),
        )
    )


def to_square_matrices(flattened: np.ndarray) -> np.ndarray:
    """Reshape a batch of flattened ``moments`` into square matrices."""
    size = math.isqrt(flattened.shape[-1])
    return flattened.reshape(*flattened.shape[:-1], size, size)


def _serialize_sparse_sums(
    sums: Iterable[tuple[Hashable, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    names, payloads = [], []
    for key, matrix in sums:
        nonzero_mask = matrix[0] != 0
        names.append(repr(key))
        payloads.append(
            pickle.dumps(
                (
                    key,
                    matrix.shape,
                    np.packbits(nonzero_mask),
                    matrix.take(np.flatnonzero(nonzero_mask), 1),
                )
            )
        )
    if names:
        yield pa.record_batch({"name": names, "part": payloads})


def _merge_sparse_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Hashable, np.ndarray]]:
    """Sum the output of ``_serialize_sparse_sums`` by key. The input must be sorted by ``name``."""
    partials = (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["part"]
    )
    for (key, shape), key_partials in groupby(partials, itemgetter(0, 1)):
        total = np.zeros(shape)
        for _, _, packed_mask, values in key_partials:
            columns = np.flatnonzero(np.unpackbits(packed_mask).view(bool))
            for row, row_values in zip(total, values):
                row[columns] += row_values
        yield key, total


def _serialize_total(partials: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    buffer = io.BytesIO()
    np.save(buffer, sum(partials))
    yield pa.record_batch({"total": [buffer.getvalue()]})


def _deserialize_array(payload: bytes) -> np.ndarray:
    return np.load(io.BytesIO(payload))
