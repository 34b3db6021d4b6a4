"""SHA-256 digests of texts that are split across rows because they may be too large for a single row."""

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema


def digest_ordered_parts(
    parts_df: DataFrame,
    key_col: str,
    order_col: str,
    text_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return, per key, the hex digest of each text column concatenated in ``order_col`` order and the sum of each count column.

    Partial SHA-256 digests cannot be merged, so all parts of a key are streamed through a single task,
    one batch at a time. Null keys form their own group, null texts are treated as empty, and null
    counts as 0.
    """
    schema = parts_df.select(
        key_col, *text_cols, *[F.col(name).cast("long") for name in count_cols]
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, parts in groupby(rows, itemgetter(key_col)):
            hashers, totals = {name: hashlib.sha256() for name in text_cols}, Counter()
            for part in parts:
                totals.update({name: part[name] or 0 for name in count_cols})
                for name, hasher in hashers.items():
                    hasher.update(part[name] or b"")
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key_col: key, **digests, **totals}], arrow_schema
            )

    binary_df = parts_df.select(
        key_col,
        order_col,
        *[F.col(name).cast("binary") for name in text_cols],
        *count_cols
    )
    return (
        binary_df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInArrow(digest_partition, schema)
    )
