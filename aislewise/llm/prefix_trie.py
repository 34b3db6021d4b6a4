"""Build a prefix trie over conversation turns to find shared prefixes and the tokens saved by sharing them.

Turns are hashed before any shuffle. Conversations are then sorted, which gives the trie's depth-first order,
and split into shards by size. A shard boundary may fall between identical conversations.

Long conversations are also split by depth into *layers*. The first step of a layer's path, its *stem*, is a hash
of all earlier turns, so each layer is an independent forest whose totals are rolled up into the previous layer.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.llm.arrays import RaggedArray, iter_row_ranges
from aislewise.llm.tables import sanitize_text
from aislewise.llm.trie_shards import (
    NODE_SCHEMA,
    SHARD_NODE_SCHEMA,
    STEP_DTYPE,
    TOTAL_COLUMNS,
    merge_spine_node,
    build_shard_nodes,
)
from aislewise.operators.joins import lookup
from aislewise.operators.ranking import with_row_number
from aislewise.session import materialize, materialize_and_release, get_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SEGMENT_KEYS = ["conv_id", "layer"]
_DESCENDANT_DEFAULTS = {
    "continues": False,
    "more_children": 0,
    "more_leaves": 0,
    "more_saved": 0,
}


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    layer_turns: int = 256,
    shard_turns: int = 1 << 16,
) -> DataFrame:
    """Return one row per distinct prefix of turns (role and text), including the empty prefix.

    A node's members are the conversations that start with its prefix, and ``n_convs`` counts them. A node is
    identified by its ``depth`` and its smallest member, ``conv_id``; ``parent_conv_id`` identifies its parent.
    ``n_leaves`` counts the leaves of its subtree. ``saved_tokens`` is the sum of ``word count * (n_convs - 1)``
    over that subtree. ``ends_sha256`` hashes the sorted, comma-joined ids of the members that end at the node.

    ``conversations`` may supply additional ids; those without turns are members of the root only. Turns are
    ordered by ``turn`` with nulls first, and ties are broken by a hash of role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and long texts are not truncated. Rows with a null
    ``conv_id`` are skipped. The result is empty if there are no conversations. Other columns are ignored.
    """
    segments = materialize_and_release(
        _build_segments(turns, conversations, layer_turns)
    )
    with_stems = segments.join(
        _compute_prefix_hashes(segments, layer_turns), _SEGMENT_KEYS, "left"
    )
    path = F.unhex(
        F.concat(
            F.rpad(F.coalesce("stem", F.lit("")), 2 * STEP_DTYPE.itemsize, "0"), "steps"
        )
    ).alias("path")
    paths = materialize_and_release(with_stems.select(*_SEGMENT_KEYS, path))
    nodes = _build_nodes(
        _with_descendant_totals(paths, shard_turns), shard_turns
    ).where("level > 0 or layer = 0")
    depth = (F.col("layer") * layer_turns + F.col("level")).alias("depth")
    return nodes.select(
        "conv_id", depth, "parent_conv_id", *TOTAL_COLUMNS, "ends_sha256"
    )


def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, layer_turns: int
) -> DataFrame:
    """Return the hex-encoded ``steps`` per conversation and layer. A full layer is always followed by another."""
    conv_id = F.col("conv_id").cast("long")
    role = sanitize_text("role")
    text = sanitize_text()
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    step = F.concat(
        F.substring(digest, 1, 32),
        _to_padded_hex(F.regexp_count(text, F.lit(WORD_PATTERN)), 8),
    ).alias("step")
    steps = materialize(turns.where(conv_id.isNotNull()).select(conv_id, "turn", step))
    numbered = with_row_number(
        steps.withColumn("origin", F.spark_partition_id()),
        ["conv_id"],
        ["turn", "step", "origin"],
    )
    turn_layer, next_layer = (
        F.expr(f"({position}) div {layer_turns}") for position in ("place - 1", "place")
    )
    layered = numbered.withColumn(
        "layer", F.explode(F.sequence(turn_layer, next_layer))
    )
    rows = layered.select(
        *_SEGMENT_KEYS,
        F.when(F.col("layer") == turn_layer, F.struct("place", "step")).alias("turn"),
    )
    if conversations is not None:
        rows = rows.union(
            conversations.where(conv_id.isNotNull()).select(
                conv_id, F.lit(0), F.lit(None)
            )
        )
    return rows.groupBy(*_SEGMENT_KEYS).agg(
        F.array_join(F.sort_array(F.collect_list("turn"))["step"], "").alias("steps")
    )


def _compute_prefix_hashes(segments: DataFrame, layer_turns: int) -> DataFrame:
    """For each layer after the first, compute a 128-bit hash of all earlier layers of its conversation."""
    full_segments = segments.where(
        F.length("steps") == 2 * STEP_DTYPE.itemsize * layer_turns
    )
    digests = full_segments.select(
        *_SEGMENT_KEYS, F.sha2(F.concat_ws(":", "layer", "steps"), 256).alias("digest")
    )
    window = Window.partitionBy("conv_id").orderBy("layer")
    halves = [
        F.bit_xor(F.conv(F.substring("digest", pos, 16), 16, -10).cast("long")).over(
            window
        )
        for pos in (1, 17)
    ]
    prefix_hash = F.concat(*[_to_padded_hex(half, 16) for half in halves]).alias("stem")
    return digests.select(*_SEGMENT_KEYS, prefix_hash).withColumn(
        "layer", F.col("layer") + 1
    )


def _with_descendant_totals(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Add the totals from deeper layers to each path.

    A stem's totals are attributed only to its smallest member to avoid double counting.
    """
    defaults = {name: F.lit(value) for name, value in _DESCENDANT_DEFAULTS.items()}
    deep_paths = paths.where("layer > 0")
    if deep_paths.isEmpty():
        return paths.withColumns(defaults)
    stem_nodes = _build_nodes(deep_paths.withColumns(defaults), shard_turns).where(
        "level = 0"
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("layer"))
    descendant_totals = deep_paths.join(stem_nodes, _SEGMENT_KEYS, "left").select(
        *_SEGMENT_KEYS,
        (F.length("path") > STEP_DTYPE.itemsize).alias("continues"),
        F.col("n_children").alias("more_children"),
        F.sum(F.col("n_leaves") - 1).over(reverse_window).alias("more_leaves"),
        F.sum("saved_tokens").over(reverse_window).alias("more_saved"),
    )
    with_totals = paths.join(
        descendant_totals.withColumn("layer", F.col("layer") - 1), _SEGMENT_KEYS, "left"
    )
    return materialize(with_totals.fillna(_DESCENDANT_DEFAULTS))


def _build_nodes(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Build all trie nodes for the given paths, including the stem nodes."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_row_ranges(
                RaggedArray.of_texts(batch["path"]).offsets,
                shard_turns * STEP_DTYPE.itemsize,
            ):
                yield build_shard_nodes(batch[start:end])

    def merge_partial_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("name")
        )
        for chunk in batched((merge_spine_node(group) for _, group in groups), 4096):
            yield pa.RecordBatch.from_pylist(chunk, NODE_SCHEMA)

    num_partitions = get_parallelism(paths.sparkSession)
    sort_keys = ["path", "conv_id"]
    sorted_paths = paths.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    indexed_paths = sorted_paths.withColumn("place", F.monotonically_increasing_id())
    shard_nodes = materialize_and_release(
        indexed_paths.mapInArrow(build_shards, from_arrow_schema(SHARD_NODE_SCHEMA))
    )
    partial_nodes = (
        shard_nodes.where("name is not null")
        .repartition("name")
        .sortWithinPartitions("name", "shard")
    )
    spine_nodes = materialize(
        partial_nodes.mapInArrow(merge_partial_nodes, from_arrow_schema(NODE_SCHEMA))
    )
    nodes = (
        shard_nodes.where("name is null").select(*NODE_SCHEMA.names).union(spine_nodes)
    )
    with_parents = lookup(
        nodes,
        spine_nodes.select("name", "conv_id").toDF("parent", "merged_id"),
        ["parent"],
        "left",
    )
    return with_parents.withColumn(
        "parent_conv_id", F.coalesce("merged_id", "parent_conv_id")
    )


def _to_padded_hex(number: Column, digits: int) -> Column:
    return F.lpad(F.hex(number), digits, "0")
