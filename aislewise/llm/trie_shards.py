"""Build a trie for each shard of sorted paths and merge the nodes shared by adjacent shards.

A path is a sequence of steps, each holding a turn's digest and word count. Only *spine* nodes, those on a shard's
first or last path, can be shared with other shards. All other nodes are final and need no merging.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from aislewise.llm.arrays import RaggedArray, lengths_to_offsets, range_minima, spans
from aislewise.llm.parentheses import BalancedParentheses

STEP_DTYPE = np.dtype([("digest", "V16"), ("words", ">u4")])
TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# ``name`` is set only for spine nodes, and ``parent`` only for their children.
NODE_SCHEMA = pa.schema(
    [
        (column, pa.int64())
        for column in ("conv_id", "layer", "level", "parent_conv_id", *TOTAL_COLUMNS)
    ]
    + [("ends_sha256", pa.string()), ("name", pa.binary()), ("parent", pa.binary())]
)
# A spine node also stores its shard, the ids that end at it, and the suffixes of its first and last paths.
SHARD_NODE_SCHEMA = pa.schema(
    [
        *NODE_SCHEMA,
        ("shard", pa.int64()),
        ("ends", pa.binary()),
        ("first", pa.binary()),
        ("last", pa.binary()),
    ]
)


def build_shard_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build the trie nodes of a single shard from rows sorted by ``path`` and ``conv_id``, ignoring other shards.

    A row's ``more_children``, ``more_leaves`` and ``more_saved`` are totals for the subtree below the end of its path.
    """
    paths = RaggedArray.of_texts(batch["path"]).viewed(STEP_DTYPE)
    conv_ids = batch["conv_id"].to_numpy()
    lcp_lengths = np.append(0, _adjacent_lcp_lengths(paths))
    n_opened = paths.lengths - lcp_lengths
    n_closed = paths.lengths - np.roll(lcp_lengths, -1)
    is_open = np.repeat(
        np.tile([True, False], len(paths)),
        np.column_stack([n_opened, n_closed]).ravel(),
    )
    tree = BalancedParentheses(is_open)
    open_positions = np.flatnonzero(is_open)
    close_positions = tree.find_close(open_positions)

    # In depth-first order, a subtree's nodes and the paths that end in it both form contiguous ranges.
    nodes = np.arange(len(open_positions))
    subtree_ends = tree.rank_open(close_positions)
    terminal_nodes = np.cumsum(n_opened) - 1
    row_starts, node_row_ends, subtree_row_ends = np.searchsorted(
        terminal_nodes, [nodes, nodes + 1, subtree_ends]
    )
    levels = spans(lcp_lengths, n_opened)
    min_conv_ids = range_minima(conv_ids, row_starts, subtree_row_ends)
    parents = _find_parent_indices(levels)
    saved_prefix_sums = lengths_to_offsets(
        (subtree_row_ends - row_starts - 1)
        * paths.values["words"][paths.offsets[row_starts] + levels]
    )

    def sum_row_ranges(column: str, row_ends: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(batch[column].to_numpy())
        return prefix_sums[row_ends] - prefix_sums[row_starts]

    is_terminal = ~batch["continues"].to_numpy(False)
    id_strings = RaggedArray.of_texts(
        [
            f",{conv_id}" if terminal else ""
            for conv_id, terminal in zip(conv_ids.tolist(), is_terminal)
        ]
    )
    terminal_ids = [
        id_list[1:]
        for id_list in id_strings.merged(np.append(row_starts, len(conv_ids)))
        .binary()
        .to_pylist()
    ]
    spine_nodes = np.flatnonzero(
        (row_starts == 0) | (subtree_row_ends == len(conv_ids))
    ).tolist()
    prefix_hashes = {
        node: hashlib.sha256(
            paths[row_starts[node]][: levels[node] + 1].tobytes()
        ).digest()
        for node in spine_nodes
    }
    spine_values = {
        "name": prefix_hashes,
        "ends": {node: terminal_ids[node] for node in spine_nodes},
        "first": {
            node: paths[row_starts[node]][levels[node] :].tobytes()
            for node in spine_nodes
        },
        "last": {
            node: paths[subtree_row_ends[node] - 1][levels[node] :].tobytes()
            for node in spine_nodes
        },
    }
    columns = {
        "conv_id": min_conv_ids,
        "layer": batch["layer"].take(row_starts),
        "level": levels,
        "parent_conv_id": pa.array(min_conv_ids[parents], mask=parents < 0),
        "n_convs": subtree_row_ends - row_starts,
        "n_children": np.bincount(parents[parents >= 0], minlength=len(nodes))
        + sum_row_ranges("more_children", node_row_ends),
        "n_leaves": tree.rank_leaf(close_positions)
        - tree.rank_leaf(open_positions)
        + sum_row_ranges("more_leaves", subtree_row_ends),
        "saved_tokens": saved_prefix_sums[subtree_ends]
        - saved_prefix_sums[nodes]
        + sum_row_ranges("more_saved", subtree_row_ends),
        "ends_sha256": [
            hashlib.sha256(id_list).hexdigest() for id_list in terminal_ids
        ],
        "parent": list(map(prefix_hashes.get, parents.tolist())),
        "shard": pa.repeat(batch["place"][0], len(nodes)),
    }
    spine_columns = {
        column: list(map(values.get, range(len(nodes))))
        for column, values in spine_values.items()
    }
    return pa.record_batch(columns | spine_columns, schema=SHARD_NODE_SCHEMA)


def merge_spine_node(partials: Iterable[dict]) -> dict:
    """Merge a spine node's partial aggregates, given in shard order. Only two are held in memory at a time."""
    totals = Counter()
    ends_hasher = hashlib.sha256()
    separator = b""
    min_conv_id = float("inf")
    previous = None
    for partial in partials:
        totals.update({column: partial[column] for column in TOTAL_COLUMNS})
        min_conv_id = min(min_conv_id, partial["conv_id"])
        if partial["ends"]:
            ends_hasher.update(separator + partial["ends"])
            separator = b","
        if previous:
            # Both shards counted the nodes on the common prefix of the two paths at the shard boundary.
            boundary_paths = RaggedArray.of_texts(
                [previous["last"], partial["first"]]
            ).viewed(STEP_DTYPE)
            (lcp_length,) = _adjacent_lcp_lengths(boundary_paths).tolist()
            totals["saved_tokens"] += int(boundary_paths[0]["words"][:lcp_length].sum())
            totals["n_children"] -= lcp_length > 1
            totals["n_leaves"] -= lcp_length == len(boundary_paths[0])
        previous = partial
    return (
        previous
        | dict(totals)
        | {"conv_id": min_conv_id, "ends_sha256": ends_hasher.hexdigest()}
    )


def _adjacent_lcp_lengths(paths: RaggedArray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in steps, of each path and the next."""
    min_lengths = np.minimum(paths.lengths[:-1], paths.lengths[1:])
    left, right = (
        paths.cut(starts, min_lengths)
        for starts in (paths.offsets[:-2], paths.offsets[1:-1])
    )
    mismatches = np.append(
        np.flatnonzero(left.values != right.values), len(left.values)
    )
    return np.minimum(
        mismatches[np.searchsorted(mismatches, left.offsets[:-1])] - left.offsets[:-1],
        min_lengths,
    )


def _find_parent_indices(levels: np.ndarray) -> np.ndarray:
    """Return each node's parent index, or -1 for a root: in depth-first order, the closest earlier node one level up."""
    keys = levels * len(levels) + np.arange(len(levels))
    sorted_keys = np.sort(keys)
    return np.where(
        levels > 0,
        sorted_keys[np.searchsorted(sorted_keys, keys - len(levels)) - 1] % len(levels),
        -1,
    )
