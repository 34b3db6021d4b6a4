"""Tests for the conversation prefix trie against a dictionary-based reference, using synthetic turns."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from aislewise.llm import jobs
from aislewise.llm.parentheses import BalancedParentheses
from aislewise.llm.prefix_trie import build_prefix_trie
from aislewise.llm.tables import SCHEMAS
from aislewise.sources.tables import literal_table
from tests.llm.made_up import canonicalize_rows, generate_text, with_clashing_columns


def make_turns_df(spark, rows):
    return with_clashing_columns(literal_table(spark, rows, SCHEMAS["conversations"]))


def load_conversations(spark, data_dir: str) -> dict[int, tuple]:
    conversations = defaultdict(tuple)
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    for row in turns_df.fillna("").sort("turn", "role", "text").collect():
        conversations[row.conv_id] += ((row.role, row.text),)
    return dict(conversations)


def brute_force(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    leaf_counts = {}
    words_saved = {}
    rows = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        word_count = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        words_saved[node] = (
            sum(map(words_saved.get, child_nodes)) + (len(ids) - 1) * word_count
        )
        terminal_ids_digest = hashlib.sha256(
            ",".join(str(c) for c in ids if conversations[c] == node).encode()
        ).hexdigest()
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                words_saved[node],
                terminal_ids_digest,
            )
        )
        children[node[:-1]].append(node)
    return rows


@pytest.mark.parametrize(
    "nodes, descent", [(1, 0.5), (8, 1.0), (3000, 0.3), (3000, 0.5), (3000, 0.9)]
)
def test_find_close_and_ranks_match_stack_based_reference(nodes, descent):
    rng = random.Random(nodes)
    bits = []
    stack = []
    close_by_open = {}
    while len(close_by_open) < nodes:
        bits.append(
            not stack
            or (len(close_by_open) + len(stack) < nodes and rng.random() < descent)
        )
        if bits[-1]:
            stack.append(len(bits) - 1)
        else:
            close_by_open[stack.pop()] = len(bits) - 1
    tree = BalancedParentheses(np.array(bits))
    text = "".join(")("[bit] for bit in bits)
    positions = np.arange(len(bits) + 1)
    assert tree.find_close(np.array(list(close_by_open))).tolist() == list(
        close_by_open.values()
    )
    assert tree.rank_open(positions).tolist() == [
        text.count("(", 0, pos) for pos in positions
    ]
    assert tree.rank_leaf(positions).tolist() == [
        text.count("()", 0, pos + 1) for pos in positions
    ]


def test_small_trie_matches_hand_computed_nodes(spark):
    greeting = ("user", "hello there you")
    rows = [
        (7, 0, *greeting),
        (7, 1, "assistant", "hi"),
        (10, 5, *greeting),
        (9, 0, *greeting),
        (8, 0, "system", greeting[1]),
    ]
    nodes = build_prefix_trie(
        make_turns_df(spark, rows), literal_table(spark, [(3,), (7,)], "conv_id int")
    ).collect()
    expected = [
        (3, 0, None, 5, 2, 2, 6, "3"),
        (7, 1, 3, 3, 1, 1, 6, "9,10"),
        (7, 2, 7, 1, 0, 1, 0, "7"),
    ]
    expected += [(8, 1, 3, 1, 0, 1, 0, "8")]
    expected_with_digests = [
        (*row, hashlib.sha256(ids.encode()).hexdigest()) for *row, ids in expected
    ]
    assert canonicalize_rows(nodes) == canonicalize_rows(expected_with_digests)


@pytest.mark.parametrize(
    "layer_turns, shard_turns", [(256, 1 << 16), (256, 1), (3, 25)]
)
def test_trie_is_independent_of_shard_and_layer_sizes(
    spark, large_dimensions, layer_turns, shard_turns
):
    rng = random.Random(1)
    turn_pool = [("user", "a b"), ("user", "c"), ("assistant", "c")]
    paths = [
        tuple(rng.choices(turn_pool, [6, 1, 1], k=rng.randint(0, 10)))
        for _ in range(200)
    ]
    # A third of the conversations are identical, and two long ones diverge only at the last turn.
    paths += [tuple(turn_pool * 2)] * 100 + [
        tuple(turn_pool * 20),
        (*turn_pool * 20, turn_pool[1]),
        (*turn_pool * 20, turn_pool[2]),
    ]
    conversations = dict(zip(rng.sample(range(-50, 2000), len(paths)), paths))
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    ids_df = literal_table(spark, zip(conversations), "conv_id long")
    trie_df = build_prefix_trie(
        make_turns_df(spark, rows), ids_df, layer_turns, shard_turns
    )
    assert canonicalize_rows(trie_df.collect()) == canonicalize_rows(
        brute_force(conversations)
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, 0, None, None),
        (1, None, "user", long_text),
        (2, 0, "user", long_text),
        (2, 1, "", ""),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 0, "a", "b:c"), (3, 0, "a", "b:c"), (4, 0, "a:b", "c")]
    rows += [
        (5, 0, "user", "p"),
        (5, 0, "user", "q"),
        (6, 0, "user", "q"),
        (6, 0, "user", "p"),
    ]
    shared_turns = (("user", long_text), ("", ""))
    tied_turns = (("user", "p"), ("user", "q"))
    expected = brute_force(
        {
            1: shared_turns,
            2: shared_turns,
            3: (("a", "b:c"),) * 2,
            4: (("a:b", "c"),),
            5: tied_turns,
            6: tied_turns,
        }
    )
    assert canonicalize_rows(
        build_prefix_trie(make_turns_df(spark, rows)).collect()
    ) == canonicalize_rows(expected)


def test_empty_input_produces_no_root_node(spark):
    assert build_prefix_trie(make_turns_df(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample(spark, sample_dir):
    expected = brute_force(load_conversations(spark, sample_dir))
    assert canonicalize_rows(
        jobs.shared_prefix_report(spark, sample_dir).collect()
    ) == canonicalize_rows(expected)
