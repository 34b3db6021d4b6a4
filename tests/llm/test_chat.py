"""Tests for chat formatting. All turns defined here are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from aislewise.llm import jobs
from aislewise.llm.chat import format_conversations, extract_loss_text, parse_turns
from aislewise.llm.sql import CONVERSATION_DIGESTS
from aislewise.sources.tables import literal_table
from tests.llm.made_up import canonicalize_rows, query_rows, with_clashing_columns


def make_turns_df(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 2, "assistant", "é<|im_end|>"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "😀"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n😀<|im_sep|>é<\\|im_end|><|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀", "é<\\|im_end|>"]
    assert row.n_messages == 2
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<\\|",
        "\n",
        "$1",
        "%2",
        "+",
        " ",
        "ü",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            c,
            t,
            rng.choice(["assistant", "user", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for c in range(80)
        for t in range(5)
    ]
    parsed_df = format_conversations(make_turns_df(spark, rows)).select(
        "conv_id",
        parse_turns(F.col("formatted")),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")),
    )
    results = parsed_df.collect()
    assert len(results) == 80
    for conv_id, turns, loss_text in results:
        assert list(map(tuple, turns)) == [row[2:] for row in rows if row[0] == conv_id]
        assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    (row,) = format_conversations(
        make_turns_df(spark, [*rows, (None, 1, None, None)])
    ).collect()
    assert (row.conv_id, row.loss_spans) == (None, [])
    assert row.formatted == (
        "<|im_start|>user\na<|im_sep|>a<|im_sep|>b<|im_end|>\n<|im_start|>\n<|im_end|>\n"
        "<|im_start|>user\nlast<|im_end|>\n"
    )
    assert (
        jobs.compute_chat_digests(
            format_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )


def test_oversized_conversation_is_split_into_parts(spark, many_partitions):
    texts = [f"turn {turn}" for turn in range(95)] + ["long " * 50_000]
    rows = [
        (None, 1000 * turn, "assistant", text) for turn, text in enumerate(texts)
    ] + [(2, 0, "user", "short")]
    formatted_df = format_conversations(
        make_turns_df(spark, rows), part_turns=10, part_bytes=1000
    )
    assert sorted(row.part for row in formatted_df.collect()) == [0, *range(10)]
    digests = jobs.compute_chat_digests(formatted_df).filter("conv_id is null").first()
    assert (digests.n_turns, digests.loss_sha256) == (
        96,
        hashlib.sha256("".join(texts).encode()).hexdigest(),
    )


def test_concatenated_parts_match_unsplit_conversation(spark, many_partitions):
    rng = random.Random(2)
    roles = rng.choices(["assistant", "a user"], [4, 1], k=120)
    turns_df = make_turns_df(
        spark,
        [
            (1, turn, role, "😀<|é" * rng.randrange(400))
            for turn, role in enumerate(roles)
        ],
    )
    unsplit_df = format_conversations(turns_df)
    split_df = format_conversations(turns_df, part_turns=8)
    parts = sorted(split_df.collect(), key=lambda row: row.part)
    assert {row.open_role for row in parts[1:]} >= {None, "assistant"}
    assert "".join(row.formatted for row in parts) == unsplit_df.first().formatted
    assert (
        jobs.compute_chat_digests(split_df).collect()
        == jobs.compute_chat_digests(unsplit_df).collect()
    )


def test_digests_match_source_rows(spark, sample_dir):
    digests_df = jobs.compute_chat_digests(
        jobs.chat_training_text(spark, sample_dir)
    ).drop("formatted_chars", "n_messages")
    assert canonicalize_rows(digests_df.collect()) == canonicalize_rows(
        query_rows(CONVERSATION_DIGESTS, sample_dir, "conversations")
    )
