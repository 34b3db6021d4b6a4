"""Tests for digests of multi-part texts, using synthetic data."""

import hashlib
import random

from aislewise.llm.digests import digest_ordered_parts
from aislewise.sources.tables import literal_table


def collect_digests(spark, rows) -> dict:
    parts_df = literal_table(
        spark, rows, "id long, part int, text string, turns int"
    ).repartition(5)
    digests_df = digest_ordered_parts(parts_df, "id", "part", ["text"], ["turns"])
    return {row.id: (row.text, row.turns) for row in digests_df.collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_shuffled_parts_across_batches_match_full_text_digest(spark):
    texts = [f"é😀 {number}\n" for number in range(25_000)]
    rows = [(7, part, text, 2) for part, text in enumerate(texts)] + [
        (8, 0, "alone", 1)
    ]
    random.Random(0).shuffle(rows)
    assert collect_digests(spark, rows) == {
        7: (sha256("".join(texts)), 50_000),
        8: (sha256("alone"), 1),
    }


def test_handles_nulls_and_empty_input(spark):
    rows = [(None, 1, "b", None), (None, 0, "a", 3), (1, 0, None, None)]
    assert collect_digests(spark, rows) == {None: (sha256("ab"), 3), 1: (sha256(""), 0)}
    assert collect_digests(spark, []) == {}
