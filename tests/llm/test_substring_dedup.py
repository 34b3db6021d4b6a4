"""Tests for substring deduplication against a set-based reference, using synthetic texts."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import jobs, prefix_free, substring_dedup
from aislewise.llm.arrays import RaggedArray
from aislewise.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    canonicalize_rows,
    mutate_text,
    generate_text,
)

BYTE_FRAGMENTS = [
    b"\0",
    b"\0" * 30,
    b"ab" * 20,
    b"\xff",
    *[generate_text(seed, seed).encode() for seed in range(1, 9)],
]
repetitive_texts = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=12).map(b"".join),
    min_size=1,
    max_size=6,
)


def brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return the document ID, size in bytes, removed spans and retained bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            [(run[0], len(run)) for run in runs],
            retained_bytes,
        )
    return [results[row] for row in rows]


def assert_equals_brute_force(
    spark, rows: list[tuple], min_length: int, **options
) -> None:
    result_rows = remove_duplicate_substrings(
        documents(spark, rows).repartition(3), min_length, **options
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in result_rows
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(brute_force(rows, min_length))


@settings(deadline=None, max_examples=150)
@given(repetitive_texts, st.integers(16, 101))
def test_prefix_free_suffix_sort_matches_naive_sort(texts, min_length):
    batch = RaggedArray.of_texts(texts)
    positions, is_duplicate = prefix_free.sort_suffixes(batch, min_length)
    expected = sorted(
        text[start:] for text in texts for start in range(len(text) - min_length + 1)
    )
    assert [
        batch.values[pos : batch.offsets[batch.row_at(pos) + 1]].tobytes()
        for pos in positions
    ] == expected
    assert is_duplicate.tolist() == [
        suffix[:min_length] == previous[:min_length]
        for suffix, previous in zip(expected, [b"", *expected])
    ]


def test_triggers_are_sparse_and_context_independent_with_bounded_gaps():
    text = generate_text(1, 30_000).encode()
    width = prefix_free.max_trigger_width(100)
    starts = prefix_free.find_triggers(RaggedArray.of_texts([text]), width).values
    window_triggers = prefix_free.find_triggers(
        RaggedArray.of_texts([text[pos : pos + width] for pos in range(len(text))]),
        width,
    )
    assert starts.tolist() == np.flatnonzero(window_triggers.lengths).tolist()
    assert np.diff(starts).max() <= 100 - width + 1 and np.diff(starts).mean() > 20


def test_removes_100_byte_duplicate_and_keeps_99_byte_duplicate(spark):
    passage = generate_text(5, 60).encode("ascii", "ignore").decode()
    rows = [
        (2, f"<{passage[:100]}> [{passage[101:200]}]"),
        (1, passage),
        (3, passage[:50]),
        (4, passage[50:120]),
    ]
    removed_spans = {
        row.doc_id: row.removed
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    }
    assert removed_spans == {1: [], 2: [(1, 100)], 3: [], 4: []}


@pytest.mark.parametrize("length", [17, 100])
def test_edge_cases_duplicates_and_overlaps_match_brute_force(
    spark, many_partitions, length
):
    rng = random.Random(length)
    passage = generate_text(3, 80)
    rows = [(100 + n, mutate_text(passage, n, rng)) for n in range(12)] + [
        (None, passage),
        (50, passage),
        (50, passage),
    ]
    rows += [
        (20, f"{generate_text(8, 40)} " * 3),
        (21, "é" * 200),
        (22, "x" * 99),
        (23, "x" * 5000),
    ]
    rows += [(24, "\0" * 150 + "ab" * 90)]
    assert_equals_brute_force(spark, EDGE_CASE_ROWS + rows, length)


def test_high_frequency_passage_is_spread_across_bounded_partitions(
    spark, large_dimensions, monkeypatch
):
    def sort_with_size_check(excerpts_df, length):
        assert excerpts_df.groupBy("part").count().agg({"count": "max"}).first()[0] <= 6
        return original_sort(excerpts_df, length)

    original_sort = substring_dedup._first_suffixes
    passage = generate_text(0, 40)
    monkeypatch.setattr(substring_dedup, "_first_suffixes", sort_with_size_check)
    rows = [
        (
            -n,
            f"{generate_text(n, 15)} {passage * (n % 3 == 0)} {generate_text(1000 + n, 15)}",
        )
        for n in range(1, 240)
    ]
    assert_equals_brute_force(spark, rows, 100, part_excerpts=6)


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="16 bytes"):
        remove_duplicate_substrings(documents(spark, []), 15)


def test_report_matches_brute_force_on_sample(spark, sample_dir):
    rows = [
        (row.doc_id, row.text)
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(rows, 100)
    ]
    assert any(row[2] for row in expected)
    assert canonicalize_rows(
        jobs.repeated_passage_report(spark, sample_dir).collect()
    ) == canonicalize_rows(expected)
