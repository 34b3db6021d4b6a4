"""Tests for spelling variants against a reference that enumerates all single edits, using synthetic words."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import jobs, spelling_variants
from aislewise.llm.spelling_variants import (
    find_single_edit_pairs,
    group_spelling_variants,
    extract_word_occurrences,
)
from aislewise.sources.tables import literal_table
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    edit_distances,
    canonicalize_rows,
    with_clashing_columns,
)


def tokenize(text: str | None) -> list[str]:
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force(
    occurrences: list[str], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    letters = {"", *"".join(counts)}
    neighbors = {}
    preferred_forms = {}
    for word, n in counts.items():
        edits = product(range(len(word) + 1), letters, (0, 1))
        neighbors[word] = counts.keys() & (
            word[:pos] + letter + word[pos + num_deleted :]
            for pos, letter, num_deleted in edits
        )
        top_neighbor = min(
            neighbors[word] - {word},
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        preferred_forms[word] = (
            top_neighbor if top_neighbor and counts[top_neighbor] >= 5 * n else None
        )

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return [
        (
            w,
            preferred_forms[w],
            find_root(w),
            n,
            len(neighbors[w]) - 1,
            counts.get(preferred_forms[w]),
        )
        for w, n in counts.items()
    ]


def make_occurrences_df(spark, words):
    return with_clashing_columns(literal_table(spark, zip(words), "word string"))


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.text("a\0😀", min_size=1, max_size=5), min_size=1, max_size=30, unique=True
    )
)
def test_prefix_suffix_matching_finds_exactly_the_single_edit_pairs(words):
    pairs = [
        [a, b]
        for a, b in combinations(range(len(words)), 2)
        if edit_distances(words[a], words[b])[-1] == 1
    ]
    assert find_single_edit_pairs(words, np.zeros(len(words)))[:, :2].tolist() == pairs


def test_handles_variant_chains_ties_and_ratio_boundary(spark):
    counts = {
        "abcdef": 5,
        "abcdeg": 25,
        "abcdefh": 25,
        "abcdefhi": 125,
        "xbcdefhi": 625,
        "xbcdefhij": 3124,
    }
    words = [*Counter(counts | {"abcdez": 4, "abcde": 99}).elements(), None, ""]
    assert canonicalize_rows(
        group_spelling_variants(make_occurrences_df(spark, words)).collect()
    ) == canonicalize_rows(
        [
            ("abcdef", "abcdefh", "xbcdefhi", 5, 2, 25),
            ("abcdeg", None, "abcdeg", 25, 1, None),
            ("abcdefh", "abcdefhi", "xbcdefhi", 25, 2, 125),
            ("abcdefhi", "xbcdefhi", "xbcdefhi", 125, 2, 625),
            ("xbcdefhi", None, "xbcdefhi", 625, 2, None),
            ("xbcdefhij", None, "xbcdefhij", 3124, 1, None),
        ]
    )


def test_skewed_prefix_is_split_into_bounded_tiles(
    spark, large_dimensions, monkeypatch
):
    def compare_with_size_check(tiles_df):
        assert tiles_df.groupBy("tile").count().agg({"count": "max"}).first()[0] < 200
        return original_compare(tiles_df)

    original_compare = spelling_variants._near_words
    rng = random.Random(0)
    monkeypatch.setattr(spelling_variants, "_near_words", compare_with_size_check)
    base_words = [
        "same" + "".join(rng.choices("abcdé", k=rng.randint(2, 5))) for _ in range(3000)
    ]
    words = [word for word in base_words for _ in range(rng.choice([1, 1, 6, 40]))]
    variants_df = group_spelling_variants(
        make_occurrences_df(spark, words), min_count=1, tile_words=60
    )
    assert canonicalize_rows(variants_df.collect()) == canonicalize_rows(
        brute_force(words, min_count=1)
    )


def test_handles_edge_cases_and_very_long_words(spark):
    rows = [*EDGE_CASE_ROWS, (9, "ÉCLAIRS éclairs×2 Straße_strasse naïve2naïves")]
    occurrences_df = extract_word_occurrences(documents(spark, rows))
    expected = [
        (doc_id, word)
        for doc_id, text in rows
        for word in tokenize(text)
        if len(word) >= 6
    ]
    assert ((9, "Éclairs") in expected) and canonicalize_rows(
        occurrences_df.collect()
    ) == canonicalize_rows(expected)
    long_word = "ab" * 20_000
    variants_df = group_spelling_variants(
        make_occurrences_df(spark, [long_word] * 5 + [long_word[1:], f"{long_word}cc"]),
        min_count=1,
    )
    root_lengths = {len(row.word): len(row.root) for row in variants_df.collect()}
    assert root_lengths == {39_999: 40_000, 40_000: 40_000, 40_002: 40_002}


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert (
        group_spelling_variants(
            extract_word_occurrences(documents(spark, []))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="ratio"):
        group_spelling_variants(make_occurrences_df(spark, []), ratio=1)


def test_report_matches_brute_force_on_sample(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = brute_force([word for row in rows for word in tokenize(row.text)])
    assert any(row[1] for row in expected)
    assert canonicalize_rows(
        jobs.spelling_variant_report(spark, sample_dir).collect()
    ) == canonicalize_rows(expected)
