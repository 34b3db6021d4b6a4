"""Tests for benchmark decontamination, using synthetic items with deliberate edits."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.llm import decontamination, jobs
from aislewise.llm.decontamination import (
    DecontaminationConfig,
    flag_contamination,
    drop_contaminated,
    substring_edit_distance,
    find_leaks,
)
from aislewise.llm.key_filter import BlockedBloomFilter
from aislewise.llm.leak_keys import CgkScheme, ExactSeedScheme
from aislewise.sources.tables import literal_table
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    edit_distances,
    canonicalize_rows,
    mutate_text,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    generate_text(1000 + seed, 7 + seed * seed // 8)
    .encode("ascii", "replace")
    .replace(b"?", b"y")
    .decode()
    for seed in range(40)
]


def benchmark(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, "item_id long, text string")
    )


def search(
    spark, items, texts, config=DecontaminationConfig()
) -> dict[tuple[int, int], int]:
    """Return the edit distance of each leak, keyed by (text index, item index)."""
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, list(enumerate(items))),
        config,
    )
    return {(row.key.doc_id, row.item_id): row.edits for row in leaks_df.collect()}


def get_band_schemes(benchmark_df, config=DecontaminationConfig()) -> dict:
    bands = decontamination.plan_length_bands(
        decontamination.normalize_benchmark_items(benchmark_df), config
    )
    return {band: band.scheme(config) for band in bands}


def test_substring_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        item, passage = (
            bytes(rng.choices(b"abc", k=rng.randint(min_length, 70)))
            for min_length in (1, 0)
        )
        assert substring_edit_distance(item, passage) == min(
            edit_distances(item, passage, anywhere=True)
        )


def test_verbatim_items_are_found_at_every_offset(spark):
    texts = ["q" * offset + item for offset in range(120) for item in BENCHMARK_ITEMS]
    leaks = search(spark, BENCHMARK_ITEMS, texts, DecontaminationConfig(edit_rate=0))
    assert leaks == {
        (doc_id, doc_id % len(BENCHMARK_ITEMS)): 0 for doc_id in range(len(texts))
    }


def test_items_with_max_edits_meet_target_recall(spark):
    rng = random.Random(1)
    items = BENCHMARK_ITEMS[:26] * 30
    mutated_items = [mutate_text(item, len(item) // 20, rng) for item in items]
    texts = [
        f"{generate_text(doc_id, doc_id % 70)} {passage} {generate_text(-doc_id - 1, 30)}"
        for doc_id, passage in enumerate(mutated_items)
    ]
    leaks = search(spark, BENCHMARK_ITEMS[:26], texts)
    assert len(leaks) >= 0.95 * len(texts)
    assert all(
        item_id == doc_id % 26 and edits <= len(BENCHMARK_ITEMS[item_id]) // 20
        for (doc_id, item_id), edits in leaks.items()
    )


def test_falls_back_to_exact_seeds_when_cgk_walks_miss_target_recall(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_text(doc_id, doc_id % 9)} {mutate_text(item, len(item) // 20, rng)}"
        for doc_id, item in enumerate(BENCHMARK_ITEMS * 5)
    ]
    leaks = search(
        spark, BENCHMARK_ITEMS, texts, DecontaminationConfig(recall=1.0, most_walks=1)
    )
    assert set(leaks) == {
        (doc_id, doc_id % len(BENCHMARK_ITEMS)) for doc_id in range(len(texts))
    }


def test_short_items_require_exact_whole_word_match(spark):
    texts = [
        "Quiz: what is 17*23 + 4",
        "What is 17 * 23 + 4? 395.",
        "What is 17 * 23 + 45?",
        "Somewhat is 17 23 4",
    ]
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(1, "What is 17 * 23 + 4?")]),
    )
    assert {row.doc_id for row in flagged_df.collect() if row.contaminated} == {0, 1}


def test_report_matches_brute_force_on_sample(spark, sample_dir):
    def load_normalized_texts(table_name: str) -> dict[int, bytes]:
        rows = spark.read.parquet(f"{sample_dir}/{table_name}.parquet").collect()
        return {
            row[0]: b" ".join(
                re.findall(rb"[a-z0-9\x80-\xff]+", row.text.lower().encode())
            )
            for row in rows
        }

    items = load_normalized_texts("benchmark")
    expected = []
    for doc_id, text in load_normalized_texts("documents").items():
        distances = {
            item_id: decontamination.bounded_edit_distance(item, text, len(item) // 20)
            for item_id, item in items.items()
        }
        leaks = sorted(
            (edits, item_id)
            for item_id, edits in distances.items()
            if edits is not None
        )
        expected.append(
            (
                doc_id,
                bool(leaks),
                len(leaks),
                *(leaks[0][::-1] if leaks else (None, None)),
            )
        )
    assert any(row[1] for row in expected)
    assert canonicalize_rows(
        jobs.contamination_report(spark, sample_dir).collect()
    ) == canonicalize_rows(expected)


def test_edit_distance_threshold_is_exact(spark):
    item = BENCHMARK_ITEMS[12]
    max_edits = len(item) // 20
    texts = [item[:-edits] + "z" * edits for edits in (max_edits, max_edits + 1)]
    assert search(spark, [item], texts) == {(0, 0): max_edits}


def test_finds_repetitive_item_in_long_repetitive_text(spark):
    assert search(spark, ["0 " * 200], ["0," * 500_000, "0," * 150]) == {(0, 0): 0}


def test_sample_benchmark_uses_cgk_scheme_with_item_sized_windows(spark, sample_dir):
    band_schemes = get_band_schemes(
        spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    )
    assert band_schemes
    for band, scheme in band_schemes.items():
        assert (
            isinstance(scheme, CgkScheme)
            and 0.3 * band.longest <= scheme.width <= band.shortest
        )


def test_finds_very_long_item_with_exact_seeds(spark):
    item = " ".join(BENCHMARK_ITEMS[30:])
    assert [
        type(scheme)
        for scheme in get_band_schemes(benchmark(spark, [(0, item)])).values()
    ] == [ExactSeedScheme]
    texts = [
        f"{generate_text(1, 50)} {mutate_text(item, len(item) // 20, random.Random(3))}",
        item[: len(item) // 2],
    ]
    assert set(search(spark, [item], texts)) == {(0, 0)}


def test_non_broadcast_benchmark_with_saturated_filter_finds_all_leaks_in_one_scan(
    spark, large_dimensions
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    items = [generate_text(5000 + seed, 30) for seed in range(1000)]
    texts = [
        f"{generate_text(doc_id, 20)} {items[doc_id * 10 * (doc_id % 2)]} {generate_text(-doc_id - 1, 20)}"
        for doc_id in range(100)
    ]
    documents_df = documents(spark, enumerate(texts)).select("doc_id", "text")
    leaks_df = find_leaks(
        documents_df.mapInArrow(count_scanned_rows, documents_df.schema),
        benchmark(spark, list(enumerate(items))),
        DecontaminationConfig(filter_bytes=1),
    )
    assert {(row.key.doc_id, row.item_id) for row in leaks_df.collect()} == {
        (n, n * 10 * (n % 2)) for n in range(100)
    }
    assert rows_scanned.value == len(texts)


def test_bloom_filter_fits_size_limit_with_no_false_negatives_and_few_false_positives(
    spark,
):
    keys_df = spark.range(50_000).select(F.xxhash64("id").alias("bucket"))
    bloom_filter = BlockedBloomFilter.of(keys_df, "bucket", 200_000)
    assert bloom_filter.pages.nbytes <= 200_000
    assert (
        len(
            bloom_filter.passing(keys_df.toArrow()["bucket"].to_numpy().view(np.uint64))
        )
        == 50_000
    )
    assert (
        len(
            bloom_filter.passing(
                np.random.default_rng(0).integers(
                    1 << 64, size=100_000, dtype=np.uint64
                )
            )
        )
        < 200
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        DecontaminationConfig(edit_rate=1)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    benchmark_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEMS[15]),
            (1, BENCHMARK_ITEMS[15]),
            (2, BENCHMARK_ITEMS[15]),
            (None, BENCHMARK_ITEMS[9]),
            (3, None),
            (4, ""),
            (5, "one i"),
        ],
    )
    contaminated_rows = [
        (6, BENCHMARK_ITEMS[15].upper().replace(" ", ",\n")),
        (None, BENCHMARK_ITEMS[9]),
        (10, f"{generate_text(1, 400_000)} {BENCHMARK_ITEMS[15][1:]}"),
    ]
    documents_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    expected = [(doc_id, False, 0, None, None) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [(6, True, 2, 1, 0), (None, True, 1, None, 0), (10, True, 2, 1, 1)]
    assert canonicalize_rows(
        flag_contamination(documents_df, benchmark_df).collect()
    ) == canonicalize_rows(expected)
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.dtypes == documents_df.dtypes
    assert canonicalize_rows(
        clean_df.select("doc_id", "text").collect()
    ) == canonicalize_rows(EDGE_CASE_ROWS)


def test_empty_tables(spark):
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEMS[9])])
        ).collect()
        == []
    )
    assert flag_contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    ).collect() == [(1, False, 0, None, None)]
