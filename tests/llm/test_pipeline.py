"""Tests for the corpus pipeline, using synthetic documents with injected toxicity, duplicates and benchmark leaks."""

import pytest

import corpus_pipeline
from aislewise.llm.tables import SCHEMAS
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import literal_table
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    canonicalize_rows,
    generate_labelled_texts,
    generate_text,
)


def test_each_stage_drops_only_expected_documents(spark, library_ids, tmp_path):
    texts, labels = generate_labelled_texts(400)
    item = generate_text(9000, 35)
    injected_docs = {
        400: texts[1],
        401: texts[2] + " more",
        402: f"{generate_text(9001, 50)} {item}",
        403: None,
        404: "",
    }
    corpus = dict(enumerate(texts)) | injected_docs
    tables = {
        "documents": [
            (doc_id, text, "en" if text else None, None, None)
            for doc_id, text in corpus.items()
        ],
        "labels": [(doc_id, None, label) for doc_id, label in enumerate(labels[:350])],
        "benchmark": [(1, item)],
    }
    for name, rows in tables.items():
        literal_table(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    dropped_ids_per_stage = [
        {doc_id for doc_id, label in enumerate(labels) if label},
        {400, 401},
        {402},
    ]
    remaining_ids = set(corpus)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_per_stage, strict=True
    ):
        stage_df = Outputs(spark, f"{tmp_path}/out").read_table(name)
        remaining_ids -= dropped_ids
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)
    assert {row.doc_id: row.token_ids for row in encoded_df.collect()} == {
        i: library_ids(corpus[i]) for i in remaining_ids
    }


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_cases_threshold_boundaries_and_empty_input(
    spark, large_dimensions, tmp_path, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    item = "abcdefghij klmnopqrst uvwxyzabcd efghijk"
    words = [f"w{number}" for number in range(9)]
    # Document 21 shares exactly four of five shingles with 20; document 22 is exactly at the item's two-edit limit.
    boundary_rows = [
        (20, " ".join(words)),
        (21, " ".join(words[:8])),
        (22, f"{item[:-2]}zz"),
    ]
    for table, rows in {
        "documents": [],
        "labels": [],
        "benchmark": [(1, item)],
    }.items():
        literal_table(spark, rows, SCHEMAS[table]).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert stage(spark, documents(spark, []), str(tmp_path)).isEmpty()

    expected = EDGE_CASE_ROWS + boundary_rows
    table = documents(spark, EDGE_CASE_ROWS + boundary_rows)
    result_df = stage(spark, table, str(tmp_path))
    for dropped_row in {
        "near_duplicates": [boundary_rows[1], (5, "the same row twice")],
        "decontamination": boundary_rows[2:],
    }.get(name, []):
        expected.remove(dropped_row)
    assert canonicalize_rows(result_df.select("doc_id").collect()) == canonicalize_rows(
        row[:1] for row in expected
    )
    assert name == "bpe" or result_df.dtypes == table.dtypes
