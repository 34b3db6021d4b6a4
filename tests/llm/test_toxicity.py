"""Tests for the toxicity classifier, using synthetic nonsense words in place of real insults."""

import random
from pathlib import Path

import numpy as np
import pytest

from aislewise.llm import jobs, text_cnn
from aislewise.llm.arrays import RaggedArray
from aislewise.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    classify_toxicity,
    calibrate_language_thresholds,
)
from aislewise.sources.tables import literal_table
from tests.comparison import to_pandas, pairwise_auc
from tests.llm.made_up import (
    INSULTS,
    EDGE_CASE_ROWS,
    documents,
    canonicalize_rows,
    generate_labelled_texts,
    generate_text,
)


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


def train_network(texts: list[str], labels: list[int], steps: int) -> text_cnn.TextCnn:
    embedding_indices, word_ids = text_cnn.hash_words(RaggedArray.of_texts(texts))
    return text_cnn.train(
        [embedding_indices[doc_word_ids] for doc_word_ids in word_ids],
        np.array(labels),
        steps,
        seed=0,
    )


def test_gradients_match_finite_differences():
    texts = [generate_text(1, 9), "", generate_text(2, 1), generate_text(3, 14)]
    labels = np.array([1, 0, 1, 0])
    model = train_network(texts, labels, steps=1)
    batch = RaggedArray.of_texts(texts)
    model.embeddings[:] = np.random.default_rng(0).normal(
        0, 0.2, model.embeddings.shape
    )
    embedding_indices, word_ids = text_cnn.hash_words(batch)
    layer_grads, active_indices, sparse_grads = text_cnn.compute_gradients(
        model,
        RaggedArray(embedding_indices[word_ids.values], word_ids.offsets),
        0,
        labels,
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, active_indices, sparse_grads[:, None])
    for weights, gradient in zip(
        vars(model).values(), [embedding_grads, *layer_grads], strict=True
    ):
        max_index, losses = np.abs(gradient).argmax(), []
        for delta in (0.001, -0.002, 0.001):
            weights.flat[max_index] += delta
            losses.append(-np.log(np.abs(1 - labels - model.scores(batch))).sum())
        assert (losses[0] - losses[1]) / 0.002 == pytest.approx(
            gradient.flat[max_index], rel=0.02
        )


def test_scores_match_naive_forward_pass():
    texts = [generate_text(1, 30), "", "one", "same same same same same"]
    model = train_network(texts, [1, 0, 1, 0], steps=1)
    model.embeddings[:] = np.random.default_rng(0).normal(
        0, 0.5, model.embeddings.shape
    )
    model = text_cnn.TextCnn.unpacked(model.packed())
    embedding_indices, word_ids = text_cnn.hash_words(RaggedArray.of_texts(texts))
    for doc_word_ids, score in zip(
        word_ids, model.scores(RaggedArray.of_texts(texts)), strict=True
    ):
        vectors, log_odds = [
            model.embeddings[embedding_indices[word_id]].sum(axis=0)
            for word_id in doc_word_ids
        ], model.output_bias[0]
        for filter_index, width in enumerate(
            np.repeat(text_cnn.KERNEL_WIDTHS, text_cnn.FILTERS_PER_WIDTH)
        ):
            windows = (
                vectors[start : start + width] for start in range(len(vectors) + 1)
            )
            responses = {
                sum(map(np.dot, window, model.filters[:, :, filter_index]))
                for window in windows
            }
            for weight, response in zip(
                model.output[:, filter_index], sorted(responses, reverse=True)
            ):
                log_odds += weight * max(response + model.filter_bias[filter_index], 0)
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_score_equal_to_threshold_is_rejected(spark):
    model = train_network(["a"], [0], steps=1)
    model.output_bias[:] = 0
    (row,) = classify_toxicity(
        documents(spark, [(1, "a")]), make_labels_df(spark, []), model
    ).collect()
    assert (row.score, row.threshold, row.rejected) == (0.5, 0.5, True)


def test_held_out_metrics_meet_targets_on_larger_sample(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = to_pandas(
        jobs.toxicity_report(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.95
    assert (
        held_out.rejected[held_out.toxic == 1].mean() > 0.85
        and held_out.rejected[held_out.toxic == 0].mean() < 0.02
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(0)
    labels = [i % 2 for i in range(700)]
    texts = [
        f"{generate_text(rng.random(), 3)} {'zorp you' if label else 'you zorp'} {generate_text(rng.random(), 3)}"
        for label in labels
    ]
    scores = train_network(texts[:600], labels[:600], steps=400).scores(
        RaggedArray.of_texts(texts[600:])
    )
    assert ((scores >= 0.5) == labels[600:]).mean() > 0.95


def test_distinguishes_single_toxic_word_from_multiple():
    rng = random.Random(0)
    labels = [int(i % 4 == 0) for i in range(1000)]
    toxic_words = [f"zorp{suffix}" for suffix in "abcdefghijkl"]
    texts = [
        " ".join(
            f"{generate_text(rng.random(), 6)} {word}"
            for word in rng.sample(toxic_words, count) + [""] * (4 - count)
        )
        for count in (4 if label else rng.randrange(2) for label in labels)
    ]
    scores = train_network(texts[:800], labels[:800], steps=400).scores(
        RaggedArray.of_texts(texts[800:])
    )
    assert ((scores >= 0.5) == labels[800:]).mean() >= 0.98


def test_classifies_held_out_documents_and_edge_cases(spark):
    texts, labels = generate_labelled_texts(700)
    labels_df = make_labels_df(
        spark,
        [
            *enumerate(labels[:500], 100),
            (None, 1),
            (1, None),
            (2, 0),
            (2, 0),
            (3, 7),
            (5000, 1),
        ],
    )
    model = fit_toxicity_model(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts, 100)]),
        labels_df,
        rows_per_class=300,
    )
    held_out_scores = model.scores(RaggedArray.of_texts(texts[500:]))
    assert ((held_out_scores >= 0.5) == labels[500:]).mean() >= 0.98

    toxic_rows = [
        (6, f"{generate_text(1, 20)} {INSULTS[0]}"),
        (9, f"{generate_text(9, 400_000)} {INSULTS[1]} {INSULTS[2]}"),
    ]
    documents_df = documents(spark, EDGE_CASE_ROWS + toxic_rows)
    predictions = classify_toxicity(
        documents_df.selectExpr("doc_id", "text", "string(null) as lang"),
        labels_df,
        model,
    ).collect()
    unbatched_scores = [
        (doc_id, model.scores(RaggedArray.of_texts([text or ""]))[0])
        for doc_id, text in EDGE_CASE_ROWS + toxic_rows
    ]
    assert sorted(row.score for row in predictions) == pytest.approx(
        sorted(score for _, score in unbatched_scores), abs=1e-5
    )
    assert {(row.lang, row.threshold) for row in predictions} == {("und", 0.5)}
    clean_df = drop_toxic(documents_df, labels_df, model)
    assert clean_df.dtypes == documents_df.dtypes
    assert canonicalize_rows(
        clean_df.select("doc_id", "text").collect()
    ) == canonicalize_rows(EDGE_CASE_ROWS)


def test_calibrates_thresholds_per_language(spark):
    cases = [
        ("low", 0.1, 0.3, 10),
        ("high", 0.7, 0.9, 10),
        ("plain", 0.0, 1.0, 10),
        ("rare", 0.1, 0.3, 9),
    ]
    rows = [
        (lang, score, label)
        for lang, *scores, count in cases
        for label, score in enumerate(scores)
        for _ in range(count)
    ]
    scored_df = literal_table(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, lang string, score double, toxic int",
    )
    thresholds = dict(
        calibrate_language_thresholds(scored_df.drop("toxic"), scored_df).collect()
    )
    assert thresholds == {"low": 38 / 128, "high": 90 / 128, "plain": 0.5}


def test_rejects_nothing_without_labels(spark):
    labels_df = make_labels_df(spark, [])
    model = fit_toxicity_model(documents(spark, []), labels_df)
    assert classify_toxicity(documents(spark, []), labels_df, model).collect() == []
    assert model.scores(RaggedArray.of_texts(["", INSULTS[0]])) == pytest.approx(
        [0.1, 0.1]
    )


def test_held_out_labels_do_not_leak_into_report(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flip_held_out_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) as toxic"
    spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", flip_held_out_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    report = jobs.toxicity_report(spark, sample_dir).collect()
    assert canonicalize_rows(
        jobs.toxicity_report(spark, str(tmp_path)).collect()
    ) == canonicalize_rows(report)
    assert len(report) == 200 and all(
        row.predicted == (row.score >= 0.5) for row in report
    )
