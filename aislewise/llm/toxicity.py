"""Toxicity scoring with a CNN text classifier and per-language calibrated rejection thresholds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import splitmix64
from aislewise.llm.tables import (
    ROW_KEY_SCHEMA,
    select_id_and_text,
    row_key,
    sanitize_text,
    exclude_by_key,
)
from aislewise.llm.text_cnn import TextCnn, hash_words, train
from aislewise.llm.texts import iter_text_batches
from aislewise.operators.joins import lookup
from aislewise.session import materialize

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 128


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, model: TextCnn
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and ``rejected`` for every row.

    The score depends only on the full text, and null text is scored as empty. Thresholds are calibrated on
    all labelled documents, so ``labels`` should be held out from the model's training data. A score at or
    above the threshold is rejected. A null language is treated as ``und``. Duplicate rows and null ids are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    return _score_and_classify(documents, labels, model).select(
        "key.doc_id", "lang", "score", "threshold", "rejected"
    )


def drop_toxic(documents: DataFrame, labels: DataFrame, model: TextCnn) -> DataFrame:
    """Filter out the rows that ``classify_toxicity`` rejects, keeping all columns."""
    return exclude_by_key(
        documents, _score_and_classify(documents, labels, model).filter("rejected")
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4000,
    sample_bytes: int = 1 << 26,
    steps: int = 400,
    drop_near_duplicates: bool = True,
    seed: int = 0,
) -> TextCnn:
    """Train the classifier on a seeded sample of the documents whose ``labels.toxic`` is 0 or 1.

    Training runs in a single task on at most ``rows_per_class`` untruncated texts per class and about
    ``sample_bytes`` in total. With ``drop_near_duplicates``, each class is deduplicated by MinHash signature
    so that the model does not learn the benign words of a heavily duplicated text as toxic.

    A document with conflicting labels is treated as toxic. If either class has no examples, the model
    scores every text as the fraction of toxic labels.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = {}
        for batch, texts in iter_text_batches(batches):
            embedding_indices, words = hash_words(texts)
            for word_indices, label in zip(
                words, batch["toxic"].to_pylist(), strict=True
            ):
                dedup_key = (
                    _minhash_signature(embedding_indices[word_indices])
                    if drop_near_duplicates
                    else len(examples)
                )
                examples.setdefault((label, dedup_key), embedding_indices[word_indices])
        model = train(
            list(examples.values()),
            np.array([label for label, _ in examples], int),
            steps,
            seed,
        )
        yield pa.record_batch({"weights": [model.packed()]})

    matched_labels = _deduplicate_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    clean_df, toxic_df = (
        matched_labels.filter(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sample_df = materialize(
        select_id_and_text(documents)
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .distinct()
    )
    doc_sizes = sorted(
        sample_df.groupBy(sample_key).agg(F.sum(F.octet_length("text"))).collect()
    )
    if not doc_sizes:
        return train([], np.array([], int), steps, seed)
    n_within_budget = np.count_nonzero(
        np.cumsum([size for _, size in doc_sizes]) <= sample_bytes
    )
    train_df = (
        sample_df.filter(sample_key <= doc_sizes[max(n_within_budget - 1, 0)][0])
        .repartition(1)
        .sortWithinPartitions(sample_key, "text")
    )
    return TextCnn.unpacked(
        train_df.mapInArrow(fit_partition, "weights binary").collect()[0].weights
    )


def score_documents(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Materialize and return ``key``, ``lang`` and ``score`` for every row. The broadcast weights are at most 17 MB."""
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.packed())

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = TextCnn.unpacked(broadcast_weights.value)
        for batch, texts in iter_text_batches(batches):
            yield batch.select(["key", "lang"]).append_column(
                "score", pa.array(local_model.scores(texts))
            )

    language = F.coalesce("lang", F.lit("und")).alias("lang")
    texts_df = documents.select(row_key(), language, sanitize_text().alias("text"))
    scores = materialize(
        texts_df.mapInArrow(
            score_partition, f"key {ROW_KEY_SCHEMA}, lang string, score double"
        )
    )
    broadcast_weights.destroy()
    return scores


def calibrate_language_thresholds(
    scores: DataFrame, labels: DataFrame, min_per_class: int = 10
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 for each ``lang`` with enough labels in both classes.

    Thresholds are multiples of 1/128. Ties are broken by distance from 0.5, then by the lower threshold.
    """
    score_bucket = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("reached")
    counts = (
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", score_bucket, "toxic")
        .count()
    )
    threshold_grid = counts.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    is_toxic = F.col("toxic") == 1
    is_rejected = F.col("reached") >= F.col("step")
    conditions = {
        "caught": is_toxic & is_rejected,
        "rejected": is_rejected,
        "toxic": is_toxic,
        "clean": ~is_toxic,
    }
    totals = threshold_grid.groupBy(
        "lang", (F.col("step") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        *[
            F.sum(F.col("count") * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        ]
    )
    f1 = 2 * F.col("caught") / (F.col("rejected") + F.col("toxic"))
    sort_key = F.struct(-f1, F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold")
    eligible_df = totals.filter(F.least("toxic", "clean") >= max(min_per_class, 1))
    return eligible_df.groupBy("lang").agg(
        F.min(sort_key)["threshold"].alias("threshold")
    )


def _score_and_classify(
    documents: DataFrame, labels: DataFrame, model: TextCnn
) -> DataFrame:
    scores = score_documents(documents, model)
    thresholds = materialize(
        calibrate_language_thresholds(
            scores.withColumn("doc_id", F.col("key.doc_id")), labels
        )
    )
    scores_with_thresholds = lookup(scores, thresholds, ["lang"], "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return scores_with_thresholds.withColumn(
        "rejected", F.col("score") >= F.col("threshold")
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).filter("toxic in (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _minhash_signature(embedding_indices: np.ndarray) -> bytes:
    """Return a MinHash signature over word trigrams, used to drop near-duplicate training examples."""
    word_hashes = embedding_indices[:, 0].astype(np.uint64)
    if len(word_hashes) < 3:
        return embedding_indices.tobytes()
    return np.sort(
        splitmix64(
            (word_hashes[:-2] << 40) | (word_hashes[1:-1] << 20) | word_hashes[2:]
        )
    )[:2].tobytes()
