"""Corpus pipeline: filter out toxic, near-duplicate and benchmark-contaminated documents, then tokenize.

Each stage takes the session, the previous stage's output and the corpus directory. All stages process texts
without truncation, treat null text as empty, and return no rows for empty input. The filtering stages
preserve every input column, regardless of its name.
"""

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm.decontamination import drop_contaminated
from aislewise.llm.jaccard_join import drop_near_duplicates
from aislewise.llm.jobs import tokenize_with_digests, load_training_labels
from aislewise.llm.tables import read_corpus_table
from aislewise.llm.toxicity import drop_toxic, fit_toxicity_model
from aislewise.sources.outputs import Outputs


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels and per-language thresholds.

    A score equal to the threshold is rejected. Empty texts are scored like any other, a null language has
    its own threshold, and duplicate rows are kept or dropped together.
    """
    training_labels, calibration_labels = load_training_labels(spark, sf_dir)
    model = fit_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"), training_labels
    )
    return drop_toxic(docs, calibration_labels, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by a Jaccard similarity of at least 0.8 over five-word shingles.

    Each connected component keeps its smallest id, and exact duplicate rows are reduced to one.
    Rows with no words or a null id never match, so all of them are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing an edit distance of at most 5% of its length.

    Empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Each input row yields one row, including duplicates and null ids. Empty texts have no tokens; other columns are dropped.
    """
    return tokenize_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back for the next stage."""
    outputs = Outputs(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.write_table(name, stage(spark, docs, sf_dir))
    return docs
