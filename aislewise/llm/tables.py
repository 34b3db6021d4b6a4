"""Schemas, readers and shared column helpers for the text corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.joins import lookup
from aislewise.session import materialize

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ROW_KEY_SCHEMA = "struct<doc_id: long, text_hash: long>"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    Also caps Arrow batches at 8 MB unless the session already sets a limit. Spark's default of 64 MB uses too
    much memory, because several copies of each batch are held outside the executor's heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, the full sanitized ``text`` and ``extra_columns``, to avoid name collisions with output columns."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_columns
    )


def row_key() -> Column:
    """Return a composite ``key`` that identifies a document even if its id is null or shared with a different text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def exclude_by_key(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``excluded_keys``, preserving all columns."""
    keyed_rows = documents.select(row_key(), F.struct("*").alias("row"))
    return lookup(
        keyed_rows,
        materialize(excluded_keys.select("key").distinct()),
        ["key"],
        "left_anti",
    ).select("row.*")
