"""Corpus-level jobs. Each applies one operator to a full table and returns a per-row report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.draws import DEFAULT_SEED, is_sampled
from aislewise.llm import warc
from aislewise.llm.chat import format_conversations, extract_loss_text, parse_turns
from aislewise.llm.chunked_bpe import encode_documents
from aislewise.llm.decontamination import flag_contamination
from aislewise.llm.digests import digest_ordered_parts
from aislewise.llm.embedding_dedup import find_embedding_near_duplicates
from aislewise.llm.jaccard_join import jaccard_join
from aislewise.llm.licenses import BASE_NOTICES, find_license_notices
from aislewise.llm.prefix_trie import build_prefix_trie
from aislewise.llm.spelling_variants import (
    group_spelling_variants,
    extract_word_occurrences,
)
from aislewise.llm.substring_dedup import remove_duplicate_substrings
from aislewise.llm.tables import read_corpus_table
from aislewise.llm.token_counts import count_tokens
from aislewise.llm.token_files import read_token_files, write_token_files
from aislewise.llm.toxicity import (
    DEFAULT_THRESHOLD,
    fit_toxicity_model,
    classify_toxicity,
)
from aislewise.sources.outputs import Outputs


def chat_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, along with its loss mask spans."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def compute_chat_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and digests of their turns and loss text.

    The parts of a split conversation are hashed incrementally, so no row has to hold the full conversation.
    """
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    turns = parse_turns(F.col("formatted"), F.col("open_role"))
    parsed_df = formatted_df.withColumns(
        {
            "turns": turns,
            "loss": extract_loss_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    text_cols = {
        "turns_sha256": F.array_join(turn_texts, ""),
        "loss_sha256": F.col("loss"),
    }
    count_cols = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss"),
        "formatted_chars": F.length("formatted"),
        "n_messages": F.col("n_messages"),
    }
    parts_df = parsed_df.withColumns(
        text_cols | {name: count.cast("long") for name, count in count_cols.items()}
    )
    digests_df = parts_df.filter("not is_split").select(
        "conv_id", *[F.sha2(name, 256).alias(name) for name in text_cols], *count_cols
    )
    if not (split_df := parts_df.filter("is_split")).isEmpty():
        digests_df = digests_df.unionByName(
            digest_ordered_parts(
                split_df, "conv_id", "part", list(text_cols), list(count_cols)
            )
        )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_messages",
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Export documents to compressed token files, then read back each document's offset, length and checksum."""
    export_dir = _resolve_output_dir(spark, out_dir, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        export_dir,
        end_id,
        tokenizer_path,
    )
    exported_df = read_token_files(spark, export_dir)
    return exported_df.select("doc_id", "start", _token_count(), "ids_crc32")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context limit."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def page_warc_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Export pages to seekable, indexed WARC files, then read back each record's metadata."""
    export_dir = _resolve_output_dir(spark, out_dir, "warc")
    seekable_dir = f"{export_dir}/seekable"
    streams = warc.write_warc_files(
        read_corpus_table(spark, data_dir, "pages"),
        f"{export_dir}/streams",
        captured_at,
    )
    warc.normalise_warc_files(streams, seekable_dir)
    headers = F.col("headers")
    has_payload = headers["warc-type"] == "response"
    content_length = F.col("http_headers")["content-length"].cast("long")
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(has_payload, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.when(has_payload, F.sha1("payload"))
        .otherwise(header_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return tokenize_with_digests(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    ).drop("token_ids")


def tokenize_with_digests(
    documents_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's ``token_ids``, with SHA-256 digests of the ids and the decoded text."""
    return encode_documents(documents_df, tokenizer_path, decode=True).select(
        "doc_id",
        _token_count(),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def license_report(
    spark: SparkSession, data_dir: str, edit_rate: float = 0.1
) -> DataFrame:
    """Report each document's license notices: exact matches of the base phrases, and all fuzzy search matches.

    The score is the best match's similarity (1 - edits / phrase length), or 0 if there is no match.
    """

    def format_labels(matches_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(matches_col)["label"])), ","
        )

    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(base_phrases),
    )
    similarities = F.transform(
        "matches", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    matches_df = find_license_notices(
        read_corpus_table(spark, data_dir, "documents"), edit_rate=edit_rate
    )
    return matches_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        F.to_json("matches").alias("matches"),
    )


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's neighbor count and cluster from an exact Jaccard join on word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, threshold
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained and calibrated on 80% of the labels, holding out the rest.

    ``predicted`` uses a fixed threshold of 0.5, while ``rejected`` uses the per-language threshold.
    """
    documents_df = read_corpus_table(spark, data_dir, "documents")
    train_df, calibration_df = load_training_labels(spark, data_dir)
    scored_df = classify_toxicity(
        documents_df, calibration_df, fit_toxicity_model(documents_df, train_df)
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, calibration_fraction: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """Split the non-holdout labels into a training set and a threshold calibration set."""
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    is_calibration = is_sampled(
        "doc_id", calibration_fraction, DEFAULT_SEED, "calibration"
    )
    return labels_df.filter(~is_calibration), labels_df.filter(is_calibration)


def similar_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each embedding's near-duplicate count by cosine similarity, its cluster and whether to keep it."""
    return find_embedding_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item."""
    return flag_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def repeated_passage_report(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the deduplicated text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def spelling_variant_report(
    spark: SparkSession,
    data_dir: str,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5.0,
) -> DataFrame:
    """Map each word that meets the length and frequency thresholds to its canonical (more frequent) spelling."""
    occurrences_df = extract_word_occurrences(
        read_corpus_table(spark, data_dir, "documents"), min_length
    )
    return group_spelling_variants(occurrences_df, min_length, min_count, ratio)


def shared_prefix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix, with the tokens saved by prefix sharing across its subtree."""
    return build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _token_count() -> Column:
    return F.size("token_ids").cast("long").alias("n_tokens")


def _resolve_output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return an export path under ``out_dir``, which must not already contain it, or in a new shared directory."""
    return Outputs(spark, out_dir).path(name)
