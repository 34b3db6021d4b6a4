"""Byte-pair encoding (BPE) with chunk-level deduplication, and the matching decoder.

Documents are hash-partitioned into bundles of a few megabytes, so their text is shuffled once, in
compressed form. Chunks that occur in multiple bundles are identified by shuffling only their digests.
One owner bundle encodes each shared chunk, and the other bundles reuse its token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.arrays import RaggedArray
from aislewise.llm.chunking import content_defined_chunks, repair_chunk_boundaries
from aislewise.llm.tables import select_id_and_text
from aislewise.llm.texts import BATCH_BYTES, iter_text_batches
from aislewise.llm.vocabulary import BpeEncoder, TokenBytesTable, distribute_tokenizer
from aislewise.session import get_parallelism

_BUNDLES_PER_GROUP = 4096


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    decode: bool = False,
    chunk_bytes: int = 512,
    bundle_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``reused_bytes`` (bytes covered by deduplicated chunks) per row.

    ``decode`` adds the same column as ``with_decoded_text``, without a second Python worker per task.

    The token ids match the tokenizers library's output for the full text, regardless of chunk size.
    Null or empty text yields no tokens, long texts are not truncated, and duplicate rows and null ids
    are preserved. Empty input returns no rows, and other columns are ignored.
    """
    get_encoder = distribute_tokenizer(
        documents.sparkSession, tokenizer_path, BpeEncoder
    )

    def chunk_bundle(bundle: pa.Table) -> tuple[RaggedArray, RaggedArray, list[bytes]]:
        decompress = zstandard.ZstdDecompressor().decompress
        texts = RaggedArray.of_texts(
            [decompress(compressed) for compressed in bundle["packed"].to_pylist()]
        )
        chunks = content_defined_chunks(texts, chunk_bytes)
        return texts, chunks, [xxhash.xxh3_128_digest(chunk) for chunk in chunks]

    def encode_chunks(
        chunks: RaggedArray, index_by_digest: dict[bytes, int]
    ) -> dict[bytes, bytes]:
        token_ids = get_encoder().encode(
            chunks.take(np.fromiter(index_by_digest.values(), np.int64))
        )
        return {
            digest: row.tobytes()
            for digest, row in zip(index_by_digest, token_ids, strict=True)
        }

    def list_chunk_digests(key: tuple[pa.Scalar, ...], bundle: pa.Table) -> pa.Table:
        digests = pa.array(set(chunk_bundle(bundle)[2]), pa.binary())
        return pa.table({"holder": pa.repeat(key[0], len(digests)), "digest": digests})

    def encode_owned_chunks(bundle: pa.Table, owned_chunks: pa.Table) -> pa.Table:
        _, chunks, digests = chunk_bundle(bundle)
        owned_digests = set(owned_chunks["digest"].to_pylist())
        ids_by_digest = encode_chunks(
            chunks,
            {digest: i for i, digest in enumerate(digests) if digest in owned_digests},
        )
        return pa.table(
            {
                "digest": pa.array(list(ids_by_digest), pa.binary()),
                "ids": pa.array(ids_by_digest.values(), pa.binary()),
            }
        )

    def assemble_documents(bundle: pa.Table, shared_chunks: pa.Table) -> pa.Table:
        texts, chunks, digests = chunk_bundle(bundle)
        ids_by_digest = dict(
            zip(
                shared_chunks["digest"].to_pylist(),
                shared_chunks["ids"].to_pylist(),
                strict=True,
            )
        )
        index_by_digest = {digest: i for i, digest in enumerate(digests)}
        local_chunks = {
            digest: i
            for digest, i in index_by_digest.items()
            if digest not in ids_by_digest
        }
        ids_by_digest |= encode_chunks(chunks, local_chunks)
        chunk_token_ids = np.frombuffer(
            b"".join(map(ids_by_digest.get, digests)), get_encoder().spellings.id_type
        )
        token_ids = repair_chunk_boundaries(
            texts, chunks, chunk_token_ids, get_encoder()
        )

        reused_lengths = RaggedArray(
            chunks.lengths, np.searchsorted(chunks.offsets, texts.offsets)
        )
        owned_digests = (
            shared_chunks["digest"].filter(shared_chunks["owned"]).to_pylist()
        )
        reused_lengths.values[
            [index_by_digest[digest] for digest in [*local_chunks, *owned_digests]]
        ] = 0
        reused_bytes = reused_lengths.totals(reused_lengths.values)
        result = pa.table(
            {
                "doc_id": bundle["doc_id"],
                "token_ids": token_ids.lists(),
                "reused_bytes": reused_bytes,
            }
        )
        return (
            result.append_column(
                "decoded", _decode_token_ids(token_ids, get_encoder().spellings)
            )
            if decode
            else result
        )

    bundles = _bundle_documents(documents, bundle_bytes).groupBy("bundle")
    shared_df = _find_shared_chunks(
        bundles.applyInArrow(list_chunk_digests, "holder long, digest binary")
    )
    owned_df = shared_df.filter(F.array_contains("holders", F.col("owner"))).select(
        F.col("owner").alias("holder"), "digest"
    )
    encoded_df = bundles.cogroup(owned_df.groupBy("holder")).applyInArrow(
        encode_owned_chunks, "digest binary, ids binary"
    )
    shared_tokens_df = (
        shared_df.join(encoded_df, "digest")
        .repartition("digest", F.array_min("holders"))
        .withColumn("holder", F.explode("holders"))
        .select(
            "holder",
            "digest",
            (F.col("holder") == F.col("owner")).alias("owned"),
            "ids",
        )
    )
    output_schema = "doc_id long, token_ids array<int>, reused_bytes long" + (
        ", decoded string" if decode else ""
    )
    return bundles.cogroup(shared_tokens_df.groupBy("holder")).applyInArrow(
        assemble_documents, output_schema
    )


def with_decoded_text(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``token_ids``, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    get_token_bytes = distribute_tokenizer(
        encoded_df.sparkSession, tokenizer_path, TokenBytesTable
    )

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(RaggedArray.of_lists(token_ids), get_token_bytes())

    return encoded_df.withColumn("decoded", decode("token_ids"))


def _decode_token_ids(token_ids: RaggedArray, token_bytes: TokenBytesTable) -> pa.Array:
    decoded_batches = map(token_bytes.decode, token_ids.batches(BATCH_BYTES))
    return pa.array(
        [
            text.tobytes().decode(errors="replace")
            for batch in decoded_batches
            for text in batch
        ],
        pa.string(),
    )


def _find_shared_chunks(digests_df: DataFrame) -> DataFrame:
    """Return the chunks found in multiple bundles, with their ``owner`` and one row per group of ``holders``.

    Grouping limits skew: even a chunk that occurs in every document has only one row per several
    gigabytes of input.
    """
    digest_window = Window.partitionBy("digest")
    owner_candidates = F.transform(
        "holders",
        lambda holder: F.struct(F.xxhash64(holder, "digest"), holder.alias("holder")),
    )
    return (
        digests_df.filter("digest is not null")
        .withColumn("lot", F.expr(f"holder div {_BUNDLES_PER_GROUP}"))
        .repartition("digest", "lot")
        .groupBy("digest", "lot")
        .agg(F.collect_list("holder").alias("holders"))
        .drop("lot")
        .withColumn(
            "owner", F.min(F.array_min(owner_candidates)).over(digest_window)["holder"]
        )
        .withColumn("bundles", F.sum(F.size("holders")).over(digest_window))
        .filter("bundles > 1")
    )


def _bundle_documents(documents: DataFrame, bundle_bytes: int) -> DataFrame:
    """Compress each text and hash-partition the rows into bundles, deterministically across task retries."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    num_bundles = (documents.agg(F.sum(row_bytes)).first()[0] or 0) // bundle_bytes + 1
    bundle_id = F.pmod(
        F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(num_bundles)
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch, texts in iter_text_batches(batches):
            compressed = pa.array([compress(text) for text in texts], pa.binary())
            yield pa.record_batch(
                {
                    "bundle": batch["bundle"],
                    "doc_id": batch["doc_id"],
                    "packed": compressed,
                }
            )

    compressed_df = select_id_and_text(documents, bundle_id.alias("bundle")).mapInArrow(
        compress_batches, "bundle long, doc_id long, packed binary"
    )
    return compressed_df.repartition(get_parallelism(documents.sparkSession), "bundle")
