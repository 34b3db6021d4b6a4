"""Read and write token ids as entropy-coded binary files that can be decoded in parallel.

A dataset is a folder of ``.rans`` files and a Parquet table ``checkpoints``. All integers are little-endian.

    file   "RANS", format version, table size, frequency table, blocks
    block  document, token, lane and word counts, CRC-32 of the token ids; document ids, null flags and lengths;
           lane states; words; CRC-32 of all preceding bytes in the block

Blocks contain whole documents and are independent apart from the file's shared frequency table. Each checkpoint
records a block's location and global token offset. Checkpoints are written last, so a partial write cannot be read.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.arrays import RaggedArray, lengths_to_offsets, iter_row_ranges
from aislewise.llm.rans import FrequencyTable
from aislewise.llm.storage import create_folder, new_file, open_file, qualify_path
from aislewise.llm.tables import select_id_and_text
from aislewise.llm.texts import iter_text_batches
from aislewise.llm.vocabulary import BpeEncoder, distribute_tokenizer
from aislewise.operators.ranking import with_running_totals
from aislewise.session import materialize, get_parallelism

_MAGIC_AND_VERSION = (b"RANS", 1)
_FILE_HEADER_FORMAT = "<4sII"
_BLOCK_HEADER_FORMAT = "<5I"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("length", "<u4")])
_BLOCK_INDEX_SCHEMA = "file string, offset long, size long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    tokens_per_file: int = 1 << 23,
    tokens_per_block: int = 1 << 19,
) -> None:
    """Tokenize each text, append ``eos_id`` and write the token ids in ascending ``doc_id`` order.

    ``folder`` must not exist yet. A null or empty text is encoded as just the EOS token. Rows with duplicate
    ids are all written, ordered by text hash, and null ids sort last. Long texts produce larger blocks and
    are never truncated. Empty input produces an empty dataset. Other columns are ignored.
    """
    spark = documents.sparkSession
    get_encoder = distribute_tokenizer(spark, tokenizer_path, BpeEncoder)
    output_dir = create_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], _append_eos(get_encoder().encode(texts), eos_id))
            for batch, texts in iter_text_batches(batches)
        )
        for file_index, (doc_ids, tokens) in enumerate(
            _coalesce_batches(encoded, tokens_per_file)
        ):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}.rans"
            )
            yield pa.RecordBatch.from_pylist(
                _write_file(output_dir, file_name, doc_ids, tokens, tokens_per_block)
            )

    texts_df = select_id_and_text(
        documents,
        F.xxhash64("text").alias("tie"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    sorted_df = texts_df.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = materialize(sorted_df.mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA))
    blocks_with_totals = with_running_totals(
        blocks, [], ["file", "offset"], {"tokens": F.col("n_tokens")}
    )
    token_offset = F.col("tokens_running") - F.col("n_tokens")
    blocks_with_totals.select(
        *blocks.columns, token_offset.alias("start")
    ).write.parquet(f"{output_dir}/checkpoints")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``token_ids`` and ``ids_crc32`` for each document.

    Blocks are fetched and decoded independently. A checksum mismatch in any block fails the read.
    """
    input_dir = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checkpoints = (
            checkpoint for batch in batches for checkpoint in batch.to_pylist()
        )
        for file_name, blocks in groupby(checkpoints, itemgetter("file")):
            with open_file(f"{input_dir}/{file_name}") as file:
                freq_table = _read_frequency_table(file, file_name)
                for block in blocks:
                    block_data = file.read_at(block["size"], block["offset"])
                    doc_ids, tokens = _unpack_block(
                        block_data, freq_table, f"{file_name} at byte {block['offset']}"
                    )
                    token_columns = {
                        "token_ids": tokens.lists(),
                        "ids_crc32": list(map(_crc32, tokens)),
                    }
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": block["start"] + tokens.offsets[:-1],
                            **token_columns,
                        }
                    )

    checkpoints = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start long").parquet(
        f"{input_dir}/checkpoints"
    )
    partitioned_df = checkpoints.repartitionByRange(
        get_parallelism(spark), "start"
    ).sortWithinPartitions("start")
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, token_ids array<int>, ids_crc32 long"
    )


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def _append_eos(tokens: RaggedArray, eos_id: int) -> RaggedArray:
    return RaggedArray(
        np.insert(tokens.values, tokens.offsets[1:], eos_id),
        lengths_to_offsets(tokens.lengths + 1),
    )


def _coalesce_batches(
    batches: Iterable[tuple[pa.Array, RaggedArray]], min_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Concatenate consecutive batches until they reach ``min_tokens`` tokens. The last result may be smaller."""
    doc_ids, tokens = [], []
    for batch_doc_ids, batch_tokens in batches:
        doc_ids.extend(batch_doc_ids.to_pylist())
        tokens.append(batch_tokens)
        if sum(len(part.values) for part in tokens) >= min_tokens:
            yield pa.array(doc_ids, pa.int64()), RaggedArray.stacked(tokens)
            doc_ids, tokens = [], []
    if doc_ids:
        yield pa.array(doc_ids, pa.int64()), RaggedArray.stacked(tokens)


def _write_file(
    folder: str,
    file_name: str,
    doc_ids: pa.Array,
    tokens: RaggedArray,
    tokens_per_block: int,
) -> list[dict]:
    freq_table = FrequencyTable.fit(tokens.values)
    table_data = freq_table.to_bytes()
    blocks = []
    with new_file(f"{folder}/{file_name}") as file:
        file.write(
            struct.pack(_FILE_HEADER_FORMAT, *_MAGIC_AND_VERSION, len(table_data))
            + table_data
        )
        for start, end in iter_row_ranges(tokens.offsets, tokens_per_block):
            block_tokens = tokens.between(start, end)
            block_data = _pack_block(doc_ids[start:end], block_tokens, freq_table)
            blocks.append(
                {
                    "file": file_name,
                    "offset": file.tell(),
                    "size": len(block_data),
                    "n_tokens": len(block_tokens.values),
                }
            )
            file.write(block_data)
    return blocks


def _read_frequency_table(file: pa.NativeFile, file_name: str) -> FrequencyTable:
    *magic_and_version, table_size = struct.unpack(
        _FILE_HEADER_FORMAT, file.read(struct.calcsize(_FILE_HEADER_FORMAT))
    )
    if tuple(magic_and_version) != _MAGIC_AND_VERSION:
        raise ValueError(f"{file_name} is not a token file of this format")
    return FrequencyTable.from_bytes(file.read(table_size))


def _pack_block(
    doc_ids: pa.Array, tokens: RaggedArray, freq_table: FrequencyTable
) -> bytes:
    states, words = freq_table.encode(tokens.values)
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        tokens.lengths,
    ]
    sections = [
        np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE),
        states.astype("<u8"),
        words.astype("<u4"),
    ]
    ids_checksum = _crc32(tokens.values)
    header = struct.pack(
        _BLOCK_HEADER_FORMAT,
        len(tokens),
        len(tokens.values),
        len(states),
        len(words),
        ids_checksum,
    )
    body = header + b"".join(section.tobytes() for section in sections)
    return body + zlib.crc32(body).to_bytes(4, "little")


def _unpack_block(
    block_data: bytes, freq_table: FrequencyTable, location: str
) -> tuple[pa.Array, RaggedArray]:
    if zlib.crc32(block_data[:-4]).to_bytes(4, "little") != block_data[-4:]:
        raise ValueError(f"The block of {location} fails its checksum")
    n_documents, n_tokens, n_lanes, n_words, ids_checksum = struct.unpack_from(
        _BLOCK_HEADER_FORMAT, block_data
    )
    sections = block_data[struct.calcsize(_BLOCK_HEADER_FORMAT) :]
    documents = np.frombuffer(sections, _DOCUMENT_DTYPE, n_documents)
    states = np.frombuffer(sections, "<u8", n_lanes, documents.nbytes)
    words = np.frombuffer(sections, "<u4", n_words, documents.nbytes + states.nbytes)
    token_ids = freq_table.decode(states, words, n_tokens)
    if _crc32(token_ids) != ids_checksum:
        raise ValueError(f"The ids decoded from {location} fail their checksum")
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["no_id"].copy())
    return doc_ids, RaggedArray(token_ids, lengths_to_offsets(documents["length"]))
