"""Write pages to WARC files, recompress single-stream gzip files for random access, and read them in parallel.

A file compressed as a single gzip stream can only be read sequentially. Normalisation decompresses
it once, writes each record as a separate gzip member, and indexes the members in a JSON Lines
sidecar, ``<file>.idx``. Any task can then seek directly to any record.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.llm.storage import create_folder, new_file, open_file, qualify_path
from aislewise.llm.tables import sanitize_text
from aislewise.llm.warc_records import build_page_record, parse_record, stream_records
from aislewise.operators.joins import lookup
from aislewise.session import materialize, get_parallelism

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORDS_PER_BATCH = 256
_INDEX_SCHEMA = (
    "warc_file string, offset long, length long, record_type string, target_uri string"
)
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    dict(
        warc_file=pa.string(),
        offset=pa.int64(),
        headers=_HEADERS_TYPE,
        http_headers=_HEADERS_TYPE,
        payload=pa.binary(),
    )
)


def write_warc_files(
    pages: DataFrame,
    folder: str,
    captured_at: str,
    min_revisit_bytes: int = 1000,
    bytes_per_file: int = 1 << 28,
) -> DataFrame:
    """Write one record per page to single-stream gzip files in a new folder and return each file's ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as the
    response and the others as revisits of it. Duplicate rows with that id are all responses, and a null id
    ranks lowest. A null html becomes an empty payload and a null url becomes ``about:blank``. Pages are
    never truncated, empty input writes no files, and other columns are ignored.
    """
    output_dir = create_folder(pages.sparkSession, folder)
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    )
    payloads_df = payloads_df.withColumns(
        {"digest": F.sha1("payload"), "payload_bytes": F.length("payload")}
    )
    duplicate_digests = (
        payloads_df.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    records_df = lookup(
        payloads_df, materialize(duplicate_digests.drop("pages")), ["digest"], "left"
    )
    records_df = records_df.withColumn("original", F.nullif("original", "page_id"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            b.slice(start, _RECORDS_PER_BATCH)
            for b in batches
            for start in range(0, len(b), _RECORDS_PER_BATCH)
        )
        records = (
            build_page_record(**page, captured_at=captured_at)
            for part in slices
            for page in part.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.gz"
            with (
                new_file(path) as file,
                gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
            ):
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= bytes_per_file:
                        break
            yield pa.record_batch({"path": [path]})

    return materialize(records_df.mapInArrow(write_partition, "path string"))


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every ``.warc.gz`` file under a folder, recursively."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path")


def normalise_warc_files(
    files: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each file in ``path`` to a new folder, with one gzip member per record and a sidecar index.

    Returns ``source``, ``warc_file`` and ``n_records``. Files are streamed, so neither files nor records need
    to fit in memory, and inputs may have any number of gzip members. Record bytes are preserved. Null and
    duplicate paths are skipped. A corrupt or truncated file fails the job with an error naming the file.
    """
    output_dir = create_folder(files.sparkSession, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task in chain.from_iterable(batch.to_pylist() for batch in batches):
            try:
                n_records = _normalise_file(
                    task["source"], output_dir, task["warc_file"], compression_level
                )
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{task['source']} is damaged: {error}") from error
            yield pa.RecordBatch.from_pylist([task | {"n_records": n_records}])

    # The path hash prefix avoids collisions between files with the same name in different folders.
    file_name = F.concat_ws(
        "-", F.substring(F.sha1("path"), 1, 16), F.substring_index("path", "/", -1)
    )
    tasks = (
        files.select("path")
        .dropna()
        .distinct()
        .select(F.col("path").alias("source"), file_name.alias("warc_file"))
    )
    partitioned_df = tasks.repartition(get_parallelism(files.sparkSession))
    return materialize(
        partitioned_df.mapInArrow(
            normalise_partition, "source string, warc_file string, n_records long"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecars: ``warc_file``, ``offset``, ``length``, ``record_type``, ``target_uri``."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter="*.idx"
    )


def read_records(
    index: DataFrame, folder: str, batch_bytes: int = 1 << 21
) -> DataFrame:
    """Fetch the records for the given index rows: ``warc_file``, ``offset``, two header maps and ``payload``.

    Header names are lowercased. For a non-HTTP record, the payload is the entire content block.
    Each task buffers about ``batch_bytes`` of records at a time, and always at least one record.
    """
    input_dir = qualify_path(index.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        records, buffered_bytes = [], 0
        for file_name, members in groupby(entries, itemgetter("warc_file")):
            with open_file(f"{input_dir}/{file_name}") as file:
                for member in members:
                    record = zlib.decompress(
                        file.read_at(member["length"], member["offset"]), _GZIP_WBITS
                    )
                    records.append(member | parse_record(record))
                    if (buffered_bytes := buffered_bytes + len(record)) >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    sort_keys = ["warc_file", "offset"]
    partitioned_df = index.select(*sort_keys, "length").repartitionByRange(
        get_parallelism(index.sparkSession), *sort_keys
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _normalise_file(
    source_path: str, folder: str, file_name: str, compression_level: int
) -> int:
    n_records = 0
    with (
        new_file(f"{folder}/{file_name}.idx") as index_file,
        new_file(f"{folder}/{file_name}") as output_file,
        open_file(source_path) as input_file,
        gzip.GzipFile(mode="rb", fileobj=input_file) as stream,
    ):
        for headers, chunks in stream_records(stream):
            offset, compressor = output_file.tell(), zlib.compressobj(
                compression_level, wbits=_GZIP_WBITS
            )
            for chunk in chunks:
                output_file.write(compressor.compress(chunk))
            output_file.write(compressor.flush())
            location = {
                "warc_file": file_name,
                "offset": offset,
                "length": output_file.tell() - offset,
            }
            metadata = {
                "record_type": headers.get("warc-type"),
                "target_uri": headers.get("warc-target-uri"),
            }
            index_file.write(f"{json.dumps(location | metadata)}\n".encode())
            n_records += 1
    return n_records
