"""Exact substring deduplication using a partitioned suffix array of the corpus.

Suffixes that share their first ``min_bytes`` bytes have the same first trigger, so the suffix array splits into
independent partitions, one per trigger. Triggers that occur only once cannot produce duplicates and are skipped.
For every other trigger, an *excerpt* containing its phrase and the following phrases is shuffled to the trigger's
partition. There the suffixes are sorted with prefix-free parsing, and the earliest in each run of matching
suffixes is emitted as the first occurrence. All others are duplicates.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm import prefix_free
from aislewise.llm.arrays import RaggedArray, lengths_to_offsets, rebatch_by_key
from aislewise.llm.tables import select_id_and_text
from aislewise.llm.texts import iter_text_batches
from aislewise.operators.joins import DimensionTable, lookup
from aislewise.session import materialize, materialize_and_release, get_parallelism

# Documents are ordered by id (nulls last), then by text hash.
_DOCUMENT_KEYS = ["id", "content"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
# An excerpt covers ``suffixes`` consecutive suffixes from ``start``. The first begins ``lead`` bytes before the trigger.
_EXCERPT_SCHEMA = "id long, content long, start long, suffixes long, lead long, part long, text binary"
_EXCERPT_BATCH_SIZE = 4096
_SUFFIXES_PER_PIECE = (8, 1, 1)


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, part_excerpts: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for every row.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts earlier, either in a
    document with a smaller id or in the same document. Substrings may overlap, never cross documents, and are
    matched against the original input. Spans are maximal and given as a zero-based ``start`` and a ``length``.
    A span boundary may fall inside a UTF-8 character. A trigger with more than ``part_excerpts`` occurrences
    is spread over several tasks to limit skew.

    A null text is treated as empty, and long texts are not truncated. Null ids sort last, and different texts
    that share an id are ordered deterministically. Rows with the same id and text count as one document and
    all get the same result. Empty input returns no rows, and other columns are ignored.
    """
    if min_bytes < 16:
        raise ValueError("Expected repeats of at least 16 bytes")
    key_columns = {
        "id": F.coalesce("doc_id", F.lit(2**63 - 1)),
        "content": F.xxhash64("text"),
    }
    texts = select_id_and_text(documents).withColumns(key_columns)
    originals = materialize_and_release(_deduplicate_documents(texts, min_bytes))
    excerpts = materialize_and_release(
        _build_excerpts(texts.join(originals, _DOCUMENT_KEYS, "left"), min_bytes)
    )
    first_runs = _first_suffixes(
        _split_skewed_partitions(
            excerpts.filter("text is not null"), min_bytes, part_excerpts
        ),
        min_bytes,
    )
    boundaries = materialize_and_release(
        _collect_span_boundaries(excerpts.filter("text is null"), first_runs)
    )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, batch in iter_text_batches(batches):
            removed, kept = _remove_spans(
                batch, *_find_duplicate_spans(batch, rows["edges"], min_bytes)
            )
            yield pa.record_batch(
                dict(
                    doc_id=rows["doc_id"],
                    n_bytes=batch.lengths,
                    removed=removed,
                    kept=kept,
                )
            )

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
    return texts.join(boundaries, _DOCUMENT_KEYS, "left").mapInArrow(
        remove_duplicates, schema
    )


def _deduplicate_documents(texts: DataFrame, length: int) -> DataFrame:
    """Return the first document for each distinct text, with a ``lone`` bitmap of its corpus-wide unique triggers."""
    width = prefix_free.max_trigger_width(length)

    def fingerprint_triggers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, batch in iter_text_batches(batches):
            triggers = prefix_free.find_triggers(batch, width)
            fingerprints = RaggedArray(
                prefix_free.compute_fingerprints(batch.values, triggers.values, width),
                triggers.offsets,
            )
            yield rows.select(["id"]).append_column("prints", fingerprints.lists())

    # Fingerprint collisions and duplicate ids only cause extra triggers to be sorted; they do not affect the result.
    unique_triggers = (
        texts.select("id", "text")
        .mapInArrow(fingerprint_triggers, "id long, prints array<long>")
        .select("id", F.posexplode("prints").alias("number", "print"))
        .groupBy("print")
        .agg(
            F.min("id").alias("id"),
            F.min("number").alias("number"),
            F.count("*").alias("occurrences"),
        )
        .filter("occurrences = 1")
        .groupBy("id", F.expr("number div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, number % 64))").alias("bits"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("word", "bits")).alias("lone"))
        .join(texts.groupBy("id").count().filter("count = 1"), "id", "left_semi")
    )
    first_docs = texts.groupBy(F.unhex(F.sha2("text", 256))).agg(
        F.min(F.struct(*_DOCUMENT_KEYS)).alias("first")
    )
    return first_docs.select("first.*", F.lit(True).alias("original")).join(
        unique_triggers, "id", "left"
    )


def _build_excerpts(flagged_texts: DataFrame, length: int) -> DataFrame:
    """Return an excerpt per non-unique trigger of each original document, plus null-``text`` rows for candidate runs.

    Candidates are the suffixes that may be duplicates: those covered by an excerpt, and all suffixes of later
    copies of a text.
    """
    width = prefix_free.max_trigger_width(length)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, batch in iter_text_batches(batches):
            is_original = rows["original"].is_valid().to_numpy(False)
            triggers = prefix_free.find_triggers(batch, width)
            starts, suffix_counts = prefix_free.count_suffixes_by_phrase(
                batch, triggers, length
            )
            is_candidate = (suffix_counts > 0) & ~_unique_trigger_mask(
                rows["lone"], triggers
            )
            selected_idx = np.flatnonzero(
                is_candidate & triggers.per_value(is_original)
            )
            partition_keys = prefix_free.compute_fingerprints(
                batch.values, triggers.values[selected_idx], width
            )
            for offset in range(0, len(selected_idx), _EXCERPT_BATCH_SIZE):
                chunk = selected_idx[offset : offset + _EXCERPT_BATCH_SIZE]
                start, row_idx = starts[chunk], triggers.row_at(chunk)
                text = (
                    batch.cut(start, suffix_counts[chunk] + length - 1)
                    .binary()
                    .cast(pa.binary())
                )
                position_columns = [
                    start - batch.offsets[row_idx],
                    suffix_counts[chunk],
                    triggers.values[chunk] - start,
                ]
                yield _make_excerpt_batch(
                    rows,
                    row_idx,
                    *position_columns,
                    partition_keys[offset : offset + len(chunk)],
                    text,
                )
            starts, ends = starts[is_candidate], (starts + suffix_counts)[is_candidate]
            is_run_start = starts != np.roll(ends, 1)
            starts, ends, row_idx = (
                starts[is_run_start],
                ends[np.roll(is_run_start, -1)],
                batch.row_at(starts[is_run_start]),
            )
            null_columns = [
                pa.nulls(len(row_idx), dtype) for dtype in ("int64", "int64", "binary")
            ]
            yield _make_excerpt_batch(
                rows,
                row_idx,
                starts - batch.offsets[row_idx],
                ends - starts,
                *null_columns,
            )

    return flagged_texts.mapInArrow(extract_excerpts, _EXCERPT_SCHEMA)


def _make_excerpt_batch(
    documents: pa.RecordBatch, rows: np.ndarray, *columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    names = [*_POSITION_KEYS, "suffixes", "lead", "part", "text"]
    return pa.record_batch(
        [*documents.select(_DOCUMENT_KEYS).take(rows).columns, *columns], names
    )


def _unique_trigger_mask(bitmaps: pa.Array, found: RaggedArray) -> np.ndarray:
    """Return a boolean mask of the triggers in ``found`` that are set in their document's bitmap."""
    word_idx, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    word_offsets = (
        np.repeat(found.offsets[:-1], bitmaps.value_lengths().fill_null(0))
        + 64 * word_idx
    )
    set_bits = np.flatnonzero(
        np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
    )
    is_unique = np.zeros(len(found.values), bool)
    is_unique[word_offsets[set_bits // 64] + set_bits % 64] = True
    return is_unique


def _split_skewed_partitions(
    excerpts: DataFrame, length: int, part_excerpts: int
) -> DataFrame:
    """Deduplicate the excerpts of skewed partitions, keeping the earliest, and split them into progressively smaller pieces."""
    unskewed_dfs = []
    for suffixes_per_piece in _SUFFIXES_PER_PIECE:
        skewed_keys = materialize(
            excerpts.groupBy("part")
            .count()
            .filter(F.col("count") > part_excerpts)
            .select("part")
        )
        if skewed_keys.isEmpty():
            break
        skewed_dim = DimensionTable(skewed_keys)
        unskewed_dfs.append(lookup(excerpts, skewed_dim, ["part"], "left_anti"))
        grouped = lookup(excerpts, skewed_dim, ["part"], "left_semi").groupBy(
            "part", "suffixes", "lead", "text"
        )
        earliest = grouped.agg(F.min(F.struct(*_POSITION_KEYS)).alias("place")).select(
            "place.*", "suffixes", "lead", "text"
        )
        excerpts = materialize_and_release(
            _split_excerpts(earliest, length, suffixes_per_piece)
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, excerpts)


def _split_excerpts(excerpts: DataFrame, length: int, suffixes: int) -> DataFrame:
    """Split excerpts at multiples of ``suffixes`` bytes before the trigger.

    Each piece's partition key is a hash of all the bytes that its suffixes must have in common.
    """
    lead = F.col("lead")
    band_start = F.col("band") * suffixes
    last_lead = lead - F.col("suffixes") + 1
    max_lead = F.least(lead, band_start + suffixes - 1)
    min_lead = F.greatest(last_lead, band_start)
    bands = F.explode(
        F.sequence(F.floor(last_lead / suffixes), F.floor(lead / suffixes))
    )
    return excerpts.withColumn("band", bands).select(
        *_DOCUMENT_KEYS,
        (F.col("start") + lead - max_lead).alias("start"),
        (max_lead - min_lead + 1).alias("suffixes"),
        max_lead.alias("lead"),
        F.xxhash64(
            F.substr("text", lead - band_start + 1, F.lit(length - suffixes + 1))
        ).alias("part"),
        F.substr("text", lead - max_lead + 1, max_lead - min_lead + length).alias(
            "text"
        ),
    )


def _first_suffixes(excerpts: DataFrame, length: int) -> DataFrame:
    """Return the runs of suffixes whose first ``length`` bytes have no earlier occurrence."""

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "part", _EXCERPT_BATCH_SIZE):
            # Sort into corpus order so that the earliest of any matching suffixes has the smallest position.
            rows = batch.sort_by([(name, "ascending") for name in _POSITION_KEYS])
            texts = RaggedArray.of_texts(rows["text"])
            positions, is_repeat = prefix_free.sort_suffixes(texts, length)
            is_first = np.zeros(len(texts.values), bool)
            is_first[np.minimum.reduceat(positions, np.flatnonzero(~is_repeat))] = True
            starts, ends = (
                np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
            )
            row_idx = texts.row_at(starts)
            runs = {
                "start": rows["start"].to_numpy()[row_idx]
                + starts
                - texts.offsets[row_idx],
                "suffixes": ends - starts,
            }
            yield pa.record_batch(
                {name: rows[name].take(row_idx) for name in _DOCUMENT_KEYS} | runs
            )

    partitioned = excerpts.select("part", *_POSITION_KEYS, "text").repartition(
        get_parallelism(excerpts.sparkSession), "part"
    )
    return partitioned.sortWithinPartitions("part").mapInArrow(
        find_first_occurrences, "id long, content long, start long, suffixes long"
    )


def _collect_span_boundaries(
    candidate_runs: DataFrame, first_runs: DataFrame
) -> DataFrame:
    """Collect, per document, the sorted positions where runs of candidate or first-occurrence suffixes start or end."""
    runs = candidate_runs.select(
        *first_runs.columns, F.lit(1).alias("doubtful"), F.lit(0).alias("first")
    )
    endpoints = F.posexplode(
        F.array("start", F.col("start") + F.col("suffixes"))
    ).alias("is_end", "position")
    return (
        runs.union(first_runs.select("*", F.lit(0), F.lit(1)))
        .repartition(*_DOCUMENT_KEYS)
        .select(*_DOCUMENT_KEYS, "doubtful", "first", endpoints)
        .groupBy(*_DOCUMENT_KEYS, "position")
        .agg(
            *[
                F.sum(F.col(name) * (1 - 2 * F.col("is_end"))).alias(name)
                for name in ("doubtful", "first")
            ]
        )
        .filter("doubtful != 0 or first != 0")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "doubtful", "first"))
            ).alias("edges")
        )
    )


def _find_duplicate_spans(
    texts: RaggedArray, boundaries: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets, in ``texts.values``, of the maximal spans covered by duplicate substrings."""
    position, candidate_delta, first_delta = (
        field.to_numpy() for field in boundaries.flatten().flatten()
    )
    row_idx = np.repeat(np.arange(len(texts)), boundaries.value_lengths().fill_null(0))
    position = position + texts.offsets[row_idx]
    duplicate_idx = np.flatnonzero(
        (candidate_delta.cumsum() > 0) & (first_delta.cumsum() == 0)
    )
    starts = position[duplicate_idx]
    ends = position[duplicate_idx + 1] - 1 + length
    is_span_start = (np.diff(row_idx[duplicate_idx], prepend=-1) != 0) | (
        starts > np.roll(ends, 1)
    )
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _remove_spans(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the removed spans and the remaining bytes of each text."""
    spans = RaggedArray(ends - starts, np.searchsorted(starts, texts.offsets))
    relative_starts = starts - spans.per_value(texts.offsets[:-1])
    span_structs = pa.StructArray.from_arrays(
        [relative_starts, spans.values], ["start", "length"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    remaining = RaggedArray(
        texts.values[keep_mask],
        lengths_to_offsets(texts.lengths - spans.totals(spans.values)),
    )
    return pa.ListArray.from_arrays(
        spans.offsets, span_structs
    ), remaining.binary().cast(pa.binary())
