"""Detect benchmark items in documents by approximate substring matching, in a single document scan.

Item and document windows are hashed into buckets by repeated bit sampling of their CGK embeddings. The
scan extracts excerpts around windows whose buckets pass a Bloom filter, a join on the bucket produces
candidate excerpt-item pairs, and exact edit distance verifies them. Items and their buckets stay in
DataFrames regardless of benchmark size. Texts are compared as lowercase UTF-8 bytes with a single space
between words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm import cgk
from aislewise.llm.arrays import RaggedArray
from aislewise.llm.key_filter import BlockedBloomFilter
from aislewise.llm.leak_keys import (
    CgkScheme,
    BlockingScheme,
    ExactSeedScheme,
    WholeWordScheme,
    estimate_required_walks,
)
from aislewise.llm.tables import ROW_KEY_SCHEMA, row_key, sanitize_text, exclude_by_key
from aislewise.llm.texts import (
    PUNCTUATION_TO_SPACE,
    WordTokenizedTexts,
    lowercase_texts,
    iter_text_batches,
)
from aislewise.operators.joins import lookup
from aislewise.session import materialize, get_parallelism

_MAX_TRIAL_ITEMS = 64
# On wider windows, edits permanently desynchronize the CGK walks, and the walk tables get too large for a task.
_MAX_WALK_WIDTH = 1024


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match tolerance and recall settings for decontamination.

    ``edit_rate`` is the maximum edit distance as a fraction of an item's length in bytes. Exact matches
    are always found. For matches at the maximum distance, CGK walks are added until calibration trials
    reach ``recall``. If ``most_walks`` is not enough, or items are several kilobytes long, matching falls
    back to exact seeds, which have no false negatives. Items shorter than ``min_fuzzy_bytes`` require an
    exact whole-word match, because fuzzy or partial-word matches would occur by chance. ``filter_bytes``
    caps the size of the Bloom filter broadcast to executors. It never affects the result, but a filter
    smaller than about four times the benchmark's size lets many false positives into the join.
    """

    edit_rate: float = 0.05
    recall: float = 0.95
    min_fuzzy_bytes: int = 20
    most_walks: int = 64
    filter_bytes: int = 128 << 20
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.edit_rate < 1 or not 0 < self.recall <= 1:
            raise ValueError("edit_rate must be in [0, 1) and recall in (0, 1]")

    def allowed_edits(self, item_bytes: int) -> int:
        """Return the maximum edit distance at which an item of this length still matches."""
        return int(item_bytes * self.edit_rate)


@dataclass(frozen=True)
class LengthBand:
    """A group of items with lengths within a factor of two that share a window size, or short items of equal length."""

    shortest: int
    longest: int
    n_items: int
    samples: int = 0
    walks: int = 0

    def scheme(self, config: DecontaminationConfig) -> BlockingScheme:
        """Return the blocking scheme that assigns this band's items and document windows to buckets."""
        if self.shortest < config.min_fuzzy_bytes:
            return WholeWordScheme(self.shortest)
        if not self.walks:
            return ExactSeedScheme(self.shortest, config.edit_rate)
        window_spec = cgk.WindowSpec.sized_for(self.shortest)
        return CgkScheme(
            window_spec,
            list(
                islice(
                    cgk.walks(window_spec.width, self.samples, config.seed), self.walks
                )
            ),
        )

    def longest_passage(self, config: DecontaminationConfig) -> int:
        """Return the maximum length in bytes of a match for any item in this band."""
        return self.longest + (
            0
            if self.shortest < config.min_fuzzy_bytes
            else config.allowed_edits(self.longest)
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the document ``key``, ``item_id`` and minimum ``edits`` for each matching document-item pair."""
    items_df = normalize_benchmark_items(benchmark)
    bands = plan_length_bands(items_df, config)
    buckets_df = _build_item_buckets(items_df, bands, config)
    excerpts_df = _find_candidate_excerpts(
        documents,
        BlockedBloomFilter.of(buckets_df, "bucket", config.filter_bytes),
        bands,
        config,
    )
    collisions_df = lookup(
        excerpts_df.select("excerpt", F.explode("buckets").alias("bucket")),
        buckets_df,
        ["bucket"],
    )
    candidates_df = lookup(
        excerpts_df.drop("buckets"),
        materialize(collisions_df.drop("bucket").distinct()),
        ["excerpt"],
    )
    verified_df = _verify_candidates(lookup(candidates_df, items_df, ["item"]), config)
    return verified_df.groupBy("key", "item_id").agg(F.min("edits").alias("edits"))


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, and the closest ``item_id`` with its ``edits``, for every row.

    Ties are broken by the smallest item id, and duplicate items count once. Null and empty texts are never
    flagged, items with no words never match, and long texts are searched in full. Duplicate rows and null
    ids are preserved. An empty benchmark flags no documents, and empty input returns no rows.
    Other columns are ignored.
    """
    leaks_by_key = find_leaks(documents, benchmark, config).groupBy("key")
    best_match = F.min(F.struct("edits", "item_id"))
    summary_df = leaks_by_key.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), best_match.alias("best")
    )
    return lookup(
        documents.select(row_key()), materialize(summary_df), ["key"], "left"
    ).select(
        "key.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        "best.edits",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    return exclude_by_key(documents, find_leaks(documents, benchmark, config))


def normalize_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate, normalize and materialize the benchmark items, dropping those with no words.

    The result has a surrogate key ``item``, the ``item_id`` and the normalized ``text``.
    """

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            normalized = _normalize_texts(texts)
            trimmed = normalized.cut(
                normalized.offsets[:-1], np.maximum(normalized.lengths - 1, 0)
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"], "text": trimmed.binary()}
            ).filter(trimmed.lengths > 0)

    sanitized_df = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    distinct_df = sanitized_df.repartition(
        get_parallelism(benchmark.sparkSession), "item_id", "text"
    ).distinct()
    items_df = distinct_df.mapInArrow(normalize_batches, "item_id long, text binary")
    return materialize(items_df.withColumn("item", F.monotonically_increasing_id()))


def plan_length_bands(
    items_df: DataFrame, config: DecontaminationConfig
) -> list[LengthBand]:
    """Group the output of ``normalize_benchmark_items`` into length bands.

    One task per band calibrates the number of CGK walks by running trials on a small sample of items.
    """
    item_bytes = F.octet_length("text")
    is_fuzzy = item_bytes >= config.min_fuzzy_bytes
    min_length = items_df.agg(F.min(F.when(is_fuzzy, item_bytes))).first()[0] or 1
    banded_df = items_df.withColumn(
        "band",
        F.when(is_fuzzy, F.length(F.bin(F.floor(item_bytes / min_length)))).otherwise(
            -item_bytes
        ),
    )
    band_stats_df = banded_df.groupBy("band").agg(
        F.min(item_bytes), F.max(item_bytes), F.count("*")
    )
    bands = {band_id: LengthBand(*stats) for band_id, *stats in band_stats_df.collect()}
    window_specs = {
        band_id: cgk.WindowSpec.sized_for(band.shortest)
        for band_id, band in bands.items()
        if band_id > 0
    }

    def calibrate_band(table: pa.Table) -> pa.Table:
        band_id = table["band"][0].as_py()
        trial_items = RaggedArray.of_texts(sorted(table["text"].to_pylist()))
        window_spec = window_specs[band_id]
        num_samples = cgk.required_sample_count(
            trial_items, bands[band_id].n_items, window_spec
        )
        walks = cgk.walks(window_spec.width, num_samples, config.seed)
        num_walks = estimate_required_walks(
            trial_items,
            window_spec,
            walks,
            config.edit_rate,
            config.recall,
            config.most_walks,
        )
        return pa.table(
            {"band": [band_id], "samples": [num_samples], "walks": [num_walks]}
        )

    sample_rank = F.row_number().over(
        Window.partitionBy("band").orderBy(F.xxhash64("text"))
    )
    cgk_items_df = banded_df.filter(
        F.col("band").isin(
            [
                band_id
                for band_id, spec in window_specs.items()
                if spec.width <= _MAX_WALK_WIDTH
            ]
        )
    )
    trial_groups = (
        cgk_items_df.select("band", "text", sample_rank.alias("drawn"))
        .filter(F.col("drawn") <= _MAX_TRIAL_ITEMS)
        .groupBy("band")
    )
    for band_id, num_samples, num_walks in trial_groups.applyInArrow(
        calibrate_band, "band long, samples long, walks long"
    ).collect():
        bands[band_id] = replace(bands[band_id], samples=num_samples, walks=num_walks)
    return sorted(bands.values(), key=lambda band: band.shortest)


def bounded_edit_distance(item: bytes, passage: bytes, max_edits: int) -> int | None:
    """Return the substring edit distance, or ``None`` if it exceeds ``max_edits``.

    Prefilters by the pigeonhole principle: any match contains one of ``max_edits + 1`` seeds unchanged.
    """
    if (
        any(seed in passage for seed in _split_into_seeds(item, max_edits))
        and (edits := substring_edit_distance(item, passage)) <= max_edits
    ):
        return edits
    return None


def substring_edit_distance(item: bytes, passage: bytes) -> int:
    """Return the minimum edit distance between an item and any substring of a passage.

    Uses the bit-vector algorithm of Myers (1999).
    """
    if item in passage:
        return 0
    match_masks = [0] * 256
    for i, byte in enumerate(item):
        match_masks[byte] |= 1 << i
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    min_distance = len(item)
    for byte in passage:
        match_or_neg = match_masks[byte] | vert_neg
        diag_zero = (
            ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_neg = diag_zero & horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
    return min_distance


def _build_item_buckets(
    items_df: DataFrame, bands: Sequence[LengthBand], config: DecontaminationConfig
) -> DataFrame:
    """Return a row for each ``item`` and ``bucket`` its windows hash to. Buckets are materialized as arrays for faster reads."""

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schemes = [band.scheme(config) for band in bands]
        for batch, texts in iter_text_batches(batches):
            for band, scheme in zip(bands, schemes):
                band_rows = np.flatnonzero(
                    (texts.lengths >= band.shortest) & (texts.lengths <= band.longest)
                )
                band_texts = texts.take(band_rows)
                item_keys = batch["item"].to_numpy()[band_rows]
                for starts, keys in scheme.of_items(band_texts):
                    item_idx, first_window = np.unique(
                        band_texts.row_at(starts), return_index=True
                    )
                    buckets = RaggedArray(
                        keys.ravel().view(np.int64),
                        np.append(first_window, len(starts)) * keys.shape[1],
                    )
                    yield pa.record_batch(
                        {"item": item_keys[item_idx], "buckets": buckets.lists()}
                    )

    buckets_df = items_df.mapInArrow(compute_buckets, "item long, buckets array<long>")
    materialized_df = materialize(
        buckets_df.withColumn("buckets", F.array_distinct("buckets"))
    )
    return materialized_df.select("item", F.explode("buckets").alias("bucket"))


def _find_candidate_excerpts(
    documents: DataFrame,
    bloom_filter: BlockedBloomFilter,
    bands: Sequence[LengthBand],
    config: DecontaminationConfig,
) -> DataFrame:
    """Scan the documents and materialize each ``excerpt`` id with its ``key``, ``passage`` and candidate ``buckets``."""
    broadcast_pages = documents.sparkSession.sparkContext.broadcast(bloom_filter.pages)
    probes = bloom_filter.probes

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schemes = [band.scheme(config) for band in bands]
        local_filter = BlockedBloomFilter(broadcast_pages.value, probes)
        for batch, texts in iter_text_batches(batches):
            normalized = _normalize_texts(texts)
            for band, scheme in zip(bands, schemes):
                row_idx, passages, buckets = _extract_excerpts(
                    normalized, scheme, local_filter, band.longest_passage(config)
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_idx),
                        "passage": passages.binary(),
                        "buckets": buckets.lists(),
                    }
                )

    texts_df = documents.select(row_key(), sanitize_text().alias("text"))
    excerpts_df = texts_df.mapInArrow(
        scan_batches, f"key {ROW_KEY_SCHEMA}, passage binary, buckets array<long>"
    )
    materialized_df = materialize(
        excerpts_df.withColumns(
            {
                "excerpt": F.monotonically_increasing_id(),
                "buckets": F.array_distinct("buckets"),
            }
        )
    )
    broadcast_pages.destroy()
    return materialized_df


def _extract_excerpts(
    texts: RaggedArray,
    scheme: BlockingScheme,
    bloom_filter: BlockedBloomFilter,
    max_match_bytes: int,
) -> tuple[np.ndarray, RaggedArray, RaggedArray]:
    """Return the row index, bytes and buckets of excerpts around the windows that pass the Bloom filter.

    Excerpts cover every passage of up to ``max_match_bytes`` around such a window. Nearby windows share
    an excerpt, whose size is bounded by item length rather than document length.
    """
    hits = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for starts, keys in scheme.of_texts(texts):
        hit_idx = bloom_filter.passing(keys.ravel())
        hits.append((starts[hit_idx // keys.shape[1]], keys.ravel()[hit_idx]))
    starts, buckets = map(np.concatenate, zip(*hits))
    hit_rows = texts.row_at(starts)
    segment_starts = starts - (starts - texts.offsets[hit_rows]) % (4 * max_match_bytes)
    hit_offsets = np.append(
        np.flatnonzero(np.diff(segment_starts, prepend=-1)), len(starts)
    )
    first_hit = starts[hit_offsets[:-1]]
    last_hit = starts[hit_offsets[1:] - 1]
    row_idx = hit_rows[hit_offsets[:-1]]
    padding = 0 if isinstance(scheme, WholeWordScheme) else max_match_bytes
    begin = np.maximum(first_hit - padding, texts.offsets[row_idx])
    end = np.minimum(last_hit + scheme.width + padding, texts.offsets[row_idx + 1])
    return (
        row_idx,
        texts.cut(begin, end - begin),
        RaggedArray(buckets.view(np.int64), hit_offsets),
    )


def _verify_candidates(
    candidates_df: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return ``key``, ``item_id`` and ``edits`` for candidates whose ``passage`` contains a match for the item's ``text``."""

    def compute_edits(item: bytes, passage: bytes) -> int | None:
        if len(item) < config.min_fuzzy_bytes:
            return 0 if b" %b " % item in b" %b " % passage else None
        return bounded_edit_distance(item, passage, config.allowed_edits(len(item)))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = pa.array(
                map(
                    compute_edits,
                    batch["text"].to_pylist(),
                    batch["passage"].to_pylist(),
                ),
                pa.int64(),
            )
            yield batch.select(["key", "item_id"]).append_column("edits", edits).filter(
                edits.is_valid()
            )

    pairs_df = candidates_df.select("key", "item_id", "text", "passage")
    return pairs_df.mapInArrow(
        verify_batches, f"key {ROW_KEY_SCHEMA}, item_id long, edits long"
    )


def _split_into_seeds(item: bytes, max_edits: int) -> list[bytes]:
    """Split an item into ``max_edits + 1`` seeds, so that ``max_edits`` edits leave at least one unchanged."""
    return [
        item[start:end]
        for start, end in pairwise(
            len(item) * n // (max_edits + 1) for n in range(max_edits + 2)
        )
    ]


def _normalize_texts(texts: RaggedArray) -> RaggedArray:
    return WordTokenizedTexts(lowercase_texts(texts), PUNCTUATION_TO_SPACE).texts
