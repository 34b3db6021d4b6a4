"""Group spelling variants by mapping rare words to a much more frequent word at edit distance 1.

Two distinct words whose lengths differ by at most one are at edit distance 1 if their common prefix and suffix
lengths sum to at least the longer length minus one. Such words share the first or second half of the shorter word,
so these halves serve as blocking keys. Candidates are compared in dense blocks of padded code point matrices.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import rebatch_by_key
from aislewise.llm.links import assign_tiles
from aislewise.llm.tables import select_id_and_text, sanitize_text
from aislewise.operators.joins import lookup
from aislewise.operators.reshape import explode_literals
from aislewise.session import materialize, materialize_and_release, get_parallelism

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PADDING = np.iinfo(np.uint32).max
_BLOCK_WORDS = 96
_WORD_BATCH_SIZE = 8192


def extract_word_occurrences(documents: DataFrame, min_length: int = 6) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of ``min_length`` or more Latin-1 letters.

    Only A-Z is lowercased. Null and empty texts yield no words, long texts are not truncated, and duplicate
    rows are counted separately. Empty input returns no rows, and other columns are ignored.
    """
    word = F.col("word")
    matches = F.explode(
        F.regexp_extract_all(
            "text", F.lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
        )
    ).alias("word")
    is_ascii = F.length(word) == F.octet_length(word)
    lowercased = F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return (
        select_id_and_text(documents)
        .select("doc_id", matches)
        .withColumn("word", lowercased)
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    tile_words: int = 1024,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for words meeting both minimums.

    Each row of ``occurrences`` is one occurrence of its ``word``, and ``n`` counts them. Two words are neighbors
    if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its most frequent
    neighbor (the smallest on ties) if that neighbor is at least ``ratio`` times as frequent, and null otherwise.
    ``root`` is the last word in the chain of forms. A task compares about ``2 * tile_words`` words at a time.

    Null and empty words are skipped, and long words are not truncated. Empty input returns no rows,
    and other columns are ignored.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "Expected a ratio above 1, so that forms cannot run in a circle, and a positive length"
        )
    word_counts = occurrences.groupBy(sanitize_text("word").alias("word")).agg(
        F.count("*").alias("n")
    )
    words = materialize_and_release(word_counts.filter(F.col("n") >= min_count)).filter(
        F.length("word") >= min_length
    )
    neighbors = _near_words(_build_candidate_tiles(words, min_length, tile_words))
    best = F.min(
        F.when(
            F.col("form").isNotNull(),
            F.struct((-F.col("form_n")).alias("rank"), "form", "form_n"),
        )
    )
    dominant = F.when(F.col("best.form_n") >= ratio * F.col("n"), F.col("best"))
    forms = materialize_and_release(
        words.unionByName(neighbors, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            best.alias("best"),
        )
        .select(
            "word",
            "n",
            "n_near",
            dominant["form"].alias("form"),
            dominant["form_n"].alias("form_n"),
        )
    )
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_single_edit_pairs(words: list[str], groups: np.ndarray) -> np.ndarray:
    """Return both word indices and the common prefix length for each same-group pair at edit distance 1.

    The words of each group must be distinct and contiguous.
    """
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    indices = np.arange(len(words))
    forward = _to_code_point_matrix(words, lengths)
    backward = _to_code_point_matrix([word[::-1] for word in words], lengths)
    run_ids = np.cumsum(groups != np.roll(groups, 1))
    group_ends = np.searchsorted(run_ids, run_ids, "right")
    matches = []
    for start in range(0, len(words), _BLOCK_WORDS):
        left = slice(start, start + _BLOCK_WORDS)
        right = slice(start, group_ends[left][-1])
        pair_mask = (indices[left, None] < indices[right]) & (
            indices[right] < group_ends[left, None]
        )
        prefix, suffix = (
            _common_prefix_lengths(matrix[:, left], matrix[:, right], pair_mask)
            for matrix in (forward, backward)
        )
        left_idx, right_idx = np.nonzero(
            pair_mask
            & (prefix + suffix >= np.maximum(lengths[left, None], lengths[right]) - 1)
        )
        matches.append(
            np.column_stack(
                [start + left_idx, start + right_idx, prefix[left_idx, right_idx]]
            )
        )
    matches = np.concatenate(matches)
    return matches[np.ptp(lengths[matches[:, :2]], axis=1) <= 1]


def _to_code_point_matrix(words: list[str], lengths: np.ndarray) -> np.ndarray:
    """Return a matrix of code points with one column per word, padded to the length of the longest word."""
    matrix = np.full((len(words), lengths.max()), _PADDING, np.uint32)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.frombuffer(
        "".join(words).encode("utf-32-le"), "<u4"
    )
    return np.ascontiguousarray(matrix.T)


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of ``left`` and ``right`` columns selected by ``pair_mask``."""
    still_matching = pair_mask.copy()
    prefix_lengths = np.zeros(pair_mask.shape, np.min_scalar_type(2 * len(left)))
    for left_row, right_row in zip(left, right):
        still_matching &= left_row[:, None] == right_row
        if not still_matching.any():
            break
        prefix_lengths += still_matching.view(np.uint8)
    return prefix_lengths


def _build_candidate_tiles(
    words: DataFrame, min_length: int, tile_words: int
) -> DataFrame:
    """Assign each word to tiles keyed by either half, as both the shorter (``kind`` 0) and longer (1) word of a pair."""
    shorter_length = F.col("shorter")
    head_length = F.floor(F.col("shorter") / 2)
    half = F.when(F.col("by_head"), F.left("node", head_length)).otherwise(
        F.right("node", shorter_length - head_length)
    )
    keyed_words = (
        words.withColumnRenamed("word", "node")
        .withColumn("kind", explode_literals((0, 1)))
        .withColumn("shorter", F.length("node") - F.col("kind"))
        .filter(shorter_length >= min_length)
        .withColumn("by_head", explode_literals((True, False)))
        .withColumn("region", F.xxhash64(shorter_length, "by_head", half))
    )
    return assign_tiles(
        keyed_words,
        F.lit(1),
        tile_words,
        lambda kind, other_kind: kind + other_kind < 2,
    ).drop("region")


def _near_words(tiles: DataFrame) -> DataFrame:
    """For each word with neighbors in a tile, return the neighbor count and the most frequent neighbor as ``form``."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "tile", _WORD_BATCH_SIZE):
            starts = np.flatnonzero(np.diff(rows["shorter"].to_numpy(), prepend=0))
            yield from (
                _summarize_neighbors(rows[start:end])
                for start, end in pairwise([*starts, len(rows)])
            )

    sorted_tiles = tiles.repartition(
        get_parallelism(tiles.sparkSession), "tile"
    ).sortWithinPartitions("shorter", "tile")
    return sorted_tiles.mapInArrow(
        compare_tiles, "word string, n_near long, form string, form_n long"
    )


def _summarize_neighbors(rows: pa.RecordBatch) -> pa.RecordBatch:
    kind, side, by_head = (
        rows[name].to_numpy(False) for name in ("kind", "side", "by_head")
    )
    left, right, prefix_length = find_single_edit_pairs(
        rows["node"].to_pylist(), rows["tile"].to_numpy()
    ).T
    # A pair that shares both halves is found twice, so count it only under its first half.
    should_count = (
        by_head[left] | (prefix_length < rows["shorter"][0].as_py() // 2)
    ) & (side[left] & side[right] == 0)
    edges = np.array([left, right])[:, should_count & (kind[left] + kind[right] < 2)]
    rank_order = pc.sort_indices(
        rows, [("n", "descending"), ("node", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(rows), len(rows))
    np.minimum.at(best_rank, edges, np.argsort(rank_order)[edges[::-1]])
    matched_idx, counts = np.unique_counts(edges)
    words = rows["node"].take(matched_idx)
    forms = rows.take(rank_order[best_rank[matched_idx]])
    return pa.record_batch(
        {"word": words, "n_near": counts, "form": forms["node"], "form_n": forms["n"]}
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping.

    Chains are short because counts grow geometrically along them, and each iteration halves their length.
    """
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        joined = materialize(
            lookup(roots, roots.toDF("root", "further"), ["root"], "left")
        )
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further is not null").isEmpty():
            return roots
