"""BPE token counting with a min-heap and a doubly linked list, without looking up token ids."""

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from aislewise.llm.arrays import RaggedArray, lengths_to_offsets
from aislewise.llm.tables import select_id_and_text
from aislewise.llm.texts import iter_text_batches
from aislewise.llm.vocabulary import (
    BoundedCache,
    concat_words,
    distribute_tokenizer,
    pretokenize,
)


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, in one pass without a shuffle.

    Counts match the tokenizers library, and a special token counts as one token. Null or empty texts
    have zero bytes and zero tokens, and long texts are not truncated. Duplicate rows and null ids are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    get_counter = distribute_tokenizer(
        documents.sparkSession, tokenizer_path, TokenCounter
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": texts.lengths,
                    "n_tokens": get_counter()(texts),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


def count_bpe_tokens(piece: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of tokens left after applying all BPE merges, lowest rank first and leftmost on ties."""
    n_symbols = len(piece)
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(piece)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the list, since index -1 also refers to it.
    symbols = [*piece, None]
    next_indices = list(range(1, n_symbols + 2))
    prev_indices = list(range(-1, n_symbols))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_indices[left] = next_indices[right]
        predecessor, prev_indices[successor] = prev_indices[left], left
        n_merges += 1
        if (rank := ranks.get((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_symbols - n_merges


class TokenCounter:
    """Counts tokens per text, caching the count for each distinct word."""

    def __init__(self, content: str):
        spec = json.loads(content)
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merge_pairs)}
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._counts_of = BoundedCache()

    def __call__(self, texts: RaggedArray) -> np.ndarray:
        words, text_offsets = pretokenize(texts)
        unique_words, inverse_indices = words.distinct()
        counts = np.array(self._counts_of(unique_words, self._count_words), np.int64)
        return RaggedArray(inverse_indices, text_offsets).totals(
            counts[inverse_indices]
        )

    def _count_words(self, word_bytes: list[bytes]) -> list[int]:
        words = RaggedArray.of_texts(word_bytes)
        piece_lengths, counts = [], []
        for chunk in concat_words(words):
            for i, part in enumerate(self._special.split(chunk)):
                if i % 2:
                    piece_lengths.append(len(part.encode()))
                    counts.append(1)
                else:
                    pieces = [
                        piece for piece, _ in self._splitter.pre_tokenize_str(part)
                    ]
                    piece_lengths.extend(map(len, pieces))
                    counts.extend(
                        count_bpe_tokens(piece, self._ranks) for piece in pieces
                    )
        first_piece_indices = np.searchsorted(
            lengths_to_offsets(piece_lengths), words.offsets
        )
        return np.diff(lengths_to_offsets(counts)[first_piece_indices]).tolist()
