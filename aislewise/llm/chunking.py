"""Content-defined chunking, and token repair at the boundaries of independently encoded chunks.

A token sequence is the byte-pair encoding of its text if and only if every adjacent token pair is the
encoding of that pair's text (Berglund and van der Merwe 2023), and the split pattern needs only a few
bytes of context. Two encodings can therefore be spliced at any matching token far enough from their
truncated ends.
"""

import numpy as np

from aislewise.llm.arrays import RaggedArray, lengths_to_offsets, spans
from aislewise.llm.texts import is_char_start
from aislewise.llm.vocabulary import BpeEncoder

_HASH_WINDOW_BYTES = 16
_HASH_MULTIPLIER = 0x9E3779B1
_NO_TOKEN = -1


def content_defined_chunks(texts: RaggedArray, average_bytes: int) -> RaggedArray:
    """Split texts at character boundaries where a rolling hash of the last 16 bytes is below a threshold.

    Identical passages get the same split points regardless of offset. No chunk is empty or spans two texts.
    """
    rolling_hash = texts.values * np.uint32(_HASH_MULTIPLIER)
    for step in range(_HASH_WINDOW_BYTES.bit_length() - 1):
        width = 1 << step
        rolling_hash[width:] += rolling_hash[:-width] * np.uint32(
            pow(_HASH_MULTIPLIER, width, 1 << 32)
        )
    candidates = np.flatnonzero(rolling_hash < (1 << 32) // average_bytes)
    candidates = candidates[
        is_char_start(texts.values[candidates])
        & (candidates - texts.offsets[texts.row_at(candidates)] >= _HASH_WINDOW_BYTES)
    ]
    boundaries = candidates[np.diff(candidates, prepend=0) >= _HASH_WINDOW_BYTES]
    return RaggedArray(texts.values, np.union1d(boundaries, texts.offsets))


def repair_chunk_boundaries(
    texts: RaggedArray,
    chunks: RaggedArray,
    chunk_token_ids: np.ndarray,
    encoder: BpeEncoder,
) -> RaggedArray:
    """Merge the token ids of independently encoded chunks into the token ids of each text.

    A window around each chunk boundary is re-encoded, doubling in size until its tokens match the
    chunks on both sides or it covers the whole text.
    """
    token_at_offset = np.full(len(texts.values), _NO_TOKEN, np.int32)
    token_at_offset[
        lengths_to_offsets(encoder.spellings.sizes[chunk_token_ids])[:-1]
    ] = chunk_token_ids
    boundaries = np.setdiff1d(chunks.offsets, texts.offsets)
    radius = 3 * encoder.context_bytes
    while len(boundaries):
        boundaries = _splice_windows(
            texts, token_at_offset, boundaries, radius, encoder
        )
        radius = 2 * radius
    token_starts = np.flatnonzero(token_at_offset != _NO_TOKEN)
    return RaggedArray(
        token_at_offset[token_starts], np.searchsorted(token_starts, texts.offsets)
    )


def _splice_windows(
    texts: RaggedArray,
    token_at_offset: np.ndarray,
    boundaries: np.ndarray,
    radius: int,
    encoder: BpeEncoder,
) -> np.ndarray:
    """Update ``token_at_offset`` in place for windows that match on both sides, and return the unresolved boundaries."""
    text_idx = texts.row_at(boundaries)
    starts_window = np.concatenate(
        [[True], (np.diff(text_idx) > 0) | (np.diff(boundaries) > 2 * radius)]
    )
    first_boundary = boundaries[starts_window]
    last_boundary = boundaries[np.roll(starts_window, -1)]
    text_start = texts.offsets[text_idx[starts_window]]
    text_end = texts.offsets[text_idx[starts_window] + 1]
    window_start = _align_to_char_start(
        texts.values, np.maximum(first_boundary - radius, text_start)
    )
    window_end = _align_to_char_start(
        texts.values, np.minimum(last_boundary + radius, text_end)
    )

    windows = texts.cut(window_start, window_end - window_start)
    reencoded = encoder.encode(windows)
    window_idx = reencoded.per_value(np.arange(len(reencoded)))
    token_sizes = encoder.spellings.sizes[reencoded.values]
    token_starts = (
        lengths_to_offsets(token_sizes)[:-1]
        + (window_start - windows.offsets[:-1])[window_idx]
    )

    def match_tokens_between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        has_context = (
            np.minimum(
                token_starts - lower[window_idx],
                upper[window_idx] - token_starts - token_sizes,
            )
            >= encoder.context_bytes
        )
        return has_context & (token_at_offset[token_starts] == reencoded.values)

    left = np.where(window_start == text_start, window_start, -1)
    right = np.where(window_end == text_end, window_end, -1)
    for splice_points, is_match in (
        (left, match_tokens_between(window_start, first_boundary)),
        (right, match_tokens_between(last_boundary, window_end)),
    ):
        splice_points[window_idx[is_match]] = token_starts[is_match]

    is_resolved = (left >= 0) & (right >= 0)
    token_at_offset[spans(left[is_resolved], (right - left)[is_resolved])] = _NO_TOKEN
    splice_mask = (
        is_resolved[window_idx]
        & (token_starts >= left[window_idx])
        & (token_starts < right[window_idx])
    )
    token_at_offset[token_starts[splice_mask]] = reencoded.values[splice_mask]
    return boundaries[~is_resolved[np.cumsum(starts_window) - 1]]


def _align_to_char_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Move positions inside a multi-byte UTF-8 character back to its first byte."""
    for _ in range(3):
        positions = positions - (
            (positions < len(data)) & ~is_char_start(data.take(positions, mode="clip"))
        )
    return positions
