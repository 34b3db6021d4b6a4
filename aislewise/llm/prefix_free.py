"""Suffix sorting by prefix-free parsing (Boucher et al. 2019) for the texts within a single task.

A ``width``-byte window is a trigger if its first or last 4-gram has the minimum rolling hash (a closed syncmer,
Edgar 2021). This depends only on the window's contents and bounds the gap between consecutive triggers.
A phrase runs from the second byte of one trigger to the end of the next. The dictionary is the set of distinct
phrases, and the parse is the texts encoded as phrase ids.

The phrase suffixes that contain a trigger form a prefix-free set. A text suffix can therefore be sorted first by
the remainder of its phrase, ranked by the dictionary's suffix array, and then by the following phrases, ranked by
the parse's suffix array. The bytes of each phrase are sorted only once, regardless of how often it occurs.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from aislewise.llm.arrays import (
    RaggedArray,
    splitmix64,
    lengths_to_offsets,
    range_minima,
    spans,
)

_NGRAM_BYTES = 4
_HASH_BASE = 0x9E3779B1
_BATCH_BYTES = 1 << 16


class SuffixOrder(NamedTuple):
    """Suffix positions in sorted order, with a flag for each suffix whose prefix equals its predecessor's."""

    positions: np.ndarray
    repeats: np.ndarray


def max_trigger_width(length: int) -> int:
    """Return the largest width for which every string of ``length`` bytes is guaranteed to contain a trigger."""
    return (length + _NGRAM_BYTES + 1) // 2


def find_triggers(texts: RaggedArray, width: int) -> RaggedArray:
    """Return the trigger start positions of each text, as offsets into ``texts.values``."""
    num_ngrams = width - _NGRAM_BYTES + 1
    trigger_batches = [np.empty(0, np.intp)]
    for batch_offset in range(0, len(texts.values) - width + 1, _BATCH_BYTES):
        byte_hashes = texts.values[
            batch_offset : batch_offset + _BATCH_BYTES + width - 1
        ] * np.uint32(_HASH_BASE)
        bigram_hashes = byte_hashes[:-1] * np.uint32(_HASH_BASE) + byte_hashes[1:]
        minima = hashes = (
            bigram_hashes[:-2] * np.uint32(_HASH_BASE**2 % 2**32) + bigram_hashes[2:]
        )
        while (window_size := len(hashes) - len(minima) + 1) < num_ngrams:
            shift = min(window_size, num_ngrams - window_size)
            minima = np.minimum(minima[:-shift], minima[shift:])
        trigger_batches.append(
            batch_offset
            + np.flatnonzero(
                (minima == hashes[: len(minima)]) | (minima == hashes[num_ngrams - 1 :])
            )
        )
    starts = np.concatenate(trigger_batches)
    starts = starts[starts + width <= texts.offsets[texts.row_at(starts) + 1]]
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets))


def compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute a 64-bit hash of the ``width`` bytes at each start offset. ``width`` must be at least 8."""
    uint64_view = _sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes = splitmix64(hashes + uint64_view[starts + offset])
    return hashes.view(np.int64)


def count_suffixes_by_phrase(
    texts: RaggedArray, triggers: RaggedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigger's phrase start and how many suffixes of at least ``length`` bytes have it as first trigger."""
    starts = np.maximum(
        np.append(0, triggers.values + 1)[:-1], triggers.per_value(texts.offsets[:-1])
    )
    return starts, np.maximum(
        np.minimum(triggers.values, triggers.per_value(texts.offsets[1:]) - length)
        - starts
        + 1,
        0,
    )


def sort_suffixes(texts: RaggedArray, length: int) -> SuffixOrder:
    """Sort suffixes of at least ``length`` bytes and flag those whose first ``length`` bytes match the predecessor."""
    width = max_trigger_width(length)
    triggers = find_triggers(texts, width)
    starts = np.insert(triggers.values + 1, triggers.offsets[:-1], texts.offsets[:-1])
    ends = np.insert(triggers.values + width, triggers.offsets[1:], texts.offsets[1:])
    encoded = texts.cut(starts, ends - starts).binary().dictionary_encode()
    dictionary = RaggedArray.of_texts(encoded.dictionary)
    parse = RaggedArray(
        encoded.indices.to_numpy(), triggers.offsets + np.arange(len(texts) + 1)
    )

    phrase_ranks = rank_strings(
        dictionary.values, dictionary.offsets[:-1], dictionary.lengths
    )
    parse_order = _build_parse_suffix_array(parse, phrase_ranks)
    parse_ranks = np.argsort(parse_order)
    suffix_lengths = parse.per_value(texts.offsets[1:]) - starts
    parse_lcp = _adjacent_lcp_lengths(
        texts.values, starts[parse_order], suffix_lengths[parse_order], length
    )

    suffix_counts = np.insert(
        count_suffixes_by_phrase(texts, triggers, length)[1], triggers.offsets[1:], 0
    )
    phrase_idx = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
    phrase_offsets = spans(np.zeros_like(suffix_counts), suffix_counts)
    suffix_ranks = _dictionary_suffix_ranks(dictionary, parse.values, suffix_counts)
    dict_ranks = suffix_ranks.values[
        suffix_ranks.offsets[parse.values][phrase_idx] + phrase_offsets
    ]
    order = np.argsort(dict_ranks * len(parse_ranks) + parse_ranks[phrase_idx + 1])

    phrase_idx = phrase_idx[order]
    dict_ranks = dict_ranks[order]
    positions = starts[phrase_idx] + phrase_offsets[order]
    next_ranks = parse_ranks[phrase_idx + 1]
    tied = 1 + np.flatnonzero(dict_ranks[1:] == dict_ranks[:-1])
    lcp_lengths = range_minima(parse_lcp, next_ranks[tied - 1], next_ranks[tied])
    is_repeat = np.zeros(len(order), bool)
    is_repeat[tied] = (
        starts[phrase_idx[tied] + 1] - positions[tied] + lcp_lengths >= length
    )
    return SuffixOrder(positions, is_repeat)


def rank_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rank byte ranges by the number of lexicographically smaller ranges, refining ties seven bytes at a time."""
    uint64_view = _sliding_uint64(data)
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    offset = 0
    while len(tied):
        remaining_bytes = np.minimum(lengths[tied] - offset, 8).astype(np.uint64)
        unused_bits = 64 - 8 * np.minimum(remaining_bytes, 7)
        keys = (
            uint64_view[starts[tied] + offset] >> unused_bits << unused_bits
            | remaining_bytes
        )
        order = np.lexsort([keys, ranks[tied]]) if offset else np.argsort(keys)
        tied, keys, positions = tied[order], keys[order], np.arange(len(tied))
        was_group_start = np.diff(ranks[tied], prepend=-1) != 0
        is_group_start = was_group_start | (keys != np.roll(keys, 1))
        ranks[tied] += np.maximum.accumulate(
            positions * is_group_start
        ) - np.maximum.accumulate(positions * was_group_start)
        tied = tied[
            ~(is_group_start & np.roll(is_group_start, -1)) & (keys & 0xFF == 8)
        ]
        offset = offset + 7
    return ranks


def _dictionary_suffix_ranks(
    dictionary: RaggedArray, parse: np.ndarray, suffix_counts: np.ndarray
) -> RaggedArray:
    """Rank the longest suffixes of each phrase, up to the maximum ``suffix_counts`` across its occurrences."""
    max_counts = np.zeros(len(dictionary), np.int64)
    np.maximum.at(max_counts, parse, suffix_counts)
    starts = spans(dictionary.offsets[:-1], max_counts)
    ranks = rank_strings(
        dictionary.values,
        starts,
        np.repeat(dictionary.offsets[1:], max_counts) - starts,
    )
    return RaggedArray(ranks, lengths_to_offsets(max_counts))


def _build_parse_suffix_array(
    parse: RaggedArray, phrase_ranks: np.ndarray
) -> np.ndarray:
    """Build the suffix array over all texts' phrase sequences by prefix doubling (Manber and Myers 1993)."""
    ranks = phrase_ranks[parse.values]
    positions = np.arange(len(parse.values))
    ends = parse.per_value(parse.offsets[1:])
    for level in range(int(parse.lengths.max() - 1).bit_length()):
        next_positions = positions + (1 << level)
        next_ranks = np.where(
            next_positions < ends, ranks.take(next_positions, mode="clip") + 1, 0
        )
        ranks = np.unique_inverse(ranks * (len(ranks) + 1) + next_ranks).inverse_indices
    return np.argsort(ranks)


def _adjacent_lcp_lengths(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent byte ranges, capped at ``limit``."""
    prefixes = sliding_window_view(np.pad(data, (0, limit + 1)), limit + 1)[starts]
    is_mismatch = prefixes[1:] != prefixes[:-1]
    is_mismatch[:, limit] = True
    return np.minimum(is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data) + 1, ">u8", np.pad(data, (0, 8)), strides=1)
