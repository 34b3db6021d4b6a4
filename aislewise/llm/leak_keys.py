"""Blocking keys for joining benchmark items to the candidate passages that may contain them.

Each scheme covers items of similar length and hashes ``width``-byte windows of items and texts to 64-bit keys.
A scheme is determined by a few parameters and a random seed, so every task can rebuild it identically.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np

from aislewise.llm import cgk
from aislewise.llm.arrays import RaggedArray, splitmix64, spans
from aislewise.llm.texts import SPACE_BYTE

_NUM_TRIALS = 400
_MAX_SEED_BYTES = 32
_WINDOW_BATCH_SIZE = 1 << 16
# Fibonacci hashing: multiplying by 2**64 / golden ratio propagates any input difference to the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Batches of (ascending window start offsets, key matrix with one row per window).
KeyBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CgkScheme:
    """Bit-sampling LSH keys over the CGK embeddings of item-sized windows."""

    windows: cgk.WindowSpec
    walks: Sequence[cgk.RandomWalk]

    @property
    def width(self) -> int:
        return self.windows.width

    def of_items(self, items: RaggedArray) -> KeyBatches:
        return self._keys(items, self.windows.starts(items, every_offset=True))

    def of_texts(self, texts: RaggedArray) -> KeyBatches:
        return self._keys(texts, self.windows.starts(texts))

    def _keys(self, texts: RaggedArray, starts: np.ndarray) -> KeyBatches:
        table_salts = splitmix64(
            np.arange(len(self.walks) * cgk.KEYS_PER_WALK, dtype=np.uint64)
            + (self.width << 32)
        )
        for batch_starts, symbols in cgk.iter_window_symbols(texts, starts, self.width):
            yield batch_starts, (
                np.hstack([walk.keys(symbols) for walk in self.walks]) + table_salts
            ) * _HASH_MULTIPLIER


@dataclass(frozen=True)
class ExactSeedScheme:
    """Prefix keys for an item's ``k + 1`` segments. ``k`` edits leave one segment intact, so no match is missed."""

    shortest_item: int
    edit_rate: float

    @property
    def width(self) -> int:
        return min(
            max(int(self.shortest_item / (self.shortest_item * self.edit_rate + 1)), 1),
            _MAX_SEED_BYTES,
        )

    def of_items(self, items: RaggedArray) -> KeyBatches:
        num_segments = (items.lengths * self.edit_rate).astype(np.int64) + 1
        item_idx = np.repeat(np.arange(len(items)), num_segments)
        starts = (
            items.offsets[item_idx]
            + items.lengths[item_idx]
            * spans(np.zeros_like(num_segments), num_segments)
            // num_segments[item_idx]
        )
        return _hash_windows(items, starts, self.width)

    def of_texts(self, texts: RaggedArray) -> KeyBatches:
        return _hash_windows(
            texts,
            spans(texts.offsets[:-1], np.maximum(texts.lengths - self.width + 1, 0)),
            self.width,
        )


@dataclass(frozen=True)
class WholeWordScheme:
    """Exact-match keys for ``width``-byte items and word-aligned windows. Each word in a text must end with a space."""

    width: int

    def of_items(self, items: RaggedArray) -> KeyBatches:
        return _hash_windows(items, items.offsets[:-1], self.width)

    def of_texts(self, texts: RaggedArray) -> KeyBatches:
        ends = np.flatnonzero(texts.values[self.width :] == SPACE_BYTE) + self.width
        starts = ends[texts.values[ends - self.width - 1] == SPACE_BYTE] - self.width
        return _hash_windows(
            texts,
            starts[texts.row_at(starts) == texts.row_at(starts + self.width)],
            self.width,
        )


BlockingScheme = CgkScheme | ExactSeedScheme | WholeWordScheme


def estimate_required_walks(
    items: RaggedArray,
    windows: cgk.WindowSpec,
    walks: Iterator[cgk.RandomWalk],
    edit_rate: float,
    recall: float,
    max_walks: int,
) -> int:
    """Estimate the walks needed to exceed ``recall`` by one standard error on maximally edited items; 0 if not reached."""
    rng = np.random.default_rng(windows.width)
    source_rows = np.arange(_NUM_TRIALS) % len(items)
    trials = RaggedArray.of_texts(
        [
            _simulate_noisy_passage(items[row], edit_rate, windows.stride, rng)
            for row in source_rows
        ]
    )
    item_salts = splitmix64(np.arange(len(items), dtype=np.uint64))[:, None]
    is_matched = np.zeros(_NUM_TRIALS, bool)
    for num_walks, walk in enumerate(islice(walks, max_walks), 1):
        scheme = CgkScheme(windows, [walk])
        item_keys = np.concatenate(
            [
                keys + item_salts[items.row_at(starts)]
                for starts, keys in scheme.of_items(items)
            ]
        )
        for starts, keys in scheme.of_texts(trials):
            trial_idx = trials.row_at(starts)
            is_matched[
                trial_idx[
                    np.isin(keys + item_salts[source_rows[trial_idx]], item_keys).any(
                        axis=1
                    )
                ]
            ] = True
        if is_matched.mean() >= min(
            recall + math.sqrt(recall * (1 - recall) / _NUM_TRIALS), 1
        ):
            return num_walks
    return 0


def _simulate_noisy_passage(
    item: np.ndarray, edit_rate: float, max_padding: int, rng: np.random.Generator
) -> bytes:
    edited = bytearray(item)
    for op_draw, position_draw, byte_draw in rng.random(
        (int(len(item) * edit_rate), 3)
    ).tolist():
        position = int(position_draw * len(edited))
        edited[position : position + (op_draw < 2 / 3)] = [
            item[int(byte_draw * len(item))]
        ] * (op_draw > 1 / 3)
    prefix, suffix = (
        rng.choice(item, size).tobytes() for size in rng.integers(1, 1 + max_padding, 2)
    )
    return prefix + edited + suffix


def _hash_windows(texts: RaggedArray, starts: np.ndarray, width: int) -> KeyBatches:
    """Hash each window to a single key, reading all of its bytes in eight-byte chunks."""
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(texts.values), "<u8", padded, strides=(1,))
    for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
        keys = splitmix64(np.array([width], np.uint64))
        for offset in range(0, width, 8):
            keys = splitmix64(
                keys
                + (uint64_view[batch_starts + offset] << 8 * max(offset + 8 - width, 0))
            )
        yield batch_starts, keys[:, None]
