"""The CGK embedding (Chakraborty, Goldenberg and Koucky 2016) with bit sampling.

A random walk copies the current symbol of a string to the embedding, then advances or stays according to
a random bit that depends on the output position and the symbol. Walks over two strings with a small edit
distance tend to realign, so their embeddings have a small Hamming distance. Each LSH key is a hash of the
symbols at sampled positions.

Documents are split into overlapping windows whose width depends on the item length: at least a third of it,
and short enough that every occurrence of the item contains a complete window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from aislewise.llm.arrays import RaggedArray, spans
from aislewise.llm.texts import SPACE_BYTE

KEYS_PER_WALK = 8

_ALPHABET_SIZE = 32
_WINDOW_BATCH_SIZE = 4096
# Assumes independent symbols. Natural language collides far more often, and each collision shuffles an excerpt.
_FALSE_POSITIVES_PER_KEY = 1e-6


@dataclass(frozen=True)
class WindowSpec:
    """Sliding windows of ``width`` bytes every ``stride`` bytes, shifted up to ``snap`` bytes to start at a word."""

    width: int
    stride: int
    snap: int

    @classmethod
    def sized_for(cls, item_bytes: int) -> Self:
        """Return the widest spec for which every passage of ``item_bytes`` bytes contains a complete window."""
        snap = min(item_bytes // 10, 8)
        stride = max((item_bytes - snap) // 3, 1)
        return cls(item_bytes - snap - stride + 1, stride, snap)

    def starts(self, texts: RaggedArray, every_offset: bool = False) -> np.ndarray:
        """Return window start offsets. With ``every_offset`` (used for items), return every possible start."""
        stride = 1 if every_offset else self.stride
        counts = np.maximum((texts.lengths - self.width - self.snap) // stride + 1, 0)
        base_starts = np.repeat(texts.offsets[:-1], counts) + stride * spans(
            np.zeros_like(counts), counts
        )
        starts = base_starts
        for shift in reversed(range(self.snap)):
            starts = np.where(
                texts.values[base_starts + shift] == SPACE_BYTE,
                base_starts + shift + 1,
                starts,
            )
        return starts[np.diff(starts, prepend=-1) > 0]


@dataclass(frozen=True)
class RandomWalk:
    """A random walk stored as lookup tables of next state and key increments, indexed by output position and symbol."""

    moves: np.ndarray
    additions: np.ndarray

    @classmethod
    def drawn(cls, width: int, n_samples: int, rng: np.random.Generator) -> Self:
        """Generate a walk with an embedding twice the window width and stratified sample positions."""
        length = 2 * width
        positions = np.arange(length + 1)[:, None]
        advance_to = np.where(
            rng.random((length + 1, _ALPHABET_SIZE)) < 0.5,
            np.minimum(positions + 1, length),
            length,
        )
        run_ends = np.minimum.accumulate(advance_to[::-1])[::-1]
        sampled = (
            (np.arange(n_samples)[:, None] + rng.random((n_samples, KEYS_PER_WALK)))
            * length
            / n_samples
        ).astype(int)
        weights = np.zeros((length + 1, KEYS_PER_WALK), np.uint32)
        weights[sampled + 1, np.arange(KEYS_PER_WALK)] = rng.integers(
            1 << 32, size=sampled.shape
        )
        cumsum = np.cumsum(weights, axis=0, dtype=np.uint32)
        increments = (cumsum[run_ends] - cumsum[positions]) * np.arange(
            1, _ALPHABET_SIZE + 1, dtype=np.uint32
        )[:, None]
        return cls(
            (run_ends * _ALPHABET_SIZE).ravel(), increments.reshape(-1, KEYS_PER_WALK)
        )

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Compute LSH keys for a batch of windows (one per column) without materializing the embeddings."""
        state, table_index = np.zeros((2, symbols.shape[1]), np.intp)
        keys, increments = np.zeros((2, symbols.shape[1], KEYS_PER_WALK), np.uint32)
        for step_symbols in symbols:
            np.add(state, step_symbols, out=table_index)
            self.moves.take(table_index, out=state, mode="wrap")
            keys += self.additions.take(
                table_index, axis=0, out=increments, mode="wrap"
            )
        return keys


def walks(width: int, n_samples: int, seed: int) -> Iterator[RandomWalk]:
    """Yield an infinite sequence of independent random walks, deterministic for the given arguments."""
    rng = np.random.default_rng([seed, width])
    while True:
        yield RandomWalk.drawn(width, n_samples, rng)


def required_sample_count(
    item_sample: RaggedArray, n_items: int, window_spec: WindowSpec
) -> int:
    """Return how many positions each key must sample to keep false positives rare across ``n_items`` items."""
    n_windows = (
        len(window_spec.starts(item_sample, every_offset=True))
        * n_items
        / len(item_sample)
    )
    freqs = np.bincount(item_sample.values % _ALPHABET_SIZE) / len(item_sample.values)
    return min(
        math.ceil(
            math.log(_FALSE_POSITIVES_PER_KEY / n_windows, min(freqs @ freqs, 0.5))
        ),
        2 * window_spec.width,
    )


def iter_window_symbols(
    texts: RaggedArray, starts: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of start offsets with their windows as columns. Letters and space map to distinct symbols."""
    for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
        windows = np.lib.stride_tricks.sliding_window_view(texts.values, width)[
            batch_starts
        ] & (_ALPHABET_SIZE - 1)
        yield batch_starts, np.ascontiguousarray(windows.T).astype(np.intp)
