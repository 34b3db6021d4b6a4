"""Static range asymmetric numeral system (rANS; Duda 2013) coder with interleaved lanes (Giesen 2014).

Symbol ``i`` of a block belongs to lane ``i % num_lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so a single vectorized NumPy step advances every lane.
"""

import zlib
from functools import cached_property
from typing import Self

import numpy as np

from aislewise.llm.arrays import lengths_to_offsets

PRECISION_BITS = 20
_TOTAL_FREQUENCY = 1 << PRECISION_BITS
_STATE_LOWER_BOUND = 1 << 31
_MAX_LANES = 2048
_SYMBOLS_PER_LANE = 256


class FrequencyTable:
    """Symbol frequencies that sum to ``2 ** PRECISION_BITS``, shared by any number of blocks."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = lengths_to_offsets(frequencies).astype(np.uint64)

    @classmethod
    def fit(cls, symbols: np.ndarray) -> Self:
        """Build a table from normalized symbol counts, giving every observed symbol a frequency of at least 1."""
        counts = np.bincount(symbols, minlength=1)
        free_slots = _TOTAL_FREQUENCY - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(
                f"A table holds at most {_TOTAL_FREQUENCY} different symbols"
            )
        frequencies = counts * free_slots // max(len(symbols), 1) + (counts > 0)
        frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a table, verifying its zlib checksum."""
        return cls(np.frombuffer(zlib.decompress(data), "<u4"))

    def to_bytes(self) -> bytes:
        """Serialize the table to zlib-compressed bytes."""
        return zlib.compress(self._frequencies.astype("<u4").tobytes())

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the symbols and return the decoder's initial lane states and the word stream."""
        num_lanes = min(_MAX_LANES, len(symbols) // _SYMBOLS_PER_LANE + 1)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), num_lanes)):
            lane_symbols = symbols[start : start + num_lanes].astype(np.intp)
            frequency = self._frequencies[lane_symbols]
            state = states[: len(lane_symbols)]
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - PRECISION_BITS))
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS) + remainder + self._starts[lane_symbols]
            )
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the output of ``encode``."""
        states = states.copy()
        symbols = np.empty(count, np.int32)
        words_read = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & (_TOTAL_FREQUENCY - 1)
            lane_symbols = symbols[start : start + len(state)] = self._symbol_at.take(
                slot.view(np.int64)
            )
            state[:] = (
                self._frequencies.take(lane_symbols) * (state >> PRECISION_BITS)
                + slot
                - self._starts.take(lane_symbols)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (state[renorm_lanes] << 32) | words[
                words_read : words_read + len(renorm_lanes)
            ]
            words_read += len(renorm_lanes)
        return symbols

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self._frequencies), dtype=np.min_scalar_type(len(self._frequencies))
        )
        return np.repeat(symbols, self._frequencies.astype(np.int64))
