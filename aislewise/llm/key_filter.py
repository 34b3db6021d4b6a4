"""A size-bounded Bloom filter, built on the executors, for pruning non-matching keys before a join."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import splitmix64

_BITS_PER_KEY = 128
_MAX_PROBES = 6
_PAGE_BITS = 16
_PAGE_BYTES = (1 << _PAGE_BITS) // 8


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter for uniformly distributed 64-bit keys. A key's high bits select the page for all its probes."""

    pages: np.ndarray
    probes: int

    @classmethod
    def of(cls, keys_df: DataFrame, key_col: str, max_bytes: int) -> Self:
        """Build a filter from a long column, capped at ``max_bytes`` (minimum two pages). One task builds each page."""
        num_keys = max(keys_df.count(), 1)
        prefix_bits = max(
            (min(num_keys * _BITS_PER_KEY // 8, max_bytes) // _PAGE_BYTES).bit_length()
            - 1,
            1,
        )
        num_probes = min(
            math.ceil(math.log(2) * 2 ** (prefix_bits + _PAGE_BITS) / num_keys),
            _MAX_PROBES,
        )

        def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local_filter = cls._empty(prefix_bits, num_probes)
            is_used = np.zeros(1 << prefix_bits, bool)
            for batch in batches:
                for probe in range(num_probes):
                    bit_indices = local_filter._bits(
                        batch[key_col].to_numpy().view(np.uint64), probe
                    )
                    np.bitwise_or.at(
                        local_filter.pages.ravel(),
                        bit_indices >> 3,
                        (1 << (bit_indices & 7)).astype(np.uint8),
                    )
                    is_used[bit_indices >> _PAGE_BITS] = True
            if is_used.any():
                yield pa.record_batch(
                    {
                        "page": np.flatnonzero(is_used),
                        "bits": list(map(bytes, local_filter.pages[is_used])),
                    }
                )

        partitioned_df = keys_df.select(key_col).repartition(
            F.shiftrightunsigned(key_col, 64 - prefix_bits)
        )
        merged_filter = cls._empty(prefix_bits, num_probes)
        for page, bitmap in partitioned_df.mapInArrow(
            build_pages, "page long, bits binary"
        ).collect():
            merged_filter.pages[page] = np.frombuffer(bitmap, np.uint8)
        return merged_filter

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be in the filter. False positives are possible, false negatives are not."""
        candidates = np.flatnonzero(self._is_set(keys, 0))
        for probe in range(1, self.probes):
            candidates = candidates[self._is_set(keys[candidates], probe)]
        return candidates

    @classmethod
    def _empty(cls, prefix_bits: int, num_probes: int) -> Self:
        return cls(np.zeros((1 << prefix_bits, _PAGE_BYTES), np.uint8), num_probes)

    def _is_set(self, keys: np.ndarray, probe: int) -> np.ndarray:
        bit_indices = self._bits(keys, probe)
        return (
            self.pages.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)

    def _bits(self, keys: np.ndarray, probe: int) -> np.ndarray:
        bit_indices = keys >> (65 - (8 * self.pages.size).bit_length())
        return (
            bit_indices ^ splitmix64(keys + probe) >> (64 - _PAGE_BITS)
            if probe
            else bit_indices
        ).view(np.int64)
