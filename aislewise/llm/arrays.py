"""Ragged arrays: variable-length rows stored in a single NumPy buffer, matching the Arrow layout tasks receive."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_row_ranges(offsets: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, end)`` row ranges of about ``batch_size`` values each. Rows are never split."""
    start_rows = np.flatnonzero(np.diff(offsets[:-1] // batch_size, prepend=-1))
    return pairwise([*start_rows.tolist(), len(offsets) - 1])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``n_rows`` rows, keeping consecutive rows with the same ``key`` in one batch."""
    buffered = []
    for chunk in (
        batch[start : start + n_rows]
        for batch in batches
        for start in range(0, len(batch), n_rows)
    ):
        combined = (
            pa.Table.from_batches([*buffered, chunk]).combine_chunks().to_batches()[0]
        )
        keys = combined[key].to_numpy()
        last_run_start = np.flatnonzero(keys != keys[-1]).max(initial=-1) + 1
        if last_run_start:
            yield combined[:last_run_start]
        buffered = [combined[last_run_start:]]
    yield from buffered


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using a sparse table built one level at a time."""
    minima = np.empty(len(starts), values.dtype)
    range_lengths = ends - starts
    pending, width = np.arange(len(starts)), 1
    while len(pending):
        is_covered = range_lengths[pending] <= 2 * width
        resolved = pending[is_covered]
        pending = pending[~is_covered]
        minima[resolved] = np.minimum(
            values[starts[resolved]], values[ends[resolved] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Strings are UTF-8 bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array | Sequence[bytes | str]) -> Self:
        """Create an array with one row of bytes per string. Strings must be non-null."""
        binary = (
            texts.cast(pa.large_binary())
            if isinstance(texts, pa.Array)
            else pa.array(texts, pa.large_binary())
        )
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Create an array from a numeric Arrow list column. Null lists become empty rows."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def stacked(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate the rows of several ragged arrays."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """Number of values in each row."""
        return np.diff(self.offsets)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def per_value(self, row_values: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to every element of that row."""
        return np.repeat(row_values, self.lengths)

    def totals(self, element_values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an integer array aligned with ``values``."""
        return np.diff(lengths_to_offsets(element_values)[self.offsets])

    def between(self, start: int, end: int) -> Self:
        """Return a zero-copy slice of the rows in ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def batches(self, batch_size: int) -> Iterator[Self]:
        """Iterate over consecutive rows in batches of about ``batch_size`` values."""
        return (
            self.between(start, end)
            for start, end in iter_row_ranges(self.offsets, batch_size)
        )

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Return a new array whose rows are the given ranges of ``values``."""
        return type(self)(
            self.values[spans(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        selected = self.of_texts(self.binary().take(indices))
        return selected.viewed(self.values.dtype)

    def merged(self, group_offsets: np.ndarray) -> Self:
        """Merge consecutive rows; ``group_offsets`` gives the boundaries of the new rows as old row indices."""
        return type(self)(self.values, self.offsets[group_offsets])

    def viewed(self, dtype: np.dtype) -> Self:
        """Reinterpret rows of bytes as rows of ``dtype``."""
        return type(self)(
            self.values.view(dtype), self.offsets // np.dtype(dtype).itemsize
        )

    def binary(self) -> pa.Array:
        """Return the bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lists(self) -> pa.Array:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the rows, returning the distinct rows as bytes and each row's dictionary index."""
        encoded = self.binary().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )
