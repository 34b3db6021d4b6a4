"""Batches of whole texts inside a task, and their words."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aislewise.llm.arrays import RaggedArray, iter_row_ranges

BATCH_BYTES = 1 << 21
SPACE_BYTE = 0x20

# Byte translations that lower-case A-Z and turn what separates words into a space.
WHITESPACE_TO_SPACE = bytes(
    SPACE_BYTE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE_BYTE for byte in range(256)
).lower()


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Cut a task's rows into batches of a few megabytes, each with the bytes of its ``text`` column."""
    for batch in batches:
        texts = RaggedArray.of_texts(batch["text"])
        for first, end in iter_row_ranges(texts.offsets, BATCH_BYTES):
            yield batch.slice(first, end - first), texts.between(first, end)
        pa.default_memory_pool().release_unused()


def lowercase_texts(texts: RaggedArray) -> RaggedArray:
    """Texts with the letters of every script in lower case."""
    return RaggedArray.of_texts(pc.utf8_lower(texts.binary().view(pa.large_string())))


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes are the first of their character."""
    return (data & 0xC0) != 0x80


def hash_words_64(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class WordTokenizedTexts:
    """Texts reduced to their words, each followed by exactly one space."""

    def __init__(self, texts: RaggedArray, translation: bytes):
        closed = np.insert(texts.values, texts.offsets[1:], SPACE_BYTE)
        data = np.frombuffer(closed.tobytes().translate(translation), np.uint8)
        solid = data != SPACE_BYTE
        kept = solid | np.concatenate([[False], solid])[:-1]
        dropped = np.flatnonzero(~kept)
        self._source_starts = texts.offsets + np.arange(len(texts) + 1)
        self._gaps = dropped - np.arange(len(dropped))
        self.texts = RaggedArray(
            data[kept],
            self._source_starts - np.searchsorted(dropped, self._source_starts),
        )

    def split(self) -> tuple[RaggedArray, np.ndarray]:
        """A row per word, and the offsets of the texts among those rows."""
        starts = np.concatenate(
            [[0], np.flatnonzero(self.texts.values == SPACE_BYTE) + 1]
        )
        return RaggedArray(self.texts.values, starts), np.searchsorted(
            starts, self.texts.offsets
        )

    def source_byte(self, row: int, position: int) -> int:
        """Which byte of its original text a position of ``texts.values`` came from."""
        return int(
            position
            + np.searchsorted(self._gaps, position, "right")
            - self._source_starts[row]
        )
