"""Byte-level BPE tokenizer loading and encoding, with per-word caching of tokenizers library results."""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aislewise.llm.arrays import RaggedArray, lengths_to_offsets
from aislewise.llm.texts import SPACE_BYTE

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
CACHE_MAX_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 140
_WORDS_PER_CALL = 256

# Byte-level vocabularies map these bytes to themselves and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_NONPRINTABLE_BYTE = {
    0x100 + i: byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def distribute_tokenizer[T](
    spark: SparkSession, tokenizer_path: str | None, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file and return a getter that calls ``factory`` on its content once per Python worker.

    The file is read on the submitting machine. It defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    content = Path(
        tokenizer_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")
    _require_byte_level_bpe(json.loads(content))
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["content"])
        return broadcast.value["built"]

    return get_or_create


def pretokenize(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split texts into words at boundaries no token can span. Return the words and each text's offset into them."""
    split_mask = _safe_split_mask(texts.values)
    split_mask[texts.offsets] = True
    word_starts = np.flatnonzero(split_mask)
    return RaggedArray(texts.values, word_starts), np.searchsorted(
        word_starts, texts.offsets
    )


def concat_words(words: RaggedArray) -> list[str]:
    """Concatenate words into larger chunks wherever doing so does not change their tokenization."""
    is_chunk_boundary = ~_safe_split_mask(words.values)[words.offsets]
    is_chunk_boundary[::_WORDS_PER_CALL] = True
    return [
        chunk.tobytes().decode()
        for chunk in words.merged(np.flatnonzero(is_chunk_boundary))
    ]


class BoundedCache[T]:
    """Size-bounded cache for the per-word results of a batch function.

    The function is not stored, because a reference cycle through its owner would keep both alive after the job ends.
    """

    def __init__(self):
        self._known: dict[bytes, T] = {}
        self._bytes = 0

    def __call__(
        self, words: list[bytes], compute: Callable[[list[bytes]], list[T]]
    ) -> list[T]:
        results = list(map(self._known.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        uncached_words = [words[i] for i in miss_indices]
        for i, word, result in zip(
            miss_indices, uncached_words, compute(uncached_words), strict=True
        ):
            results[i] = self._known[word] = result
        self._bytes += sum(map(len, uncached_words)) + _CACHE_ENTRY_BYTES * len(
            uncached_words
        )
        if self._bytes > CACHE_MAX_BYTES:
            self._known, self._bytes = dict(zip(words, results, strict=True)), 0
        return results


class TokenBytesTable:
    """Lookup table from token id to token bytes."""

    def __init__(self, content: str):
        spec = json.loads(content)
        bytes_by_id = {
            id_: token.translate(_CODE_POINT_TO_NONPRINTABLE_BYTE).encode("latin-1")
            for token, id_ in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._tokens = RaggedArray.of_texts(
            [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)]
        )
        self.sizes = self._tokens.lengths
        self.id_type = np.min_scalar_type(max(bytes_by_id))

    def decode(self, token_ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes. Out-of-vocabulary ids decode to empty bytes."""
        oov_id = len(self._tokens) - 1
        lookup_ids = np.where(
            (token_ids.values >= 0) & (token_ids.values < oov_id),
            token_ids.values,
            oov_id,
        )
        return self._tokens.take(lookup_ids.astype(np.int32, copy=False)).merged(
            token_ids.offsets
        )


class BpeEncoder:
    """BPE encoder that matches the tokenizers library with no added special tokens, truncation or padding."""

    def __init__(self, content: str):
        self.spellings = TokenBytesTable(content)
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids_of = BoundedCache()
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # Maximum distance at which splitting a text affects pre-tokenization: a special token, a contraction and one character.
        self.context_bytes = (
            max((len(token.content.encode()) for token in special_tokens), default=0)
            + 8
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text."""
        words, text_offsets = pretokenize(texts)
        unique_words, inverse_indices = words.distinct()
        token_ids = RaggedArray.of_texts(
            self._ids_of(unique_words, self._encode_words)
        ).viewed(self.spellings.id_type)
        return token_ids.take(inverse_indices).merged(text_offsets)

    def _encode_words(self, word_bytes: list[bytes]) -> list[bytes]:
        words = RaggedArray.of_texts(word_bytes)
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in concat_words(words)
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings),
            self.spellings.id_type,
        )
        first_token_indices = np.searchsorted(
            lengths_to_offsets(self.spellings.sizes[token_ids]), words.offsets
        )
        return (
            RaggedArray(token_ids, first_token_indices)
            .binary()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking where the byte-level pre-tokenizer is guaranteed to split.

    It always splits before a space or line feed that follows a visible character, and before a comma or full
    stop that follows a letter. The check is conservative: it recognises only one- and two-byte characters.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    follows_visible = (prev_bytes > SPACE_BYTE) & (prev_bytes < 0x7F)
    follows_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    follows_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = follows_visible & (
        (next_bytes == SPACE_BYTE) | (next_bytes == ord("\n"))
    )
    split_mask[1:-1] |= follows_letter & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    return split_mask


def _require_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    pre_tokenizer_supported = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    model_supported = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _safe_split_mask(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in spec["added_tokens"]
    )
    if (
        spec["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not (pre_tokenizer_supported and model_supported and added_tokens_supported)
    ):
        raise ValueError(
            "Expected a byte-level BPE tokenizer without normalisation, prefix space or stripping"
        )
