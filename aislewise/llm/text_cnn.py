"""A small convolutional text classifier (Kim 2014) over hashed word embeddings, implemented in NumPy.

A word's vector is the sum of four rows of one embedding table: two hashes of the word, which limits the impact
of a collision, and hashes of its first four and six bytes, so that inflections share a stem.
Filters of several widths are convolved over the whole text, and their maxima feed a logistic output layer. Each
filter keeps its top k distinct activations (k-max pooling; Kalchbrenner et al. 2014), because a single maximum
cannot distinguish one isolated match from many matches.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from aislewise.llm.arrays import RaggedArray, splitmix64, lengths_to_offsets
from aislewise.llm.texts import (
    PUNCTUATION_TO_SPACE,
    WordTokenizedTexts,
    hash_words_64,
    lowercase_texts,
)

EMBEDDING_ROWS = 1 << 19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOLING_TOP_K = 3

_STEM_BYTES = (4, 6)
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_ACTIVATION_TOLERANCE = 1e-5
_TRAIN_BATCH_SIZE = 32
_DENSE_RATE, _EMBEDDING_RATE = 0.01, 0.02


@dataclass(frozen=True)
class TextCnn:
    """Model weights. ``filters[i]`` applies to the i-th word of a window and is zero beyond a filter's width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def unpacked(cls, data: bytes) -> Self:
        """Deserialize a model from the output of ``packed``."""
        return cls(**np.load(io.BytesIO(data)))

    def packed(self) -> bytes:
        """Serialize and compress the weights. The 17 MB embedding table compresses well, as most rows stay zero."""
        np.savez_compressed(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def scores(self, texts: RaggedArray) -> np.ndarray:
        """Return the positive-class probability for each text."""
        embedding_ids, word_ids = hash_words(texts)
        vectors, offsets = _pad_sequences(
            self.word_vectors(embedding_ids).take(word_ids.values, axis=0),
            word_ids.offsets,
        )
        return self.probabilities(self.pooled(vectors, offsets)[0])

    def word_vectors(self, embedding_ids: np.ndarray) -> np.ndarray:
        """Sum the embedding rows of each word."""
        return sum(self.embeddings.take(column, axis=0) for column in embedding_ids.T)

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Return the convolution output, with one row per filter and one column per window."""
        num_windows = len(vectors) - _MAX_KERNEL_WIDTH + 1
        stacked = np.hstack(
            [vectors[shift : shift + num_windows] for shift in range(_MAX_KERNEL_WIDTH)]
        )
        return self.filters.reshape(_MAX_KERNEL_WIDTH * EMBEDDING_DIM, -1).T @ stacked.T

    def pooled(
        self, vectors: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply k-max pooling and ReLU. Return the activations and their window indices, both shaped (text, rank, filter)."""
        responses = self.responses(vectors)
        filter_idx = np.arange(len(self.filter_bias))
        maxima = np.empty(
            (len(offsets) - 1, POOLING_TOP_K, len(filter_idx)), np.float32
        )
        window_idx = np.empty(maxima.shape, np.intp)
        for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            text_responses = responses[:, start : end - _MAX_KERNEL_WIDTH + 1].copy()
            for rank in range(POOLING_TOP_K):
                argmax = text_responses.argmax(axis=1)
                maxima[text_idx, rank], window_idx[text_idx, rank] = (
                    text_responses[filter_idx, argmax],
                    start + argmax,
                )
                text_responses[
                    text_responses
                    >= maxima[text_idx, rank, :, None] - _ACTIVATION_TOLERANCE
                ] = -np.inf
        return np.maximum(maxima + self.filter_bias, 0), window_idx

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the logistic output layer to the pooled activations."""
        return 0.5 + 0.5 * np.tanh(
            0.5
            * (np.tensordot(pooled.astype(np.float64), self.output) + self.output_bias)
        )


def hash_words(texts: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return the embedding ids of each distinct word, and each text as a sequence of indices into that vocabulary."""
    words, word_offsets = WordTokenizedTexts(
        lowercase_texts(texts), PUNCTUATION_TO_SPACE
    ).split()
    vocabulary, word_ids = words.distinct()
    word_hashes = hash_words_64(vocabulary)
    prefixes = np.array(vocabulary, "S8").view("<u8")
    stem_hashes = [
        splitmix64((prefixes << (64 - 8 * size)) + size) for size in _STEM_BYTES
    ]
    embedding_ids = (
        np.stack([word_hashes, word_hashes >> 32, *stem_hashes], axis=1)
        % EMBEDDING_ROWS
    )
    return embedding_ids.astype(np.int32), RaggedArray(word_ids, word_offsets)


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> TextCnn:
    """Train on texts given as the embedding ids of their words, using Adam for dense layers and SGD for embeddings.

    Max pooling propagates gradients to only a few words per text, so the first embedding dimension is initialized
    with each row's log-count ratio (Wang and Manning 2012). Training uses a leave-one-out ratio that excludes
    the text's own words, to match what an unseen text gets at inference time.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng, labels)
    if len(set(labels.tolist())) < 2:
        network.output[:] = 0
        return network
    counts = np.zeros((2, EMBEDDING_ROWS), np.float32)
    for embedding_ids, label in zip(texts, labels, strict=True):
        counts[label, embedding_ids.ravel()] += 1
    leave_one_out_ratios = [
        _log_count_ratio(counts - one_hot[:, None], labels)
        for one_hot in np.eye(2, dtype=np.float32)
    ]

    params = [network.filters, network.filter_bias, network.output, network.output_bias]
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    epochs = [
        rng.permutation(len(texts))
        for _ in range(steps * _TRAIN_BATCH_SIZE // len(texts) + 1)
    ]
    for step, batch_idx in enumerate(
        np.concatenate(epochs)[: steps * _TRAIN_BATCH_SIZE].reshape(steps, -1), 1
    ):
        batch = RaggedArray(
            np.concatenate([texts[i] for i in batch_idx]),
            lengths_to_offsets([len(texts[i]) for i in batch_idx]),
        )
        ratios = np.concatenate(
            [sum(leave_one_out_ratios[labels[i]][texts[i].T]) for i in batch_idx]
        )
        lr_decay = 1 - (step - 1) / steps
        grads, embedding_ids, embedding_grads = compute_gradients(
            network, batch, ratios, labels[batch_idx]
        )
        np.subtract.at(
            network.embeddings,
            embedding_ids,
            _EMBEDDING_RATE * lr_decay * embedding_grads[:, None],
        )
        for param, grad, m, v in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= (
                _DENSE_RATE
                * lr_decay
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    network.embeddings[:, 0] += _log_count_ratio(counts, labels)
    return network


def compute_gradients(
    network: TextCnn, batch: RaggedArray, ratios: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the dense-layer gradients of the summed log loss, plus the embedding ids and gradient of each pooled word."""
    unpadded = network.word_vectors(batch.values)
    unpadded[:, 0] += ratios
    vectors, offsets = _pad_sequences(unpadded, batch.offsets)
    pooled, window_idx = network.pooled(vectors, offsets)
    error = (network.probabilities(pooled) - labels).astype(np.float32)
    conv_grads = error[:, None, None] * network.output * (pooled > 0)

    padded_positions = np.add.outer(np.arange(_MAX_KERNEL_WIDTH), window_idx)
    filter_grads = (
        np.einsum("strfd,trf->sdf", vectors[padded_positions], conv_grads)
        * _kernel_mask()
    )
    word_grads = np.einsum("sdf,trf->strfd", network.filters, conv_grads)
    word_positions = padded_positions - offsets[:-1, None, None]
    is_word = word_positions < batch.lengths[:, None, None]
    embedding_ids = batch.values[
        (word_positions + batch.offsets[:-1, None, None])[is_word]
    ]
    return (
        [
            filter_grads,
            conv_grads.sum(axis=(0, 1)),
            np.tensordot(error, pooled, 1),
            error.sum(),
        ],
        embedding_ids,
        word_grads[is_word],
    )


def _kernel_mask() -> np.ndarray:
    return np.arange(_MAX_KERNEL_WIDTH)[:, None, None] < np.repeat(
        KERNEL_WIDTHS, FILTERS_PER_WIDTH
    )


def _init_network(rng: np.random.Generator, labels: np.ndarray) -> TextCnn:
    num_filters = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
    filters = rng.normal(0, 0.1, (_MAX_KERNEL_WIDTH, EMBEDDING_DIM, num_filters))
    filters[:, 0] += 0.5
    base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    weights = [
        np.zeros((EMBEDDING_ROWS, EMBEDDING_DIM), np.float32),
        filters * _kernel_mask(),
        -rng.uniform(0, 1, num_filters),
        np.full((POOLING_TOP_K, num_filters), 0.1 / POOLING_TOP_K),
        np.log([base_rate / (1 - base_rate)]),
    ]
    return TextCnn(*[param.astype(np.float32, copy=False) for param in weights])


def _log_count_ratio(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each embedding row's positive-to-negative log-count ratio, clipped at zero and shrunk for rare rows."""
    negative, positive = np.maximum(counts, 0)
    ratio = np.log(
        (positive + 2) / (negative * labels.sum() / (len(labels) - labels.sum()) + 2)
    )
    return (
        np.maximum(ratio, 0) * (positive / np.maximum(positive + negative, 1)) ** 2 / 2
    ).astype(np.float32)


def _pad_sequences(
    vectors: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append zero vectors to each text so that every word starts a window and an empty text still has one window."""
    lengths = np.diff(offsets)
    padded = np.zeros(
        (len(vectors) + _MAX_KERNEL_WIDTH * len(lengths), EMBEDDING_DIM), np.float32
    )
    padded_offsets = lengths_to_offsets(lengths + _MAX_KERNEL_WIDTH)
    for padded_start, start, end in zip(
        padded_offsets.tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        padded[padded_start : padded_start + end - start] = vectors[start:end]
    return padded, padded_offsets
