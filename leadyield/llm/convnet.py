"""A small convolutional text classifier in NumPy.

The network follows Kim, "Convolutional neural networks for sentence classification" (2014). A word
vector is the sum of several rows of a hashed embedding table: two for the word, to tolerate a
single hash collision, and one for each of its stems, to generalize to unseen inflections.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa

from leadyield.llm.corpus import iter_text_slices
from leadyield.llm.training import Sample, sigmoid
from leadyield.llm.words import RaggedArray, Words, mix_bits

_STEM_BYTES = (4, 7)
_PADDING_ROW = 0
_WINDOWS_PER_BATCH = 1 << 13
_PRIOR_OCCURRENCES = 4.0


@dataclasses.dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    table_rows: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.5
    seed: int = 0


@dataclasses.dataclass(frozen=True)
class ConvNet:
    """A text CNN: embeddings, convolution, global max pooling, ReLU and a sigmoid output.

    Attributes:
        filters: One row per filter, right-padded with zeros to the length of the widest window.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, sample: Sample, settings: NetworkSettings = NetworkSettings()
    ) -> ConvNet:
        """Train all layers by backpropagation. With an empty sample, every text scores low."""
        rng = np.random.default_rng(settings.seed)
        encoded_texts = [
            text
            for text_slice in iter_text_slices(sample.texts)
            for text in _encode(
                sample.texts[text_slice], settings.table_rows, max(settings.widths)
            )
        ]
        network = _init_network(encoded_texts, sample.labels, settings, rng)
        dense_params = (
            network.filters,
            network.filter_bias,
            network.output,
            network.output_bias,
        )
        optimizers = [
            _Adam(weights, settings.learning_rate) for weights in dense_params
        ]
        filter_mask = network.filters != 0
        for _ in range(settings.steps if encoded_texts else 0):
            batch = rng.integers(len(encoded_texts), size=settings.batch_size)
            embedding_ids, grads = network.gradients(
                [encoded_texts[i] for i in batch], sample.labels[batch]
            )
            np.subtract.at(
                network.embeddings, embedding_ids, settings.embedding_rate * grads[0]
            )
            for optimizer, grad in zip(optimizers, grads[1:], strict=True):
                optimizer.step(grad)
            network.embeddings[_PADDING_ROW] = 0
            network.filters[~filter_mask] = 0
        network.output_bias[:] += sample.log_odds_shift
        return network

    @property
    def width(self) -> int:
        """The number of words in the widest window."""
        return self.filters.shape[1] // self.embeddings.shape[1]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        encoded = _encode(texts, len(self.embeddings), self.width)
        text_ids = encoded.rows
        pooled = np.full((len(texts), len(self.filters)), -np.inf, np.float32)
        for start in range(0, len(text_ids), _WINDOWS_PER_BATCH):
            batch_text_ids = text_ids[start : start + _WINDOWS_PER_BATCH]
            offsets = np.flatnonzero(np.diff(batch_text_ids, prepend=-1))
            maxima = np.maximum.reduceat(
                self._responses(encoded.values, start), offsets, axis=1
            )
            pooled[batch_text_ids[offsets]] = np.maximum(
                pooled[batch_text_ids[offsets]], maxima.T
            )
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        return sigmoid(hidden @ self.output + self.output_bias)

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return the pooled windows' embedding ids and the log loss gradient of each parameter."""
        embedding_ids = np.stack([self._strongest_windows(text) for text in texts])
        windows = (
            self.embeddings[embedding_ids]
            .sum(axis=3)
            .reshape(len(texts), *self.filters.shape)
        )
        hidden = np.maximum((windows * self.filters).sum(axis=2) + self.filter_bias, 0)
        logit_grad = (sigmoid(hidden @ self.output + self.output_bias) - labels) / len(
            texts
        )
        pooled_grad = (logit_grad[:, None] * self.output * (hidden > 0)).astype(
            np.float32
        )[:, :, None]
        embedding_grad = (pooled_grad * self.filters).reshape(
            *embedding_ids.shape[:3], 1, -1
        )
        filter_grad = (pooled_grad * windows).sum(axis=0)
        return embedding_ids, (
            embedding_grad,
            filter_grad,
            pooled_grad.sum(axis=(0, 2)),
            logit_grad @ hidden,
            logit_grad.sum(),
        )

    def _responses(self, embedding_ids: np.ndarray, start: int) -> np.ndarray:
        """Compute each filter's responses for the batch of windows beginning at ``start``."""
        num_windows = min(_WINDOWS_PER_BATCH, len(embedding_ids) - start)
        vectors = np.zeros(
            (num_windows + self.width - 1, self.embeddings.shape[1]), np.float32
        )
        words = embedding_ids[start : start + len(vectors)]
        for column in words.T:
            vectors[: len(words)] += self.embeddings.take(column, axis=0)
        return (
            self.filters
            @ np.hstack([vectors[i : i + num_windows] for i in range(self.width)]).T
        )

    def _strongest_windows(self, text: np.ndarray) -> np.ndarray:
        """Return the embedding ids of the window with the maximum response for each filter."""
        maxima = np.full(len(self.filters), -np.inf)
        positions = np.zeros(len(self.filters), np.int64)
        for start in range(0, len(text), _WINDOWS_PER_BATCH):
            responses = self._responses(text, start)
            batch_maxima = responses.max(axis=1)
            positions = np.where(
                batch_maxima > maxima, start + responses.argmax(axis=1), positions
            )
            maxima = np.maximum(maxima, batch_maxima)
        # A window that runs past the end wraps around to the leading padding.
        return text.take(
            positions[:, None] + np.arange(self.width), axis=0, mode="wrap"
        )


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a weight array in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._weights, self._rate = weights, learning_rate
        self._mean = self._square = 0.0
        self._steps = 0

    def step(self, grad: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * grad
        self._square = 0.999 * self._square + 0.001 * grad**2
        denominator = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-8
        self._weights -= self._rate * self._mean / (1 - 0.9**self._steps) / denominator


def _encode(texts: pa.Array, table_rows: int, width: int) -> RaggedArray:
    """Map each word to its embedding ids, left-padding every text by one window."""
    words = Words.normalized(texts)
    word_hashes = words.hashes()
    stem_hashes = (
        mix_bits(words.hashes(size).values + size) >> 32 for size in _STEM_BYTES
    )
    hashes = [word_hashes.values >> 32, word_hashes.values & 0xFFFFFFFF, *stem_hashes]
    embedding_ids = np.full(
        (len(word_hashes.values) + width * len(word_hashes), len(hashes)),
        _PADDING_ROW,
        np.int32,
    )
    positions = np.arange(len(word_hashes.values)) + width * (word_hashes.rows + 1)
    for column, bits in enumerate(hashes):
        embedding_ids[positions, column] = 1 + (bits * (table_rows - 1) >> 32)
    return RaggedArray.of(embedding_ids, word_hashes.lengths + width)


def _init_network(
    texts: list[np.ndarray],
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize random weights, with filters biased towards words associated with label 1.

    Max pooling passes a gradient to one window per filter. With purely random initialization, that
    is rarely the one insult among thousands of words, and the network overfits instead. The first
    embedding dimension therefore starts as each row's log-count ratio, and each other dimension
    gets the ratios of a subset of rows. Since filters target different dimensions, several insults
    score higher than one.
    """
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filter_mask = (
        np.arange(widths.max() * settings.dimensions)
        < widths[:, None] * settings.dimensions
    )
    filters = 0.1 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask
    target_dims = np.arange(len(widths)) % settings.dimensions
    filters[
        np.arange(len(widths)), rng.integers(widths) * settings.dimensions + target_dims
    ] = 0.5
    shape = (settings.table_rows, settings.dimensions)
    embeddings = 0.01 * rng.standard_normal(shape, np.float32)
    embedding_ids = np.arange(settings.table_rows)
    log_ratios = _log_count_ratios(texts, labels, settings.table_rows)
    embeddings[embedding_ids, 0] = embeddings[
        embedding_ids, embedding_ids % settings.dimensions
    ] = log_ratios
    embeddings[_PADDING_ROW] = 0
    output = np.full(len(widths), 1 / len(widths), np.float32)
    return ConvNet(embeddings, filters, np.zeros_like(output), output, np.float32([-2]))


def _log_count_ratios(
    texts: list[np.ndarray], labels: np.ndarray, table_rows: int
) -> np.ndarray:
    """Compute each embedding row's log-count ratio of label 1 to label 0, floored at 0.

    Additive smoothing shrinks the ratios of rare rows towards 0.
    """
    counts = np.zeros((2, table_rows))
    for text, label in zip(texts, labels, strict=True):
        unique_words = text[np.unique(text[:, 0], return_index=True)[1]]
        np.add.at(counts[label], unique_words.ravel(), 1)
    totals = counts.sum(axis=1, keepdims=True) + 1
    smoothed = np.log(counts * totals.min() / totals + _PRIOR_OCCURRENCES)
    return np.maximum(smoothed[1] - smoothed[0], 0)
