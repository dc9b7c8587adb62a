"""Text quality classifier using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal; see McMahan et al., "Ad click prediction: a view from the
trenches" (2013). Each word is represented both by its surface form and by its *word shape*, which
encodes only its length, the classes of its first and last characters and whether it repeats earlier
text. Shape n-grams generalize to low-quality text with out-of-vocabulary words.
"""

from __future__ import annotations

import dataclasses
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from leadyield.llm.corpus import make_text_udf, iter_text_slices, text_or_empty
from leadyield.llm.training import Sample, SampleLimits, sample_labelled_texts, sigmoid
from leadyield.llm.words import (
    RaggedArray,
    Words,
    concat_aranges,
    mix_bits,
    ngram_hashes,
    window_hashes,
)

_MAX_SHAPE_LENGTH = 12
_REPEAT_WIDTH = 3

# Map letters, digits and non-ASCII bytes to their character class; other bytes map to themselves.
_CHAR_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"u" * 128,
    ),
    np.uint8,
).astype(np.int64)


@dataclasses.dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters: model size, learning rate ``alpha / (beta + ...)``, regularization."""

    features: int = 1 << 20
    max_ngram: int = 2
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.001
    epochs: int = 3
    seed: int = 0


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Linear model over hashed n-gram counts, normalized by the text's word count."""

    weights: np.ndarray
    bias: float
    max_ngram: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using a sparse dot product."""
        groups = _extract_features(texts, self.max_ngram, len(self.weights))
        totals = sum(
            np.bincount(g.rows, self.weights.take(g.values), len(g)) for g in groups
        )
        return sigmoid(totals / np.maximum(groups[0].lengths, 1) + self.bias)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Train on a sample of the documents in ``labels`` (``doc_id``, ``label``), up to ``limits``.

    Null and conflicting labels are ignored, and duplicate texts count once. If there are no labels,
    every text scores 0.5, so nothing is rejected at the default threshold.
    """
    return _fit_ftrl(sample_labelled_texts(docs, labels, limits), settings)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a text is high quality, without a shuffle.

    The score depends only on the full text, so duplicate rows get the same score. Null and empty
    texts have no features and are scored by the bias alone.
    """
    return docs.withColumn("score", _quality_score(model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.where(_quality_score(model) >= min_score)


def _quality_score(model: QualityModel) -> Column:
    score_udf = make_text_udf(
        lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    return score_udf(text_or_empty())


def _extract_features(
    texts: pa.Array, max_ngram: int, n_features: int
) -> list[RaggedArray]:
    """Return feature indices grouped by word representation and n-gram size, word unigrams first."""
    words = Words.of(texts)
    word_hashes = words.hashes()
    representations = (word_hashes, _hash_word_shapes(words, word_hashes))
    groups = (
        ngram_hashes(hashes, n)
        for hashes in representations
        for n in range(1, max_ngram + 1)
    )
    return [
        RaggedArray(((g.values >> 32) * n_features >> 32).view(np.int64), g.offsets)
        for g in groups
    ]


def _hash_word_shapes(words: Words, word_hashes: RaggedArray) -> RaggedArray:
    in_bounds = concat_aranges(word_hashes.lengths) + _REPEAT_WIDTH <= np.repeat(
        word_hashes.lengths, word_hashes.lengths
    )
    windows = RaggedArray(
        window_hashes(word_hashes.values, _REPEAT_WIDTH), word_hashes.offsets
    )
    is_repeat = np.zeros(len(in_bounds), np.int64)
    is_repeat[in_bounds] = windows.where(in_bounds).repeats()
    first = _CHAR_CLASSES[words.data[words.starts]]
    last = _CHAR_CLASSES[words.data[words.ends - 1]]
    length = np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH) // 4
    return RaggedArray(
        mix_bits(first << 24 | last << 16 | length << 1 | is_repeat), words.offsets
    )


def _build_sparse_vectors(
    texts: pa.Array, settings: FtrlSettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a sparse (indices, values) vector per text, with the bias as an extra last feature."""
    examples = []
    for text_slice in iter_text_slices(texts):
        groups = _extract_features(
            texts[text_slice], settings.max_ngram, settings.features
        )
        for row_groups in zip(*groups, strict=True):
            indices, counts = np.unique(np.concatenate(row_groups), return_counts=True)
            values = np.append(counts / max(len(row_groups[0]), 1), 1).astype(
                np.float32
            )
            examples.append(
                (np.append(indices, settings.features).astype(np.int32), values)
            )
    return examples


def _fit_ftrl(sample: Sample, settings: FtrlSettings) -> QualityModel:
    examples = _build_sparse_vectors(sample.texts, settings)
    z, n = np.zeros(
        (2, settings.features + 1)
    )  # Adjusted and squared gradient sums, as in the paper.

    def compute_weights(z_i: np.ndarray, n_i: np.ndarray) -> np.ndarray:
        denominator = (settings.beta + np.sqrt(n_i)) / settings.alpha + settings.l2
        return (np.clip(z_i, -settings.l1, settings.l1) - z_i) / denominator

    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(examples)):
            indices, values = examples[row]
            z_i, n_i = z[indices], n[indices]
            weights = compute_weights(z_i, n_i)
            gradient = (sigmoid((weights * values).sum()) - sample.labels[row]) * values
            n[indices] = new_n_i = n_i + gradient**2
            sigma = (np.sqrt(new_n_i) - np.sqrt(n_i)) / settings.alpha
            z[indices] = z_i + gradient - sigma * weights
    final_weights = compute_weights(z, n)
    bias = float(final_weights[-1]) + sample.log_odds_shift
    return QualityModel(final_weights[:-1].astype(np.float32), bias, settings.max_ngram)
