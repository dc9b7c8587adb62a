"""Build rows of the document-by-n-gram incidence matrix and multiply blocks of them."""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadyield.llm.words import (
    RaggedArray,
    Words,
    concat_aranges,
    mix_bits,
    ngram_hashes,
)

# Number of matrix columns multiplied at a time.
_PANEL_SIZE = 1024

# Approximate cost of one sparse update, measured in multiplications of a dense product.
_DENSE_SPEEDUP = 400


@dataclasses.dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is the 64-bit hash of ``width`` consecutive words, after ASCII lowercasing and
    splitting on ASCII whitespace. A text with fewer words produces a single shingle.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted shingle set, which is empty if the text has no words."""
        words = Words.of(pc.ascii_lower(texts)).hashes()
        padding = np.where(
            words.lengths > 0, np.maximum(self.width - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
        return ngram_hashes(
            RaggedArray.of(padded, words.lengths + padding), self.width
        ).distinct()

    def links(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        """Return a boolean matrix of the left-right pairs that meet the similarity threshold."""
        sizes = left.lengths[:, None] + right.lengths
        return (100 + self.percent) * count_overlaps(
            left, right
        ) >= self.percent * sizes

    def stripe_keys(self, sets: RaggedArray, is_rare: np.ndarray) -> RaggedArray:
        """Return blocking keys for each set, such that any two matching sets share a key.

        A set of n shingles differs from a larger matching set in at most d = n * (100 - percent) /
        percent shingles. If the columns are partitioned into more than d *stripes* (hash ranges),
        the two rows are identical on one of their first d + 1 stripes, under any ordering that
        depends only on stripe content (Arasu, Ganti and Kaushik, 2006). Each key is a hash of such
        a stripe's id and content. Stripes with many rare shingles are ordered first, because
        unrelated texts are unlikely to agree on them.

        The stripe count is derived from the size of the smaller set, rounded up to a power of two,
        so each set gets keys for every power of two that a smaller matching set could round to.
        """
        sizes = sets.lengths
        min_match_sizes = -(-sizes * self.percent // 100)
        keys = [np.zeros(0, np.uint64)]
        row_id_chunks = [np.zeros(0, np.int64)]
        size_bound = np.int64(1) << np.frexp(np.maximum(sizes - 1, 0))[1]
        while (can_match := (size_bound >= min_match_sizes) & (sizes > 0)).any():
            n_stripes = np.where(can_match, self._slack(size_bound) * 4 // 3 + 1, 0)
            prefix_lengths = np.minimum(
                self._slack(np.minimum(sizes, size_bound)) + 1, n_stripes
            )
            keys.append(_prefix_stripe_keys(sets, is_rare, n_stripes, prefix_lengths))
            row_id_chunks.append(np.repeat(np.arange(len(sets)), prefix_lengths))
            size_bound //= 2
        row_ids = np.concatenate(row_id_chunks)
        keys_by_row = np.concatenate(keys)[np.argsort(row_ids, kind="stable")]
        return RaggedArray.of(keys_by_row, np.bincount(row_ids, minlength=len(sets)))

    def _slack(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // self.percent


def hash_sets(sets: RaggedArray) -> pa.Array:
    """Return a 128-bit digest of each set."""
    halves = [
        RaggedArray(values, sets.offsets).sums()
        for values in (sets.values, mix_bits(sets.values))
    ]
    data = pa.py_buffer(np.stack(halves, axis=1).tobytes())
    return pa.Array.from_buffers(pa.binary(16), len(sets), [None, data]).cast(
        pa.binary()
    )


def count_overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes as the sparse binary matrix product ``left @ right.T``.

    Columns present on both sides are sorted by the number of pairs they contribute to and processed
    in panels. Sparse panels are accumulated pair by pair; panels shared by most rows use dense
    matrix multiplication.
    """
    vocab, columns = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    sides = np.split(columns, [len(left.values)])
    counts = [np.bincount(side, minlength=len(vocab)) for side in sides]
    inverted_indexes = [
        RaggedArray.of(matrix.rows[np.argsort(side)], count)
        for matrix, side, count in zip((left, right), sides, counts, strict=True)
    ]
    pair_counts = counts[0] * counts[1]
    order = np.argsort(pair_counts)[np.count_nonzero(pair_counts == 0) :]
    product = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(order), _PANEL_SIZE):
        panel = order[start : start + _PANEL_SIZE]
        left_panel, right_panel = (index.take(panel) for index in inverted_indexes)
        if pair_counts[panel].sum() * _DENSE_SPEEDUP < product.size * len(panel):
            matches = right_panel.take(left_panel.rows)
            np.add.at(
                product,
                (np.repeat(left_panel.values, matches.lengths), matches.values),
                1,
            )
        else:
            product += (
                _to_dense(left_panel, len(left)).T @ _to_dense(right_panel, len(right))
            ).astype(np.int64)
    return product


def _to_dense(sets: RaggedArray, n_columns: int) -> np.ndarray:
    matrix = np.zeros((len(sets), n_columns), np.float32)
    matrix[sets.rows, sets.values] = 1
    return matrix


def _prefix_stripe_keys(
    sets: RaggedArray,
    is_rare: np.ndarray,
    n_stripes: np.ndarray,
    prefix_lengths: np.ndarray,
) -> np.ndarray:
    """Split each set into ``n_stripes`` hash ranges and return the top ``prefix_lengths`` keys."""
    rows = sets.rows
    has_stripes = n_stripes[rows] > 0
    rows = rows[has_stripes]
    shingles = sets.values[has_stripes]
    offsets = np.cumsum(n_stripes) - n_stripes
    stripe_indices = offsets[rows] + (
        (shingles >> 33).view(np.int64) * n_stripes[rows] >> 31
    )
    stripe_sizes = np.bincount(stripe_indices, minlength=n_stripes.sum())
    rare_counts = np.bincount(
        stripe_indices[is_rare[has_stripes]], minlength=n_stripes.sum()
    )
    stripe_ids = np.repeat(n_stripes << 32, n_stripes) + concat_aranges(n_stripes)
    keys = RaggedArray.of(mix_bits(shingles), stripe_sizes).sums() + mix_bits(
        stripe_ids
    )
    priority = np.minimum(rare_counts, 15) * 16 + np.minimum(stripe_sizes, 15)
    order = np.argsort(
        np.repeat(np.arange(len(sets)) * 256, n_stripes) - priority, kind="stable"
    )
    return keys[
        order[np.repeat(offsets, prefix_lengths) + concat_aranges(prefix_lengths)]
    ]
