"""Vectorized tokenization and 64-bit hashing of words and word n-grams with NumPy."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of UTF-8 word bytes, excluding ASCII whitespace or all non-alphanumeric ASCII.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclasses.dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split values into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        """Read a Spark ``array<long>``; a null array becomes an empty row."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of(lists.flatten().to_numpy().view(np.uint64), lengths)

    @classmethod
    def stack(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of several ragged arrays."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls.of(np.concatenate([array.values for array in arrays]), lengths)

    def to_arrow(self) -> pa.ListArray:
        """Convert to the Arrow representation of a Spark ``array<long>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order. Indices may repeat."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return RaggedArray.of(self.values[shifts + np.arange(len(shifts))], lengths)

    def sums(self) -> np.ndarray:
        """Sum the hashes in each row, wrapping at 64 bits."""
        return np.diff(np.append(np.uint64(0), np.cumsum(self.values))[self.offsets])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, keeping every row even if it becomes empty."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values in each row."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def repeats(self) -> np.ndarray:
        """Return a mask of the values that duplicate an earlier value in the same row."""
        seen = np.ones(len(self.values), bool)
        seen[np.unique(self.values + mix_bits(self.rows), return_index=True)[1]] = False
        return seen


@dataclasses.dataclass(frozen=True)
class Words:
    """Tokenized texts. Words are byte ranges of ``data``; ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: np.ndarray = NOT_SPACE) -> Words:
        """Tokenize texts into maximal runs of bytes in ``alphabet``."""
        encoded = encode_utf8(texts)
        boundaries = np.flatnonzero(
            np.diff(alphabet.take(encoded.values), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            encoded.values, starts, ends, np.searchsorted(starts, encoded.offsets)
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Tokenize texts into lowercase runs of Unicode letters and digits."""
        cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7F]", " ")
        return cls.of(pc.utf8_lower(cleaned), ALPHANUMERIC)

    def hashes(self, max_bytes: int | None = None) -> RaggedArray:
        """Hash each word, or its first ``max_bytes`` bytes, returning one row per text."""
        ends = (
            self.ends
            if max_bytes is None
            else np.minimum(self.ends, self.starts + max_bytes)
        )
        return RaggedArray(hash_ranges(self.data, self.starts, ends), self.offsets)


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Encode each text as UTF-8, appending a space so that no word spans two texts."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    lengths = pc.binary_length(padded).to_numpy()
    return RaggedArray.of(
        np.frombuffer(padded.buffers()[2] or b"", np.uint8, lengths.sum()), lengths
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each length: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte range, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    num_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, num_chunks) + 8 * concat_aranges(num_chunks)
    remaining = np.repeat(ends, num_chunks) - chunk_starts
    chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    return RaggedArray.of(
        mix_bits(chunks + remaining.view(np.uint64) * _GOLDEN), num_chunks
    ).sums()


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of ``width``, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    windows = hashes.copy()
    for offset in range(1, width):
        windows *= _GOLDEN
        windows += padded[offset : offset + len(hashes)]
    return windows


def ngram_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every n-gram of ``width`` words in each row, in order."""
    in_bounds = concat_aranges(words.lengths) + width <= np.repeat(
        words.lengths, words.lengths
    )
    return RaggedArray(
        mix_bits(window_hashes(words.values, width)), words.offsets
    ).where(in_bounds)
