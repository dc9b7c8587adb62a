"""Content-defined chunking of text using a gear rolling hash.

Chunk boundaries are placed at local minima of the hash. A boundary depends only on the few words
around it, so an insertion does not shift other boundaries, and identical passages produce identical
chunks at any position. Local minima give more uniform chunk sizes than a bit mask, so a short
passage is not missed for lack of a boundary. Consecutive whitespace is collapsed to one space, so
rewrapping or reindenting a passage does not change its chunks.

See Xia et al., "FastCDC" (2016), for the hash, and Bjørner, Blass and Gurevich, "Content-dependent
chunking for differential compression, the local maximum approach" (2010), for the boundary rule.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa

from leadyield.llm.words import (
    NOT_SPACE,
    RaggedArray,
    hash_ranges,
    mix_bits,
    encode_utf8,
)

_GEAR_TABLE = mix_bits(np.arange(256)).astype(np.uint16)
_SPACE = np.uint8(ord(" "))

# Lowest UTF-8 lead byte for U+3000 and above, which covers scripts without spaces between words.
_IDEOGRAPH_BYTE = 0xE3


@dataclasses.dataclass(frozen=True)
class Chunks:
    """Chunks for a batch of texts. They start at word boundaries and cover every word.

    Attributes:
        digests: A 64-bit digest of each chunk's words, with one row per text.
        starts: The byte offset of each chunk within its text.
        words: The number of words in each chunk; an ideograph counts as one.
    """

    digests: RaggedArray
    starts: np.ndarray
    words: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``hash = (hash << 1) + gear[byte]`` after each byte.

    A byte is shifted out after 16 steps, so four vectorized window doublings compute all values.
    """
    hashes = _GEAR_TABLE.take(data)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def split_into_chunks(texts: pa.Array, radius: int) -> Chunks:
    """Split before each word whose hash is the minimum within ``radius`` words, including ties.

    Chunks average ``2 * radius + 1`` words. In a span with a period of at most ``radius`` words,
    all minima tie. It is split at each repetition, so its chunks do not depend on its length.
    """
    raw = encode_utf8(texts)
    normalized, raw_positions = _normalize_whitespace(raw)
    non_space = normalized.values != _SPACE
    is_word_start = normalized.values >= _IDEOGRAPH_BYTE
    is_word_start |= non_space & np.diff(non_space, prepend=False)
    starts = np.flatnonzero(is_word_start)
    ends = np.flatnonzero(non_space[:-1] & (is_word_start | ~non_space)[1:]) + 1
    words = RaggedArray(starts, np.searchsorted(starts, normalized.offsets))
    text_ids = words.rows

    # Don't split near the start of a text, where the hash window still overlaps the previous text.
    has_full_window = starts - normalized.offsets[text_ids] >= _GEAR_TABLE.itemsize * 8
    hashes = np.where(
        has_full_window,
        gear_hashes(normalized.values)[starts - 1].astype(np.int32),
        1 << 16,
    )
    is_boundary = has_full_window
    for step in range(1, radius + 1):
        different_text = text_ids[step:] != text_ids[:-step]
        is_boundary[:-step] &= different_text | (hashes[:-step] <= hashes[step:])
        is_boundary[step:] &= different_text | (hashes[step:] <= hashes[:-step])
    is_boundary[words.offsets[:-1][words.lengths > 0]] = True

    boundaries = RaggedArray(np.arange(len(starts)), words.offsets).where(is_boundary)
    word_counts = np.diff(boundaries.values, append=len(starts))
    digests = hash_ranges(
        normalized.values,
        starts[boundaries.values],
        ends[boundaries.values + word_counts - 1],
    )
    raw_starts = raw_positions[starts[boundaries.values]] - raw.offsets[boundaries.rows]
    return Chunks(RaggedArray(digests, boundaries.offsets), raw_starts, word_counts)


def _normalize_whitespace(text: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Collapse whitespace to single spaces, returning the bytes and their original positions."""
    non_space = NOT_SPACE.take(text.values)
    raw_positions = RaggedArray(np.arange(len(non_space)), text.offsets).where(
        non_space | np.roll(non_space, 1)
    )
    normalized = np.where(non_space, text.values, _SPACE).take(raw_positions.values)
    return RaggedArray(normalized, raw_positions.offsets), raw_positions.values
