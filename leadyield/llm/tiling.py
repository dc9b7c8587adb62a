"""Greedy string tiling for a pair of token sequences.

See Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start offsets in the text and the pattern."""

    text_start: int
    pattern_start: int
    length: int


def greedy_string_tiling(
    text: Sequence[int | None], pattern: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to ``min_match`` tokens.

    Tiles never overlap. Ties are broken by earliest position in the text, then in the pattern.
    ``None`` in the text matches nothing.
    """
    text, pattern = list(text), list(pattern)
    tiles: list[Tile] = []
    window_size = max(min(len(text), len(pattern)), min_match)
    while True:
        tiles += _mark_tiles(
            text,
            pattern,
            _find_maximal_matches(text, pattern, window_size),
            window_size,
        )
        if window_size == min_match:
            return tiles
        window_size = max(window_size // 2, min_match)


def _rolling_hashes(
    tokens: list[int | None], window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and Karp-Rabin rolling hash of each window of unmarked tokens."""
    outgoing_weight = pow(_HASH_BASE, window_size, _HASH_MODULUS)
    window_hash = run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[end - window_size] * outgoing_weight
            if run_length > window_size
            else 0
        )
        window_hash = (window_hash * _HASH_BASE + token - outgoing_term) % _HASH_MODULUS
        if run_length >= window_size:
            yield end + 1 - window_size, window_hash


def _find_maximal_matches(text: list, pattern: list, min_length: int) -> Iterator[Tile]:
    """Yield matches of at least ``min_length`` unmarked tokens that cannot be extended either way."""
    # Index windows by hash and preceding token, so windows inside a longer match can be skipped.
    window_index: dict = defaultdict(lambda: defaultdict(list))
    for pattern_start, window_hash in _rolling_hashes(pattern, min_length):
        window_index[window_hash][
            pattern[pattern_start - 1] if pattern_start else None
        ].append(pattern_start)
    if not window_index:
        return
    for text_start, window_hash in _rolling_hashes(text, min_length):
        for prev_token, pattern_starts in window_index.get(window_hash, {}).items():
            if (
                text_start
                and prev_token is not None
                and prev_token == text[text_start - 1]
            ):
                continue
            for pattern_start in pattern_starts:
                max_length = min(len(text) - text_start, len(pattern) - pattern_start)
                length = 0
                while length < max_length and _tokens_match(
                    text[text_start + length], pattern[pattern_start + length]
                ):
                    length += 1
                if length >= min_length:
                    yield Tile(text_start, pattern_start, length)


def _mark_tiles(
    text: list, pattern: list, matches: Iterator[Tile], min_length: int
) -> list[Tile]:
    """Mark matches as tiles, longest first, requeueing the unmarked parts of overlapped matches."""
    queue = sorted(
        (-length, text_start, pattern_start)
        for text_start, pattern_start, length in matches
    )
    tiles = []
    while queue:
        neg_length, text_start, pattern_start = heapq.heappop(queue)
        length = -neg_length
        unmarked = list(
            map(
                _tokens_match,
                text[text_start : text_start + length],
                pattern[pattern_start : pattern_start + length],
            )
        )
        if all(unmarked):
            text[text_start : text_start + length] = pattern[
                pattern_start : pattern_start + length
            ] = [None] * length
            tiles.append(Tile(text_start, pattern_start, length))
            continue
        for is_unmarked, group in groupby(range(length), unmarked.__getitem__):
            offsets = list(group)
            if is_unmarked and len(offsets) >= min_length:
                heapq.heappush(
                    queue,
                    (
                        -len(offsets),
                        text_start + offsets[0],
                        pattern_start + offsets[0],
                    ),
                )
    return tiles


def _tokens_match(one: int | None, other: int | None) -> bool:
    return one is not None and one == other
