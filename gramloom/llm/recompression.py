"""Recompression: parse a word sequence so that identical passages get identical interior symbols.

Rounds alternate between replacing each run of one symbol, and each pair of a "left" and a "right"
symbol, with a new symbol (Jeż, "Recompression: a simple and powerful technique for word equations",
2016). A symbol's ``name`` is a hash of the words it covers, and determines whether it is left or
right. All tasks in a job therefore agree on symbols without sharing a dictionary.

Each symbol also tracks its *context*: the span of words that determined how it was formed. Wherever
that span recurs, in any document, the same symbol is produced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np

from gramloom.llm.arrays import concat_ranges

_MODULUS = 1 << 64
_BASE = 0xD1342543DE82EF95
_SIDE_MULTIPLIER = 0x9E3779B97F4A7C15

# Anchor lengths as fractions of the window length. Symbols below the minimum are too common to
# distinguish windows, and symbols above the target are no more selective.
_MIN_ANCHOR_SHARE = 1 / 10
_TARGET_ANCHOR_SHARE = 1 / 5

# Karp-Rabin collisions modulo 2 ** 64 can be constructed, but only with 1,024 words or more.
_MAX_WINDOWS_PER_SEGMENT = 128


class RollingHash:
    """Computes the 64-bit Karp-Rabin hash of any span in a sequence of word hashes."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(word_hashes), base, np.uint64))
            for base in (_BASE, pow(_BASE, -1, _MODULUS))
        )
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(word_hashes * powers))
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open span ``[start, end)``."""
        shifted = self._sums.take(ends) - self._sums.take(starts)
        hashes = shifted * self._inverse_powers.take(starts)
        return hashes.view(np.int64)


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes, the spans they cover, and the spans they depend on."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def length(self) -> np.ndarray:
        """Return the number of words each symbol covers."""
        return self.end - self.start

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(field.take(indices) for field in self))


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``name`` hashes all the words in a run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    name: np.ndarray


def find_anchored_segments(
    word_hashes: np.ndarray, bounds: np.ndarray, window: int
) -> Segments:
    """Group the sliding windows of each text into segments that share an anchor.

    ``bounds`` holds the offsets of the texts in ``word_hashes``. An anchor is a high-level symbol
    whose context lies inside the window. It depends on nothing outside the window, so identical
    windows have identical anchors.
    """
    window_counts = np.maximum(np.diff(bounds) - window + 1, 0)
    starts = concat_ranges(bounds[:-1], window_counts)
    if not len(starts):
        return Segments(*[starts] * len(Segments._fields))
    hasher = RollingHash(word_hashes)
    anchors = _compute_anchors(word_hashes, hasher, starts, window)
    text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    is_run_start = np.append(
        True, (anchors[1:] != anchors[:-1]) | (text_ids[1:] != text_ids[:-1])
    )
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(starts))
    first = np.flatnonzero(
        concat_ranges(np.zeros_like(run_lengths), run_lengths)
        % _MAX_WINDOWS_PER_SEGMENT
        == 0
    )
    segment_sizes = np.diff(first, append=len(starts))
    text_ids, starts = text_ids[first], starts[first]
    segment_hashes = hasher.of(starts, starts + segment_sizes + window - 1)
    return Segments(
        text_ids,
        starts - bounds[text_ids],
        segment_sizes,
        anchors[first],
        segment_hashes,
    )


def _compute_anchors(
    word_hashes: np.ndarray, hasher: RollingHash, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the hash of each window's anchor symbol, including that symbol's context."""
    target_length = math.ceil(_TARGET_ANCHOR_SHARE * window)
    symbols = Symbols(
        *map(np.concatenate, zip(*_iter_anchor_candidates(word_hashes, hasher, window)))
    )
    # Among symbols that are long enough, prefer the shortest context: it fits in the most windows.
    sort_keys = symbols.context_start - symbols.context_end, np.minimum(
        symbols.length(), target_length
    )
    symbols = symbols.take(np.lexsort((symbols.start, symbols.name, *sort_keys)))
    start_ranges = (
        np.maximum(symbols.context_end - window, 0),
        symbols.context_start + 1,
    )
    best = _find_last_covering_range(*start_ranges, len(word_hashes)).take(starts)
    anchors = np.append(hasher.of(symbols.context_start, symbols.context_end), 0)[best]
    # Inside a run longer than the window, no context fits. Fall back to the minimum n-gram hash.
    unanchored = starts[best < 0]
    ngram_starts = (unanchored + shift for shift in range(window - target_length + 1))
    anchors[best < 0] = reduce(
        np.minimum, (hasher.of(pos, pos + target_length) for pos in ngram_starts)
    )
    return anchors


def _iter_anchor_candidates(
    word_hashes: np.ndarray, hasher: RollingHash, window: int
) -> Iterator[Symbols]:
    """Yield each round's new symbols that could anchor a window, until no context fits in one."""
    starts = np.arange(len(word_hashes))
    level = Symbols(
        hasher.of(starts, starts + 1), starts, starts + 1, starts, starts + 1
    )
    for round_number in count():
        level, merge_mask = (
            _find_pair_merges(level, round_number)
            if round_number % 2
            else _find_run_merges(level, word_hashes)
        )
        level, new_indices = _merged(level, merge_mask, hasher)
        fits = level.context_end - level.context_start <= window
        fits &= (level.context_start >= 0) & (level.context_end <= len(word_hashes))
        candidates = level.take(new_indices[fits.take(new_indices)])
        yield candidates.take(
            np.flatnonzero(candidates.length() >= _MIN_ANCHOR_SHARE * window)
        )
        if not fits.any():
            return


def _find_run_merges(
    level: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # One word past a symbol is usually enough to show that its neighbour differs, which keeps the
    # context short. The neighbour's full context is only needed if that word could continue a run.
    prev_word, first_word, last_word, next_word = (
        word_hashes.take(positions, mode="clip")
        for positions in (level.start - 1, level.start, level.end - 1, level.end)
    )
    level = _extend_context(level, prev_word == last_word, next_word == first_word)
    level = level._replace(
        context_start=np.minimum(level.context_start, level.start - 1),
        context_end=np.maximum(level.context_end, level.end + 1),
    )
    return level, level.name[:-1] == level.name[1:]


def _find_pair_merges(level: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    multiplier = np.uint64(pow(_SIDE_MULTIPLIER, round_number, _MODULUS))
    is_left = (level.name.view(np.uint64) * multiplier).view(np.int64) < 0
    return _extend_context(level, ~is_left, is_left), is_left[:-1] & ~is_left[1:]


def _extend_context(
    level: Symbols, extend_left: np.ndarray, extend_right: np.ndarray
) -> Symbols:
    """Extend each symbol's context to that of any neighbour that affects whether it is merged."""
    prev_starts = np.concatenate(([-1], level.context_start[:-1]))
    next_ends = np.concatenate((level.context_end[1:], level.end[-1:] + 1))
    return level._replace(
        context_start=np.where(extend_left, prev_starts, level.context_start),
        context_end=np.where(extend_right, next_ends, level.context_end),
    )


def _merged(
    level: Symbols, merge_mask: np.ndarray, hasher: RollingHash
) -> tuple[Symbols, np.ndarray]:
    """Merge each symbol flagged in ``merge_mask`` with its successor.

    Return the next level and the indices of its newly created symbols.
    """
    if not merge_mask.any():
        return level, np.zeros(0, np.int64)
    bounds = np.flatnonzero(np.concatenate(([True], ~merge_mask, [True])))
    first, last = bounds[:-1], bounds[1:] - 1
    hashes = level.name.take(first)
    starts = level.start.take(first)
    ends = level.end.take(last)
    new_indices = np.flatnonzero(first != last)
    hashes[new_indices] = hasher.of(starts.take(new_indices), ends.take(new_indices))
    context = level.context_start.take(first), level.context_end.take(last)
    return Symbols(hashes, starts, ends, *context), new_indices


def _find_last_covering_range(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the index of the last range that covers it, or -1 if none does.

    This is a sparse table in reverse: each range is the union of two blocks whose length is a power
    of two. Blocks are processed from longest to shortest, and each step pushes their values down to
    both halves.
    """
    last_range = np.full(size, -1, np.int32)
    exponents = np.frexp(ends - starts)[1] - 1
    for exponent in range(exponents.max(initial=-1), -1, -1):
        block_size = 1 << exponent
        last_range[block_size:] = np.maximum(
            last_range[block_size:], last_range[:-block_size]
        )
        indices = np.flatnonzero(exponents == exponent).astype(np.int32)
        np.maximum.at(last_range, starts[indices], indices)
        np.maximum.at(last_range, ends[indices] - block_size, indices)
    return last_range
