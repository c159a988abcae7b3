"""A SimHash index for finding near-duplicates of benchmark items in sliding windows of text."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from gramloom.llm.arrays import WordSpans, casefold_characters, concat_ranges, mix64

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_WINDOWS_PER_BATCH = 4096


@dataclass(frozen=True)
class LeakRule:
    """Matching criteria for detecting a benchmark item in a text.

    Words are case-folded runs of letters and digits, and shingles are n-grams of 1 to
    ``shingle_words`` words. A window is a candidate if its SimHash is within Hamming distance
    ``radius`` of an item's, and a leak if the weighted Jaccard similarity of their shingles is at
    least ``min_similarity``. The index also returns most windows up to ``slack`` bits beyond the
    radius, and these are verified too.

    Window sizes are derived from item lengths. An item up to ``size_step`` times as long as another
    shares the shorter item's size, and each of its windows of that size is indexed. The cost per
    word is then logarithmic in the range of lengths. A step of 1 uses one window size per length.

    Items shorter than ``min_words`` words are skipped because they occur in clean text by chance.
    Lines of an item with at least ``min_line_words`` words are also indexed separately, because a
    document may quote only the question, or an upstream filter may have removed the other lines.
    """

    shingle_words: int = 2
    radius: int = 7
    slack: int = 3
    min_similarity: float = 0.7
    size_step: float = 1.25
    min_words: int = 5
    min_line_words: int = 13


class Leak(NamedTuple):
    """The window of a text that covers the most of an item; offsets are in code points."""

    item_id: int | None
    start: int
    end: int
    similarity: float


class HammingIndex:
    """An index for Hamming radius search (Norouzi et al., "Multi-index hashing", 2012).

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one of
    their four blocks, so each fingerprint is indexed under all such variants of each block.
    Fingerprints that share a bucket and are up to ``slack`` bits beyond the radius are also
    returned, which requires no extra lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, slack: int = 0) -> None:
        self._prints = fingerprints
        self._reach = radius + slack
        flip_masks = [
            sum(1 << bit for bit in bits)
            for count in range(radius // _NUM_BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), count)
        ]
        keys = (self._keys(fingerprints)[:, :, None] ^ np.array(flip_masks)).ravel()
        self._filed = (np.argsort(keys) // (_NUM_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        counts = np.bincount(keys, minlength=_NUM_BLOCKS << _BLOCK_BITS)
        self._occupied = counts > 0
        self._starts = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)

    def near(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored indices of matching fingerprints. Pairs may be duplicated."""
        keys = self._keys(fingerprints).ravel()
        hits = np.flatnonzero(self._occupied.take(keys))
        keys = keys.take(hits)
        starts = self._starts.take(keys)
        counts = self._starts.take(keys + 1) - starts
        query_idx = np.repeat(hits // _NUM_BLOCKS, counts)
        stored_idx = self._filed.take(concat_ranges(starts, counts))
        is_match = (
            np.bitwise_count(
                fingerprints.take(query_idx) ^ self._prints.take(stored_idx)
            )
            <= self._reach
        )
        return query_idx[is_match], stored_idx[is_match]

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS) + (
            np.arange(_NUM_BLOCKS) << _BLOCK_BITS
        )


class LeakIndex:
    """A search index over benchmark items, given as (id, text) pairs."""

    def __init__(self, items: Sequence[tuple[int | None, str]], rule: LeakRule) -> None:
        self._ids = [item_id for item_id, _ in items]
        self._rule = rule
        texts = [text for _, text in items]
        self._passages = [
            *enumerate(texts),
            *_extract_long_lines(texts, rule.min_line_words),
        ]
        self._words = _words([text for _, text in self._passages])
        self._bounds = self._words.bounds()
        lengths = np.diff(self._bounds)
        hashes = self._words.hashes()
        self._sizes = _window_sizes(
            lengths[lengths >= max(1, rule.min_words)], rule.size_step
        )
        entries_by_size = defaultdict(list)
        for passage_id, passage_hashes in enumerate(
            np.split(hashes, self._bounds[1:-1])
        ):
            if insertion_point := bisect_right(self._sizes, len(passage_hashes)):
                size = self._sizes[insertion_point - 1]
                fingerprints = WindowFingerprints(
                    passage_hashes, rule.shingle_words, size
                ).of_size(size, len(passage_hashes))
                offsets = np.arange(len(fingerprints))
                entries_by_size[size].append(
                    (fingerprints, np.full_like(offsets, passage_id), offsets)
                )
        self._by_size = {}
        for size, entries in entries_by_size.items():
            fingerprints, passage_ids, offsets = map(np.concatenate, zip(*entries))
            self._by_size[size] = (
                HammingIndex(fingerprints, rule.radius, rule.slack),
                passage_ids,
                offsets,
            )

    def search(self, texts: list[str]) -> list[list[Leak]]:
        """Return the best window for each item found in each text. Ties keep the first window."""
        words = _words(texts)
        bounds = words.bounds()
        best_leaks = [{} for _ in texts]
        best_scores = Counter()
        for row, passage_id, first_word in self._candidates(words.hashes(), bounds):
            item_idx, passage_text = self._passages[passage_id]
            passage_start, passage_stop = self._bounds[passage_id : passage_id + 2]
            if best_scores[row, item_idx] >= passage_stop - passage_start:
                continue
            passage_words = _extract_casefolded_words(
                passage_text, self._words, passage_id, passage_start, passage_stop
            )
            first_word, last_word = (
                max(first_word, bounds[row]),
                min(first_word + len(passage_words), bounds[row + 1]) - 1,
            )
            window_words = _extract_casefolded_words(
                texts[row], words, row, first_word, last_word + 1
            )
            similarity = weighted_similarity(
                passage_words, window_words, self._rule.shingle_words
            )
            score = similarity * len(passage_words)
            if (
                similarity >= self._rule.min_similarity
                and score > best_scores[row, item_idx]
            ):
                start, end = (
                    words.starts[first_word],
                    words.ends[last_word],
                ) - words.text_starts[row]
                best_leaks[row][item_idx] = Leak(
                    self._ids[item_idx], int(start), int(end), similarity
                )
                best_scores[row, item_idx] = score
        return [list(leaks.values()) for leaks in best_leaks]

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the text index, passage index and start word index of each candidate match."""
        max_size = max(self._sizes, default=0)
        step = max(_WINDOWS_PER_BATCH, max_size)
        for batch_start in range(0, len(hashes) if max_size else 0, step):
            batch_hashes = hashes[batch_start : batch_start + step + max_size - 1]
            fingerprints = WindowFingerprints(
                batch_hashes, self._rule.shingle_words, max_size
            )
            for size, (index, passage_ids, offsets) in self._by_size.items():
                query_idx, stored_idx = index.near(fingerprints.of_size(size, step))
                if len(query_idx):
                    rows = (
                        np.searchsorted(
                            bounds, batch_start + query_idx + size // 2, "right"
                        )
                        - 1
                    )
                    candidates = np.column_stack(
                        [
                            rows,
                            passage_ids[stored_idx],
                            batch_start + query_idx - offsets[stored_idx],
                        ]
                    )
                    yield from np.unique(candidates, axis=0).tolist()


class WindowFingerprints:
    """Sliding-window SimHash over word hashes. Prefix sums make the cost independent of window size."""

    def __init__(
        self, word_hashes: np.ndarray, shingle_words: int, max_size: int
    ) -> None:
        self._count = len(word_hashes)
        self._lane = np.min_scalar_type(shingle_words * max_size)
        self._sums, shingle_hashes = [], word_hashes
        for length in range(1, shingle_words + 1):
            bits = np.unpackbits(shingle_hashes.view(np.uint8)).astype(
                self._lane, copy=False
            )
            # Several counters are packed into each 64-bit sum. They overflow into each other, but
            # the difference over a window is still correct because each count fits in its lane.
            packed = bits.view(np.uint64).reshape(
                len(shingle_hashes), 8 * self._lane.itemsize
            )
            prefix_sums = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
            np.cumsum(packed, axis=0, out=prefix_sums[1:])
            self._sums.append(prefix_sums)
            if length < shingle_words:
                shingle_hashes = mix64(3 * shingle_hashes[:-1] + word_hashes[length:])

    def of_size(self, size: int, limit: int) -> np.ndarray:
        """Return the fingerprints of the first ``limit`` windows of ``size`` words."""
        count = min(limit, self._count - size + 1)
        if count <= 0:
            return np.zeros(0, np.uint64)
        bit_counts = self._sums[0][size : size + count] - self._sums[0][:count]
        total_shingles = size
        for prefix_sums, num_shingles in zip(self._sums[1:], range(size - 1, 0, -1)):
            bit_counts += prefix_sums[num_shingles : num_shingles + count]
            bit_counts -= prefix_sums[:count]
            total_shingles += num_shingles
        return np.packbits(bit_counts.view(self._lane) > total_shingles // 2).view(
            np.uint64
        )


def weighted_similarity(
    left: Sequence[str], right: Sequence[str], shingle_words: int
) -> float:
    """Return the weighted Jaccard similarity of the shingles of two word lists.

    A shingle's weight is its character length times its count. Long shingles are rarer, so matching
    them is stronger evidence than matching short, common words.
    """
    left_weights, right_weights = (
        _shingle_weights(words, shingle_words) for words in (left, right)
    )
    intersection = (left_weights & right_weights).total()
    return intersection / (left_weights.total() + right_weights.total() - intersection)


def _shingle_weights(words: Sequence[str], shingle_words: int) -> Counter:
    weights = Counter()
    for length in range(1, shingle_words + 1):
        for shingle in map(" ".join, zip(*(words[shift:] for shift in range(length)))):
            weights[shingle] += len(shingle)
    return weights


def _extract_long_lines(texts: list[str], min_words: int) -> list[tuple[int, str]]:
    """Return (text index, line) for lines of at least ``min_words`` words in multi-line texts."""
    lines = [
        (i, line)
        for i, text in enumerate(texts)
        if "\n" in text
        for line in text.split("\n")
    ]
    lengths = np.diff(_words([line for _, line in lines]).bounds())
    return [line for line, length in zip(lines, lengths) if length >= min_words]


def _window_sizes(lengths: np.ndarray, step: float) -> list[int]:
    sizes = []
    for length in np.unique(lengths).tolist():
        if not sizes or length > math.floor(sizes[-1] * step):
            sizes.append(length)
    return sizes


def _words(texts: list[str]) -> WordSpans:
    codes, text_starts = casefold_characters(texts, str.isalnum)
    return WordSpans.where(codes, text_starts, codes != 0)


def _extract_casefolded_words(
    text: str, words: WordSpans, row: int, start_word: int, stop_word: int
) -> list[str]:
    starts, ends = (
        offsets[start_word:stop_word] - words.text_starts[row] for offsets in words[2:]
    )
    return [
        text[start:end].casefold() for start, end in zip(starts.tolist(), ends.tolist())
    ]
