"""Executor-side NumPy helpers for processing the texts and groups in Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are many times larger than their text; this size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 19
_BYTES_PER_ROW = 128

_MAX_VECTORIZED_HASH_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each. Texts must be non-null and are never split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64)
        // chunk_bytes
    )
    return (
        slice(start, stop) for start, stop in pairwise(run_bounds(chunk_ids).tolist())
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordSpans(NamedTuple):
    """Word offsets into a single buffer of concatenated, separator-terminated texts."""

    units: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def where(
        cls, units: np.ndarray, text_starts: np.ndarray, word_mask: np.ndarray
    ) -> WordSpans:
        """Create one span per run of true values in ``word_mask``."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        return cls(units, text_starts, boundaries[0::2].copy(), boundaries[1::2].copy())

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Tokenize UTF-8 bytes on ASCII whitespace (space and U+0009 to U+000D)."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        units = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls.where(units, text_starts, _is_word_byte(units))

    def bounds(self) -> np.ndarray:
        """Return the index of each text's first word, followed by the total number of words."""
        return np.searchsorted(self.starts, self.text_starts)

    def single_spaced(self) -> WordSpans:
        """Normalize the whitespace of a `between_spaces` result to one space after each word."""
        keep_mask = _is_word_byte(self.units)
        keep_mask[self.ends] = True
        units = self.units[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        units[offsets[1:] - 1] = ord(" ")
        return WordSpans(units, offsets[self.bounds()], offsets[:-1], offsets[1:] - 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, vectorized across words eight bytes at a time."""
        data = self.units.tobytes() + bytes(8)
        lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        starts = self.starts * self.units.itemsize
        lengths = self.ends * self.units.itemsize - starts
        seeds = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes = mix64(
            seeds ^ (lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
            remaining = lengths[pending] - offset
            lane = (
                lanes[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh64_intdigest(
                data[starts[index] : starts[index] + lengths[index]]
            )
        return hashes


def casefold_characters(
    texts: list[str], predicate: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-folded 16-bit code per code point, and the start offset of each text.

    Characters that fail ``predicate`` map to 0, and each text is terminated by an extra 0.
    """
    code_points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return _build_casefold_table(predicate).take(code_points), lengths_to_offsets(
        np.array([len(t) + 1 for t in texts])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the numeric column ``key`` so that no group spans two batches."""
    remainder = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_group_start = run_bounds(rows[key].to_numpy())[-2]
        if last_group_start:
            yield rows[:last_group_start]
        remainder = rows[last_group_start:]
    if remainder is not None:
        yield remainder


def _is_word_byte(units: np.ndarray) -> np.ndarray:
    return (units != 0x20) & ((units < 0x09) | (units > 0x0D))


@cache
def _build_casefold_table(predicate: Callable[[str], bool]) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint16)
    characters = list(filter(predicate, map(chr, range(len(table)))))
    table[list(map(ord, characters))] = [
        1 + ord(c.casefold()[0]) % 0xFFFF for c in characters
    ]
    return table
