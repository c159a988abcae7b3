"""Exact string set membership as a column expression, for a universe of keys known in advance.

The first Bloom filter contains the listed keys. The second contains the first filter's false
positives from the universe, the third the listed keys that match the second, and so on until a
filter has no false positives (Larisch et al., "CRLite", IEEE S&P 2017).
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    forall,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from gramloom.llm.rows import materialize_and_clean_shuffle

# Each probe halves the false positive rate. Deeper levels could be smaller, but each costs a job.
_MIN_PROBES = 4
_MAX_PROBES = 40


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade. The level seeds the hash, so false positives are independent."""

    level: int
    probes: int
    words: tuple[int, ...]

    def may_hold(self, key: Column) -> Column:
        """Return true for every inserted key, with a false positive rate of about ``2 ** -probes``."""
        # The optimizer constant-folds the JSON into one array literal, sent to tasks with the plan.
        bitset = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.level, probe, len(self.words))
            return bit_get(get(bitset, shiftright(bit, 6)), bit % 64) == 1

        return forall(sequence(lit(1), lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters with listed keys at even levels and false positives at odd levels."""

    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        """Return whether the key is listed. Exact for listed keys and keys in the universe."""
        return reduce(
            lambda is_false_positive, level: level.may_hold(key) & ~is_false_positive,
            reversed(self.levels),
            lit(False),
        )


def build_cascade(
    listed: DataFrame, universe: DataFrame, universe_size: int
) -> BloomCascade:
    """Build the cascade for the listed keys. Both inputs need a string ``key``; nulls are ignored.

    The universe is scanned once and may contain duplicates; only keys that match the first filter
    are shuffled. ``universe_size`` is an estimate, used to target about as many false positives as
    listed keys. The cascade uses under ten bytes per listed key, regardless of the universe size.
    """
    level_keys = materialize_and_clean_shuffle(listed.select("key").dropna().distinct())
    num_keys = level_keys.count()
    if not num_keys:
        return BloomCascade(())
    probes = min(
        _MAX_PROBES, max(_MIN_PROBES, (universe_size // num_keys).bit_length())
    )
    levels = [_build_bloom_filter(level_keys, num_keys, 0, probes)]
    positives = (
        universe.select("key").dropna().where(levels[0].may_hold(col("key"))).distinct()
    )
    false_positives = materialize_and_clean_shuffle(
        positives.join(level_keys, "key", "anti")
    )
    while num_keys := false_positives.count():
        levels.append(
            _build_bloom_filter(false_positives, num_keys, len(levels), _MIN_PROBES)
        )
        level_keys, false_positives = false_positives, level_keys.where(
            levels[-1].may_hold(col("key"))
        )
    return BloomCascade(tuple(levels))


def _build_bloom_filter(
    keys: DataFrame, num_keys: int, level: int, probes: int
) -> BloomFilter:
    num_words = math.ceil(num_keys * probes / math.log(2) / 64)
    key_probes = keys.select(
        "key", explode(sequence(lit(1), lit(probes))).alias("probe")
    )
    bits = key_probes.select(
        _bit_index(col("key"), level, col("probe"), num_words).alias("bit")
    )
    nonzero_words = bits.groupBy(shiftright("bit", 6)).agg(
        bit_or(expr("shiftleft(1L, bit % 64)"))
    )
    words_by_index = dict(nonzero_words.collect())
    return BloomFilter(
        level, probes, tuple(words_by_index.get(index, 0) for index in range(num_words))
    )


def _bit_index(key: Column, level: int, probe: Column, num_words: int) -> Column:
    return pmod(xxhash64(lit(level), probe, key), lit(64 * num_words)).cast("int")
