"""Bloom filter pruning that drops non-matching rows before they are shuffled or materialized."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gramloom.sources.sizing import get_broadcast_threshold

# Each filter block holds eight 64-bit masks, and a key sets one bit in each. At 64 keys per block,
# the false positive rate is about 3%. When the broadcast threshold allows, the density is reduced
# to as few as 16 keys per block, which brings the rate below 1 in 10,000.
_MASKS = 8
_BLOCK_BYTES = 8 * _MASKS
_KEYS_PER_BLOCK = 64
_KEYS_PER_SPARSE_BLOCK = 16

# Caps the broadcast masks at 64 MiB. Additional keys only raise the false positive rate.
MAX_BLOCKS = 1 << 20


def bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, *key: Column | str
) -> DataFrame:
    """Return all rows whose key occurs in ``build_side``, plus a few false positives.

    The build-side keys are broadcast as a blocked Bloom filter, so ``rows`` is not shuffled.
    """
    return split_by_bloom_filter(rows, build_side, *key)[0]


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, *key: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass a Bloom filter of the ``build_side`` keys and the rest.

    The second result has no false negatives. ``rows`` is scanned once for each result.
    """
    key_hash = xxhash64(*key).alias("_hash")
    probed = _with_bloom_match(rows.select("*", key_hash), build_side.select(key_hash))
    passed = col("_passed")
    return probed.where(passed).select(*rows.columns), probed.where(~passed).select(
        *rows.columns
    )


def _with_bloom_match(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    num_keys = hashes.agg(approx_count_distinct("_hash")).first()[0]
    sparse_blocks = min(
        num_keys // _KEYS_PER_SPARSE_BLOCK,
        get_broadcast_threshold(rows) // _BLOCK_BYTES,
    )
    num_blocks = min(MAX_BLOCKS, 1 + max(sparse_blocks, num_keys // _KEYS_PER_BLOCK))
    block = pmod("_hash", lit(num_blocks)).alias("_block")

    def build_bit_mask(mask_index: int) -> Column:
        offset = (
            shiftright(xxhash64("_hash"), 6 * mask_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("bigint"), offset)

    bits = {
        f"_mask{mask_index}": build_bit_mask(mask_index) for mask_index in range(_MASKS)
    }
    # Keys are aggregated into blocks map-side, so they are neither shuffled nor materialized.
    by_block = hashes.select("_hash", block).groupBy("_block")
    masks = by_block.agg(*[bit_or(value).alias(name) for name, value in bits.items()])
    bit_checks = [col(name).bitwiseAND(value) != 0 for name, value in bits.items()]
    probed = rows.select("*", block).join(broadcast(masks), "_block", "left")
    return probed.withColumn(
        "_passed", coalesce(reduce(operator.and_, bit_checks), lit(False))
    )
