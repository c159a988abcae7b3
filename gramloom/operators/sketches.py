"""Probabilistic sketches for approximate queries over a corpus or model."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from gramloom.functions.ngrams import TRIGRAM, join_words
from gramloom.functions.times import utc_date
from gramloom.operators.counts import trigrams, padded_ngrams
from gramloom.sources.scratch import materialize

# 2**15 registers give a HyperLogLog sketch a standard error of 0.6%.
HLL_REGISTER_BITS = 15

# The probability that count-min overestimates by more than total / 20,000 is below 0.01%.
COUNT_MIN_DEPTH = 5
COUNT_MIN_WIDTH = 1 << 17

# Each trigram sets 6 bits in one 64-bit block; 13 bits per trigram keeps false positives under 1%.
BLOOM_BITS_PER_TRIGRAM = 13
BLOOM_PROBES = 6
BLOOM_BLOCKS_PER_PAGE = 64

# Per-task sketches are merged in groups first, so that no single task has to read them all.
_MERGE_GROUPS = 1024

# Quantile summaries cannot be merged in stages, so cap the number of tasks that produce one.
_MAX_QUANTILE_SUMMARIES = 4096


def estimate_distinct_ngrams(words: DataFrame) -> DataFrame:
    """Return exact occurrences and estimated distinct n-grams (``est_types``) by period and n.

    A period is a UTC date of ``arrived_at``, or ``all``. Only HyperLogLog sketches are shuffled,
    and the overall estimate comes from their union.
    """
    dated = words.select(utc_date(col("arrived_at")).alias("day"), "words")

    def summarize_order(n: int) -> Column:
        ngram_hash = when(col(f"w{n}").isNotNull(), xxhash64(*TRIGRAM[:n]))
        sketch = hll_sketch_agg(ngram_hash, HLL_REGISTER_BITS)
        return struct(
            lit(n).alias("n"), count(f"w{n}").alias("cnt"), sketch.alias("sketch")
        )

    daily = (
        _with_merge_group(padded_ngrams(dated, 3))
        .groupBy("day", "merge_group")
        .agg(array(*map(summarize_order, (1, 2, 3))).alias("orders"))
    )
    return (
        daily.select("day", inline("orders"))
        .where(col("cnt") > 0)
        .withColumn("period", explode(array(col("day").cast("string"), lit("all"))))
        .groupBy("period", "n")
        .agg(
            F.sum("cnt").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_types"),
        )
    )


def estimate_frequent_trigrams(words: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return the trigrams that account for at least ``1 / one_in`` of the ``total`` occurrences.

    A fixed-size frequent-items sketch finds all of them. ``est_cnt`` never underestimates, and
    overestimates by less than a quarter of the threshold, so slightly rarer trigrams may appear.
    """
    max_tracked = lit(16 * one_in)
    items = trigrams(words.select("words")).select(join_words(*TRIGRAM).alias("item"))
    partial = call_function("approx_top_k_accumulate", col("item"), max_tracked).alias(
        "sketch"
    )
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function("approx_top_k_estimate", merged, lit(2 * one_in))
    heavy_hitters = (
        _with_merge_group(items)
        .groupBy("merge_group")
        .agg(partial, count("*").alias("total"))
        # Unlike a global aggregate, grouping by a constant returns no row for empty input.
        .groupBy(lit(True))
        .agg(top_k.alias("top"), F.sum("total").alias("total"))
    )
    tokens = split("item", " ")
    return (
        heavy_hitters.select(inline("top"), "total")
        .where(col("count") * one_in >= col("total"))
        .select(
            *[tokens[index].alias(word) for index, word in enumerate(TRIGRAM)],
            col("count").alias("est_cnt"),
            "total",
        )
    )


def build_count_min_sketch(words: DataFrame) -> DataFrame:
    """Build a count-min sketch of trigram counts as at most depth * width ``cell, cnt`` rows."""
    cells = trigrams(words.select("words")).select(
        explode(_count_min_cells()).alias("cell")
    )
    return cells.groupBy("cell").agg(count("*").alias("cnt"))


def count_min_lookup(queries: DataFrame, sketch: DataFrame) -> DataFrame:
    """Return ``est_cnt`` (an upper bound) and the exact ``total`` per distinct queried trigram."""
    sketch = materialize(sketch)
    first_row = sketch.where(col("cell") < COUNT_MIN_WIDTH)
    total = first_row.agg(coalesce(F.sum("cnt"), lit(0))).scalar()
    # The sketch is safe to broadcast because its size is bounded by its depth and width.
    return (
        queries.select(*TRIGRAM, explode(_count_min_cells()).alias("cell"))
        .join(broadcast(sketch), "cell", "left")
        .groupBy(*TRIGRAM)
        .agg(F.min(coalesce("cnt", lit(0))).alias("est_cnt"))
        .withColumn("total", total)
    )


def build_bloom_filter(model: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of a model's trigrams as ``page, pages, blocks`` rows.

    The filter grows with the model, so it is a distributed table that is built and probed with
    shuffles and never has to fit on a single machine.
    """
    hashes = materialize(model.select(xxhash64(*TRIGRAM).alias("hash")))
    num_distinct = hashes.agg(hll_sketch_estimate(hll_sketch_agg("hash"))).first()[0]
    num_pages = max(
        1, math.ceil(num_distinct * BLOOM_BITS_PER_TRIGRAM / 64 / BLOOM_BLOCKS_PER_PAGE)
    )
    blocks = (
        hashes.withColumns(_bloom_probe(col("hash"), num_pages))
        .groupBy("page", "slot")
        .agg(bit_or("mask").alias("bits"))
        .groupBy("page")
        .agg(map_from_entries(collect_list(struct("slot", "bits"))).alias("used"))
    )
    slots = sequence(lit(0), lit(BLOOM_BLOCKS_PER_PAGE - 1))
    dense = transform(
        slots, lambda slot: coalesce(try_element_at("used", slot), lit(0))
    )
    return blocks.select(
        "page", lit(num_pages).cast("long").alias("pages"), dense.alias("blocks")
    )


def bloom_lookup(queries: DataFrame, bloom: DataFrame) -> DataFrame:
    """Probe the filter to add ``maybe_known``, which is false only for trigrams not in the model."""
    bloom = materialize(bloom)
    header = bloom.select("pages").first()
    blocks = bloom.select("page", posexplode("blocks").alias("slot", "bits"))
    probes = queries.withColumns(
        _bloom_probe(xxhash64(*TRIGRAM), header.pages if header else 1)
    )
    all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return probes.join(blocks, ["page", "slot"], "left").select(
        *queries.columns, all_bits_set.alias("maybe_known")
    )


def estimate_probability_quantiles(
    model: DataFrame, bins: int = 64, accuracy: int = 10_000
) -> DataFrame:
    """Return equal-frequency bin boundaries of ``p``, with rank error at most ``1 / accuracy``."""
    quantiles = [cut / bins for cut in range(1, bins)]
    # Materialize before coalescing so that the model is still parsed at full parallelism.
    values = materialize(model.select("p")).coalesce(_MAX_QUANTILE_SUMMARIES)
    cuts = values.agg(percentile_approx("p", quantiles, accuracy).alias("cuts"))
    indexed_cuts = cuts.select(posexplode("cuts").alias("index", "cut_p"))
    return indexed_cuts.select((col("index") + 1).alias("cut_no"), "cut_p")


def _with_merge_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)


def _count_min_cells() -> Column:
    trigram_hash = xxhash64(*TRIGRAM)
    cells = [
        row * COUNT_MIN_WIDTH
        + pmod(xxhash64(lit(row), trigram_hash), lit(COUNT_MIN_WIDTH))
        for row in range(COUNT_MIN_DEPTH)
    ]
    return array(*[cell.cast("int") for cell in cells])


def _bloom_probe(trigram_hash: Column, num_pages: int) -> dict[str, Column]:
    """Return a trigram's ``page``, its block's ``slot`` in that page, and its bit ``mask``."""

    def hash_to_range(salt: int, modulus: int) -> Column:
        return pmod(xxhash64(lit(salt), trigram_hash), lit(modulus))

    bits = [
        call_function(
            "shiftleft", lit(1).cast("long"), hash_to_range(probe, 64).cast("int")
        )
        for probe in range(BLOOM_PROBES)
    ]
    return {
        "page": hash_to_range(-1, num_pages),
        "slot": hash_to_range(-2, BLOOM_BLOCKS_PER_PAGE).cast("int"),
        "mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }
