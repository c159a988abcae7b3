"""Compute all six trigram statistics directly from text, without a full n-gram count table.

Four of the six have keys that include the middle word. Each word occurrence is therefore shuffled
once, with its two neighbours, to that word's partition, where all four can be aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    col,
    concat_ws,
    count,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from gramloom.functions.ngrams import TRIGRAM
from gramloom.operators.counts import ngram_counts, padded_ngrams
from gramloom.operators.skew import HOT_KEY_SETTING, lookup, match, with_aggregates
from gramloom.operators.statistics import attach_total, select_counts_as
from gramloom.sources.layouts import STATISTICS
from gramloom.sources.scratch import materialize, materialize_by_order
from gramloom.sources.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    repartition_by_size,
)

# Words with more occurrences than this are split across tasks. `HOT_KEY_SETTING` overrides it.
MAX_OCCURRENCES_PER_TASK = 1_000_000

# Target partition size: about a million materialized words.
_PARTITION_BYTES = 4 << 20


def compute_text_stats(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the same result as `compute_trigram_stats` on the `ngram_counts` of ``words``."""
    words = materialize(words.select(*by, "words"))
    counts = materialize_by_order(ngram_counts(words, by, orders=[0, 1]))
    hot_words = broadcast(
        select_counts_as(counts, "c1", by).where(
            col("c1") > _get_max_occurrences_per_task(words)
        )
    )
    # Pad with null so that the first and last word of each row are also counted as middle words.
    padded = words.withColumn("words", array_prepend("words", lit(None).cast("string")))
    trigrams = padded_ngrams(padded, 3).where(col("w2").isNotNull()).drop("pos")
    word_counts = select_counts_as(counts, "n1", by)

    cold_rows = _with_word_count(
        trigrams.join(hot_words, [*by, "w2"], "anti"), word_counts, by
    )
    stats = _aggregate_by_middle_word(cold_rows, by)
    if not hot_words.isEmpty():
        hot_rows = _with_word_count(
            trigrams.join(hot_words, [*by, "w2"], "semi"), word_counts, by
        )
        stats = stats.unionByName(
            _aggregate_by_pair(hot_rows, by).join(hot_words, [*by, "w2"])
        )
    complete = stats.dropna(subset=[*by, *TRIGRAM])
    return attach_total(complete, counts, by).select(*by, *TRIGRAM, *STATISTICS)


def _aggregate_by_middle_word(trigrams: DataFrame, by: Sequence[str]) -> DataFrame:
    # Sorting puts similar rows next to each other, which greatly improves shuffle compression.
    presorted = trigrams.select(*by, "n1", "w2", "w3", "w1").sortWithinPartitions(
        "w2", "w3"
    )
    # This always-true, order-dependent filter stops the optimizer from eliminating the sort.
    presorted = presorted.where(monotonically_increasing_id() >= 0)
    stats = _count_trigrams(
        repartition_by_size(presorted, ["w2", *by], _PARTITION_BYTES), by
    )
    for name, extra_keys in {"n2": ["w3"], "c2": ["w1"], "c1": []}.items():
        stats = stats.withColumn(
            name, F.sum("n3").over(Window.partitionBy("w2", *by, *extra_keys))
        )
    return stats


def _aggregate_by_pair(trigrams: DataFrame, by: Sequence[str]) -> DataFrame:
    stats = with_aggregates(
        _count_trigrams(trigrams, by), [*by, "w2", "w3"], {"n2": F.sum("n3")}
    )
    return with_aggregates(stats, [*by, "w1", "w2"], {"c2": F.sum("n3")})


def _count_trigrams(trigrams: DataFrame, by: Sequence[str]) -> DataFrame:
    return trigrams.groupBy(*by, *TRIGRAM, "n1").agg(count("*").alias("n3"))


def _with_word_count(
    trigrams: DataFrame, word_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``n1``. Frequent words are broadcast, so only rows with rare words are shuffled."""
    key = [*by, "w3"]
    if fits_broadcast(word_counts):
        return trigrams.join(broadcast(word_counts), key, "left")
    count_threshold = _get_broadcast_count_threshold(word_counts, key)
    is_frequent = col("n1") > count_threshold
    broadcast_joined = trigrams.join(
        broadcast(word_counts.where(is_frequent)), key, "left"
    )
    is_unmatched = col("n1").isNull() & col("w3").isNotNull()
    join_fn = (
        lookup if count_threshold > _get_max_occurrences_per_task(trigrams) else match
    )
    rare_joined = join_fn(
        broadcast_joined.where(is_unmatched).drop("n1"),
        word_counts.where(~is_frequent),
        key,
    )
    return broadcast_joined.where(~is_unmatched).unionByName(rare_joined)


def _get_max_occurrences_per_task(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(MAX_OCCURRENCES_PER_TASK))
    )


def _get_broadcast_count_threshold(word_counts: DataFrame, key: Sequence[str]) -> int:
    """Return a count threshold such that all words above it fit in a broadcast."""
    size = F.sum(octet_length(concat_ws(" ", *key)) + 8).alias("size")
    histogram = word_counts.groupBy(floor(4 * log2("n1"))).agg(
        F.max("n1").alias("most"), size
    )
    remaining_bytes = get_broadcast_threshold(word_counts)
    for bucket in sorted(histogram.collect(), key=lambda bucket: -bucket.most):
        remaining_bytes -= bucket.size
        if remaining_bytes < 0:
            return bucket.most
    return 0
