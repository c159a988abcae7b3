"""Join trigrams to the six counts used to compute their probability.

``counts`` is always a count table with one row per n-gram. ``by`` lists the grouping columns,
such as language, that the counts were aggregated by.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gramloom.functions.ngrams import TRIGRAM
from gramloom.operators.counts import select_order
from gramloom.operators.skew import detect_hot_keys, lookup_each, with_salt_bucket_count
from gramloom.sources.layouts import DENOMINATORS, NUMERATORS, STATISTICS
from gramloom.sources.scratch import materialize, materialize_by_order
from gramloom.sources.sizing import fits_broadcast, repartition_by_size

# The trigram columns that form the join key of each statistic.
COUNTED_WORDS = {
    "n1": ("w3",),
    "n2": ("w2", "w3"),
    "n3": ("w1", "w2", "w3"),
    "c0": (),
    "c1": ("w2",),
    "c2": ("w1", "w2"),
}

# Target partition size: under a million trigram and count rows, which a task can sort in memory.
_PIECE_BYTES = 4 << 20


def select_counts_as(counts: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Select the counts for one statistic, renaming the word columns to match its join key."""
    key_cols = COUNTED_WORDS[name]
    renamed = [col(source).alias(target) for source, target in zip(TRIGRAM, key_cols)]
    return select_order(counts, len(key_cols)).select(
        *by, *renamed, col("cnt").alias(name)
    )


def attach_counts(
    rows: DataFrame,
    counts: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join the named statistics. Rows missing any of them are dropped unless ``how`` is left."""
    counts = materialize_by_order(counts)
    tables = [
        (select_counts_as(counts, name, by), [*by, *COUNTED_WORDS[name]])
        for name in names
    ]
    return lookup_each(rows, tables, how).select(*rows.columns, *names)


def attach_counts_by_middle_word(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n3, n2, c2, c1`` to arbitrary trigrams in one shuffle, with null for unseen n-grams.

    All four join keys include the middle word, so rows and counts are co-partitioned by it. Hot
    middle words are instead joined separately to their subset of the counts.
    ``rows`` is scanned several times rather than materialized.
    """
    counts = materialize_by_order(counts)
    tables = {name: select_counts_as(counts, name) for name in ("n3", "n2", "c2", "c1")}
    if (hot_keys := detect_hot_keys(rows, ["w2"])) is None:
        return _join_counts_by_middle_word(rows, tables)

    def filter_by_skew(side: DataFrame, is_hot: bool) -> DataFrame:
        tagged = with_salt_bucket_count(side, ["w2"], hot_keys)
        return tagged.where((col("_shares") > 1) == is_hot).drop("_shares")

    cold_tables = {name: filter_by_skew(table, False) for name, table in tables.items()}
    hot_tables = [
        (materialize(filter_by_skew(table, True)), COUNTED_WORDS[name])
        for name, table in tables.items()
    ]
    hot_joined = lookup_each(filter_by_skew(rows, True), hot_tables, "left")
    return _join_counts_by_middle_word(
        filter_by_skew(rows, False), cold_tables
    ).unionByName(hot_joined)


def attach_word_count(trigrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n1``, the count of the predicted word ``w3``."""
    return attach_counts(trigrams, counts, ["n1"])


def attach_suffix_count(trigrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n2``, the count of ``w2 w3``."""
    return attach_counts(trigrams, counts, ["n2"])


def attach_middle_count(trigrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``c1``, the count of the middle word ``w2``."""
    return attach_counts(trigrams, counts, ["c1"])


def attach_context_count(trigrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``c2``, the count of ``w1 w2``, including occurrences at the end of a line."""
    return attach_counts(trigrams, counts, ["c2"])


def attach_total(
    rows: DataFrame, counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``c0``, the total word count. Rows without a total are dropped."""
    if by:
        return attach_counts(rows, counts, ["c0"], by)
    return rows.withColumn("c0", select_counts_as(counts, "c0").scalar()).where(
        col("c0").isNotNull()
    )


def numerators(counts: DataFrame) -> DataFrame:
    """Return ``n1, n2, n3`` for each trigram whose last word and last bigram have counts."""
    stats = _join_trigram_stats(materialize_by_order(counts), ["n1"], ["n2"])
    return stats.select(*TRIGRAM, *NUMERATORS)


def denominators(counts: DataFrame) -> DataFrame:
    """Return ``c0, c1, c2`` for each trigram whose middle word and context have counts."""
    counts = materialize_by_order(counts)
    stats = _join_trigram_stats(counts, ["c1"], ["c2"])
    return attach_total(stats, counts).select(*TRIGRAM, *DENOMINATORS)


def compute_trigram_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all six statistics for each trigram that has all the required lower-order counts."""
    counts = materialize_by_order(counts)
    stats = _join_trigram_stats(counts, ["n1", "c1"], ["n2", "c2"], by)
    return attach_total(stats, counts, by).select(*by, *TRIGRAM, *STATISTICS)


def zero_fill_stats(half: DataFrame) -> DataFrame:
    """Expand numerators or denominators to the full schema, filling missing statistics with 0."""
    missing = {
        name: lit(0).cast("long") for name in STATISTICS if name not in half.columns
    }
    return half.withColumns(missing).select(*TRIGRAM, *STATISTICS)


def union_stats(numerator_stats: DataFrame, denominator_stats: DataFrame) -> DataFrame:
    """Union the zero-filled numerators and denominators without merging their rows."""
    return zero_fill_stats(numerator_stats).unionByName(
        zero_fill_stats(denominator_stats)
    )


def merge_stats(stats: DataFrame) -> DataFrame:
    """Sum each statistic per trigram, merging the zero-filled numerator and denominator rows."""
    return stats.groupBy(*TRIGRAM).agg(
        *[F.sum(name).alias(name) for name in STATISTICS]
    )


def _join_counts_by_middle_word(
    rows: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the rows with the counts, then use windows to give each row its matching counts."""
    combined, count_cols = rows, []
    for index, (name, table) in enumerate(tables.items()):
        key_cols = COUNTED_WORDS[name]
        tagged = table.select(
            *key_cols, lit(index).alias("_table"), col(name).alias("_count")
        )
        combined = combined.unionByName(
            tagged.dropna(subset=key_cols), allowMissingColumns=True
        )
        # This column order lets three of the four windows share one sort.
        window = Window.partitionBy(
            *[word for word in ("w2", "w3", "w1") if word in key_cols]
        )
        table_count = when(col("_table") == index, col("_count"))
        count_cols.append(F.max(table_count).over(window).alias(name))
    windowed = repartition_by_size(combined, ["w2"], _PIECE_BYTES).select(
        *rows.columns, "_table", *count_cols
    )
    return windowed.where(col("_table").isNull()).drop("_table")


def _join_trigram_stats(
    counts: DataFrame,
    unigram_stats: Sequence[str],
    bigram_stats: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join trigram counts to the named statistics. Each unigram must be in the first bigram."""
    trigrams = select_counts_as(counts, "n3", by)
    if fits_broadcast(select_counts_as(counts, unigram_stats[0], by)):
        return attach_counts(trigrams, counts, [*bigram_stats, *unigram_stats], by)
    # Join unigram counts to the bigrams first, to avoid shuffling the far larger trigram table for each.
    bigram_tables = {name: select_counts_as(counts, name, by) for name in bigram_stats}
    bigram_tables[bigram_stats[0]] = attach_counts(
        bigram_tables[bigram_stats[0]], counts, unigram_stats, by
    )
    return lookup_each(
        trigrams,
        [(table, [*by, *COUNTED_WORDS[name]]) for name, table in bigram_tables.items()],
    )
