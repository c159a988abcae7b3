"""Extract and count n-grams from word arrays. N-grams never span rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import AtomicType

from gramloom.functions.ngrams import (
    LINE_END,
    LINE_START,
    TRIGRAM,
    join_words,
    word_columns,
    word_windows,
)
from gramloom.operators.bundles import count_shared_ngrams
from gramloom.operators.sifting import bloom_prefilter
from gramloom.sources.sizing import source_bytes

COUNT_KEY = ("n", *TRIGRAM)
COUNT_SCHEMA = "n int, w1 string, w2 string, w3 string, cnt bigint"

# Bloom filtering pays off when the corpus is over this many times the size of the query text.
_PREFILTER_RATIO = 100


def ngrams(words: DataFrame, n: int) -> DataFrame:
    """Return one row per n-gram, with the other columns, a 1-based ``pos`` and ``w1..wn``."""
    return padded_ngrams(words, n).where(col(f"w{n}").isNotNull())


def unigrams(words: DataFrame) -> DataFrame:
    """Return one row per word."""
    return ngrams(words, 1)


def bigrams(words: DataFrame) -> DataFrame:
    """Return one row per pair of adjacent words."""
    return ngrams(words, 2)


def trigrams(words: DataFrame) -> DataFrame:
    """Return one row per sequence of three adjacent words."""
    return ngrams(words, 3)


def padded_ngrams(words: DataFrame, width: int) -> DataFrame:
    """Like `ngrams`, but return a row for every word, padded with nulls past the end of a line."""
    other_cols = [name for name in words.columns if name != "words"]
    exploded = words.select(*other_cols, posexplode(word_windows(col("words"), width)))
    return exploded.select(*other_cols, (col("pos") + 1).alias("pos"), "col.*")


def explode_ngrams(words: DataFrame, orders: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Extract `ngrams` of several orders ``n`` in one pass. Order 0 gives an empty row per word."""
    word_cols = word_columns(max(orders))
    n = col("n")
    num_words = sum(col(name).isNotNull().cast("int") for name in word_cols)
    truncated = {
        name: when(n >= i, col(name)) for i, name in enumerate(word_cols, start=1)
    }
    exploded = padded_ngrams(words, len(word_cols)).withColumn(
        "n", explode(lit(list(orders)))
    )
    return exploded.where(n <= num_words).withColumns(truncated)


def ngram_counts(
    words: DataFrame,
    by: Sequence[str] = (),
    weights: Mapping[str, Column] | None = None,
    orders: Sequence[int] = (0, 1, 2, 3),
    needed_for: DataFrame | None = None,
) -> DataFrame:
    """Count unigrams, bigrams, trigrams and total tokens with one pre-aggregated shuffle.

    ``by`` lists additional grouping columns. ``weights`` replaces ``cnt`` with named sums, mapping
    each output column to the weight of one occurrence in a row. ``needed_for`` is a words table
    whose n-grams are the only ones that will be looked up. Nearly all others are then dropped;
    the counts that remain are exact. If it is much smaller than the corpus, a Bloom filter prunes
    the corpus before the shuffle. A larger one would make that filter less selective, so the two
    texts are matched by `count_shared_ngrams` in a compressed shuffle instead.
    """
    weights = weights or {"cnt": lit(1)}
    weighted = words.select(
        *by, "words", *[w.alias(name) for name, w in weights.items()]
    )
    exploded = explode_ngrams(weighted, orders)
    word_cols = word_columns(max(orders))
    if needed_for is not None:
        is_flat = all(
            isinstance(field.dataType, AtomicType) for field in words.select(*by).schema
        )
        if is_flat and 0 < source_bytes(words) < _PREFILTER_RATIO * source_bytes(
            needed_for
        ):
            return count_shared_ngrams(weighted, needed_for, by, orders)
        exploded = bloom_prefilter(
            exploded, explode_ngrams(needed_for, orders), *word_cols
        )
    return exploded.groupBy(*by, "n", *word_cols).agg(
        *[F.sum(name).alias(name) for name in weights]
    )


def count_order(words: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Count the n-grams of a single order, returning ``w1..wn`` and ``cnt``."""
    return ngrams(words, n).groupBy(*by, *word_columns(n)).agg(count("*").alias("cnt"))


def word_counts(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``word`` with its ``cnt``."""
    return count_order(words, 1, by).withColumnRenamed("w1", "word")


def total_tokens(words: DataFrame) -> DataFrame:
    """Return a single row with ``c0``, the total number of tokens."""
    return words.agg(coalesce(F.sum(size("words")), lit(0)).alias("c0"))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Merge a union of count tables by summing ``cnt`` per n-gram."""
    return counts.groupBy(*COUNT_KEY).agg(F.sum("cnt").alias("cnt"))


def merge_shards(counts: DataFrame) -> DataFrame:
    """Like `merge_counts`, but add ``shards``, the distinct ``shard_id`` count per n-gram."""
    return counts.groupBy(*COUNT_KEY).agg(
        F.sum("cnt").alias("cnt"), count_distinct("shard_id").alias("shards")
    )


def select_order(counts: DataFrame, n: int) -> DataFrame:
    """Filter a count table to the token total (0), unigrams (1), bigrams (2) or trigrams (3)."""
    return counts.where(col("n") == n)


def with_ngram_text(counts: DataFrame, width: int = 3) -> DataFrame:
    """Replace the word columns with a space-separated ``ngram``, which is empty for the total."""
    word_cols = word_columns(width)
    other_cols = [name for name in counts.columns if name not in ("n", *word_cols)]
    return counts.select("n", join_words(*word_cols).alias("ngram"), *other_cols)


def with_line_markers(words: DataFrame) -> DataFrame:
    """Add start and end markers to every non-empty ``words`` array."""
    marked = concat(array(lit(LINE_START)), "words", array(lit(LINE_END)))
    return words.withColumn(
        "words", when(size("words") > 0, marked).otherwise(col("words"))
    )


def marked_ngram_counts(words: DataFrame, order: int = 5) -> DataFrame:
    """Return ``n, ngram, cnt`` for n-grams of up to ``order`` tokens, including line markers."""
    exploded = explode_ngrams(
        with_line_markers(words.select("words")), range(1, order + 1)
    )
    return (
        with_ngram_text(exploded, order)
        .groupBy("n", "ngram")
        .agg(count("*").alias("cnt"))
    )
