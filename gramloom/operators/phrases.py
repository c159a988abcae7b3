"""Mining long, frequent phrases across lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from gramloom.functions.ngrams import (
    join_words,
    drop_first_word,
    drop_last_word,
    word_columns,
)
from gramloom.operators.counts import ngrams
from gramloom.operators.skew import lookup
from gramloom.sources.scratch import materialize
from gramloom.sources.sizing import limit_task_size


def find_closed_phrases(
    lines: DataFrame, min_length: int = 4, max_length: int = 12, min_support: int = 5
) -> DataFrame:
    """Return each closed ``phrase`` found in at least ``min_support`` distinct ``line_id`` values.

    A phrase is closed if no longer phrase contains it with the same ``support``. Every subphrase of
    a frequent phrase is frequent (the Apriori property), so minimum-length phrases are counted
    first, by hash, and only the spans covered by frequent ones are expanded to all lengths.
    The expansion multiplies the data volume, so it runs eagerly, in tasks of a small, fixed size.
    """
    with limit_task_size(lines):
        return materialize(
            _mine_closed_phrases(lines, min_length, max_length, min_support)
        )


def _mine_closed_phrases(
    lines: DataFrame, min_length: int, max_length: int, min_support: int
) -> DataFrame:
    unique_lines = materialize(
        lines.select("line_id", "words").dropDuplicates(["line_id"])
    )
    spans = _find_frequent_spans(unique_lines, min_length, max_length, min_support)
    n = col("n")
    frequent = materialize(
        spans.withColumn("n", explode(sequence(lit(min_length), size("words"))))
        .select("line_id", "n", join_words(F.slice("words", 1, n)).alias("phrase"))
        .distinct()
        .groupBy("phrase", "n")
        .agg(count("*").alias("support"))
        .where(col("support") >= min_support)
    )
    # Support never increases with length, so checking one-word extensions on each side is enough.
    subphrases = array(
        drop_first_word(col("phrase"), n), drop_last_word(col("phrase"), n)
    )
    subsumed = frequent.where(n > min_length).select(
        explode(subphrases).alias("phrase"), "support"
    )
    closed = frequent.join(subsumed.distinct(), ["phrase", "support"], "anti")
    return closed.select(*frequent.columns)


def _find_frequent_spans(
    lines: DataFrame, min_length: int, max_length: int, min_support: int
) -> DataFrame:
    """Return the longest span from each position whose ``min_length``-grams may all be frequent."""
    word_cols = word_columns(min_length)
    seeds = ngrams(lines, min_length).withColumn("seed", xxhash64(*word_cols))
    # Repeats within a line and hash collisions can only cause false positives.
    frequent_seeds = (
        seeds.groupBy("seed").count().where(col("count") >= min_support).select("seed")
    )
    lookahead_window = (
        Window.partitionBy("line_id")
        .orderBy("pos")
        .rowsBetween(1, max_length - min_length)
    )
    following = collect_list(struct("pos", col(word_cols[-1]).alias("word"))).over(
        lookahead_window
    )

    def is_contiguous(seed: Column, index: Column) -> Column:
        return seed["pos"] == col("pos") + index + 1

    words = concat(array(*word_cols), F.filter("following", is_contiguous)["word"])
    return (
        lookup(seeds, materialize(frequent_seeds), ["seed"], "semi")
        .withColumn("following", following)
        .select("line_id", words.alias("words"))
    )
