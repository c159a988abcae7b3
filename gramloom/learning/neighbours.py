"""Left and right context features for the word-level models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    stack,
    struct,
)

from gramloom.operators.counts import select_order
from gramloom.operators.ranking import add_row_numbers


def get_frequent_words(counts: DataFrame, min_count: int) -> DataFrame:
    """Return ``word, cnt, word_id`` for words with ``cnt >= min_count``, numbered by frequency."""
    words = select_order(counts, 1).where(col("cnt") >= min_count).select("w1", "cnt")
    return add_row_numbers(
        words.toDF("word", "cnt"), [], [desc("cnt"), "word"], "word_id"
    )


def to_bidirectional_pairs(
    pairs: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Emit each pair in both directions as ``word, neighbour, side, cnt``; side 0 is the right."""
    both_directions = stack(
        lit(2), left_col, right_col, lit(0), right_col, left_col, lit(1)
    )
    return pairs.select(both_directions.alias("word", "neighbour", "side"), "cnt")


def build_context_features(
    neighbours: DataFrame, bucket: Column, num_buckets: int
) -> DataFrame:
    """Aggregate each ``word``'s neighbours by side and bucket into ``features`` and ``counts``.

    Counts are summed per bucket first, so even the most frequent word has at most
    ``2 * num_buckets`` entries.
    """
    feature = (col("side") * num_buckets + bucket).cast("int").alias("feature")
    return (
        neighbours.groupBy("word", feature)
        .agg(F.sum("cnt").alias("cnt"))
        .groupBy("word")
        .agg(sort_array(collect_list(struct("feature", "cnt"))).alias("entries"))
        .select("word", "entries.feature", "entries.cnt")
        .toDF("word", "features", "counts")
    )
