"""Exact set-similarity join of words on their followers (the words that come next).

Followers are sorted by ascending frequency. Two similar sets overlap enough that their first ``k``
shared followers fall in a prefix of both (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
Words are therefore indexed by their prefix followers, and long posting lists are split by a second
shared follower, then a third (Wang, Li and Feng, 2012). Candidate pairs come only from the final
lists, and each pair whose maximum possible overlap can reach the threshold is verified in place.

This works well for small sets, which are the majority. A large set would have many index keys and
still pair with nearly every other large set, so `gramloom.operators.overlaps` handles its pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gramloom.operators.counts import bigrams
from gramloom.operators.overlaps import find_large_set_similarities
from gramloom.operators.ranking import add_row_numbers
from gramloom.operators.skew import lookup
from gramloom.sources.scratch import materialize

# Posting lists with at most this many words are not worth splitting.
SHORT_LIST = 32

# Posting lists that splitting cannot shorten are self-joined in square tiles of about this width.
TILE_SIZE = 1024

# Sets with at most this many followers are small enough to attach to each of their index entries.
SMALL_SET = 24

_MOST_FOLLOWERS_PER_KEY = 4

# Floating-point tolerance, so that rounding cannot make a filter stricter than the final check.
_SLACK = 1e-9


def find_similar_by_followers(
    words: DataFrame, threshold: float = 0.3, min_followers: int = 5
) -> DataFrame:
    """Return pairs ``word_a < word_b`` whose follower sets have Jaccard similarity >= threshold."""
    follower_sets = build_follower_sets(words, min_followers)
    small_sets = materialize(follower_sets.where(col("size") <= SMALL_SET))
    size_sum = col("a.size") + col("b.size")
    overlap = F.size(array_intersect("a.followers", "b.followers"))
    pairs = (
        generate_candidate_pairs(
            small_sets, threshold, min_followers, with_followers=True
        )
        .where(
            least("a.reach", "b.reach")
            >= threshold / (1 + threshold) * size_sum - _SLACK
        )
        .select("a.word", "b.word", overlap / (size_sum - overlap))
        .toDF("word", "other", "similarity")
        .where(col("similarity") >= threshold)
        .distinct()
        .unionByName(find_large_set_similarities(follower_sets, threshold, SMALL_SET))
    )
    pair_cols = least("word", "other").alias("word_a"), greatest("word", "other").alias(
        "word_b"
    )
    return pairs.select(*pair_cols, "similarity")


def build_follower_sets(words: DataFrame, min_followers: int) -> DataFrame:
    """Return one row per ``word`` and ``follower``, with the set ``size`` and follower ``rank``.

    Followers are encoded as unique numeric IDs.
    """
    edges = materialize(
        bigrams(words).select("w1", "w2").distinct().toDF("word", "follower")
    )
    sizes = edges.groupBy("word").agg(count("*").alias("size"))
    eligible = materialize(
        lookup(edges, sizes.where(col("size") >= min_followers), ["word"])
    )
    followers = (
        eligible.groupBy("follower")
        .count()
        .withColumn("id", monotonically_increasing_id())
    )
    with_counts = lookup(eligible, materialize(followers), ["follower"])
    ranked = add_row_numbers(with_counts, ["word"], ["count", "follower"], "rank")
    return materialize(
        ranked.select("word", "size", col("id").alias("follower"), "rank")
    )


def generate_candidate_pairs(
    follower_sets: DataFrame,
    threshold: float,
    min_followers: int,
    with_followers: bool = False,
) -> DataFrame:
    """Return word pairs ``a`` and ``b`` that share a posting list, with the smaller set first.

    ``reach`` is an upper bound on their overlap if the list's key holds their first shared
    followers. ``with_followers`` adds each word's ``followers`` array; use it for small sets only.
    """
    postings = _listed(follower_sets, threshold, min_followers)
    if with_followers:
        follower_arrays = follower_sets.groupBy("word").agg(
            collect_list("follower").alias("followers")
        )
        postings = materialize(lookup(postings, materialize(follower_arrays), ["word"]))
    tiled = postings.withColumns(
        {
            "own": pmod(xxhash64("word"), "tiles"),
            "other": explode(sequence(lit(0), col("tiles") - 1)),
        }
    )
    left = tiled.withColumnsRenamed({"own": "row", "other": "column"}).alias("a")
    right = tiled.withColumnsRenamed({"own": "column", "other": "row"}).alias("b")
    joined = left.join(right.hint("merge"), ["key", "row", "column"])
    return joined.where(struct("a.size", "a.word") < struct("b.size", "b.word"))


def _listed(
    follower_sets: DataFrame, threshold: float, min_followers: int
) -> DataFrame:
    size = col("size")
    rank = col("rank")
    length = count("*")
    min_overlap = _min_overlap(size, threshold, min_followers)
    entries = follower_sets.withColumn("key", xxhash64("follower"))
    final_postings = []
    for depth in range(1, _MOST_FOLLOWERS_PER_KEY + 1):
        remaining_prefix = size - min_overlap + depth - rank
        entries = materialize(
            entries.where(remaining_prefix >= 0).select("key", "word", "size", "rank")
        )
        worth_splitting = (length > SHORT_LIST) & (
            F.sum(remaining_prefix + 1) < length / 2 * length
        )
        should_split = worth_splitting & (depth < _MOST_FOLLOWERS_PER_KEY)
        # Words whose minimum overlap is met by the key alone must be paired here even after a split.
        retained_count = when(should_split, count_if(min_overlap <= depth)).otherwise(
            length
        )
        list_stats = entries.groupBy("key").agg(
            length.alias("words"),
            should_split.alias("divided"),
            ceil(retained_count / TILE_SIZE).alias("tiles"),
        )
        postings = materialize(
            lookup(entries, list_stats.where(col("words") > 1), ["key"])
        )
        finalized = postings.where(~col("divided") | (min_overlap <= depth))
        max_overlap = (depth + size - rank).alias("reach")
        final_postings.append(
            finalized.select("key", "word", "size", "tiles", max_overlap)
        )
        to_split = postings.where("divided").select("word", "key", rank.alias("after"))
        if to_split.isEmpty():
            break
        next_followers = lookup(follower_sets, to_split, ["word"]).where(
            rank > col("after")
        )
        entries = next_followers.withColumn("key", xxhash64("key", "follower"))
    return reduce(DataFrame.union, final_postings)


def _min_overlap(size: Column, threshold: float, min_followers: int) -> Column:
    """Return the minimum overlap between a set of this size and any similar set."""
    return ceil(
        threshold * greatest(size, (size + min_followers) / (1 + threshold)) - _SLACK
    )
