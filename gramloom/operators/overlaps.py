"""Exact Jaccard similarity between large follower sets and all sets of a comparable size.

Words are sorted by set size and split into blocks. Two blocks whose size ranges allow a similar
pair form a tile, and one task computes the intersection sizes within each tile. The computation is
quadratic in the number of words, but only sets and similar pairs are shuffled, never candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
)

from gramloom.operators.ranking import add_running_totals
from gramloom.operators.skew import lookup
from gramloom.sources.scratch import materialize
from gramloom.sources.shipping import ship_library

# Approximate number of followers per block, excluding those of its first word.
BLOCK_SIZE = 1 << 20

# Minimum size a word counts for in a block, which bounds the number of pairs per tile.
_LEAST_ROOM = 32

_FOLLOWERS_PER_ROW = 4096


def find_large_set_similarities(
    sets: DataFrame, threshold: float, max_small_size: int
) -> DataFrame:
    """Return ``word, other, similarity`` for pairs whose similarity is at least ``threshold``.

    ``sets`` is the output of `build_follower_sets`. Each pair is returned once, and only if one of
    its words has more than ``max_small_size`` followers.
    """
    ship_library(sets.sparkSession)
    words = sets.where(col("rank") == 1).select("word", "size")
    padded_sizes = {"end": greatest("size", lit(_LEAST_ROOM))}
    word_blocks = add_running_totals(words, [], ["size", "word"], padded_sizes)
    word_blocks = materialize(
        word_blocks.withColumn("block", floor(col("end") / BLOCK_SIZE)).drop("end")
    )
    blocks = word_blocks.groupBy("block").agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    size_filter = col("a.most") / col("b.least") >= threshold
    tiles = materialize(
        blocks.alias("a")
        .join(blocks.alias("b"), col("a.block") <= col("b.block"))
        .where(size_filter & (col("b.most") > max_small_size))
        .select(col("a.block").alias("low"), col("b.block").alias("high"))
    )
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("low", "high")))
    )
    chunks = sets.groupBy("word", floor(col("rank") / _FOLLOWERS_PER_ROW).alias("part"))
    follower_arrays = chunks.agg(collect_list("follower").alias("followers")).drop(
        "part"
    )
    return (
        lookup(follower_arrays, word_blocks, ["word"])
        .join(broadcast(tile_blocks), "block")
        .repartition(1 + 2 * tiles.count(), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _find_similar_pairs_in_tile(tile, threshold, max_small_size),
            "word string, other string, similarity double",
        )
    )


def _find_similar_pairs_in_tile(
    tile: pa.Table, threshold: float, max_small_size: int
) -> pa.Table:
    """Compare each large set in the high block with the sets preceding it in the low block."""
    tile = tile.sort_by([("size", "ascending"), ("word", "ascending")])
    encoded = tile["word"].combine_chunks().dictionary_encode()
    vocab = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    first_rows = np.unique(word_ids, return_index=True)[1]
    sizes, blocks = (tile[name].to_numpy()[first_rows] for name in ("size", "block"))
    follower_lists = tile["followers"].combine_chunks()
    parent_word_ids = word_ids[pc.list_parent_indices(follower_lists).to_numpy()]
    offsets = np.searchsorted(parent_word_ids, np.arange(len(vocab) + 1))
    # Inverted index sorted by (follower, word): a follower's postings in a word range are contiguous.
    follower_keys = np.unique(follower_lists.flatten().to_numpy(), return_inverse=True)[
        1
    ] * len(vocab)
    postings = np.sort(follower_keys + parent_word_ids)
    posting_word_ids = postings % len(vocab)

    low_end = np.searchsorted(blocks, tile["low"][0].as_py(), "right")
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for word in np.flatnonzero(
        (blocks == tile["high"][0].as_py()) & (sizes > max_small_size)
    ):
        begin = np.searchsorted(sizes, int(threshold * sizes[word]))
        end = min(word, low_end)
        if begin >= end:
            continue
        probe_keys = np.sort(follower_keys[offsets[word] : offsets[word + 1]])
        starts = np.searchsorted(postings, probe_keys + begin)
        stops = np.searchsorted(postings, probe_keys + end)
        lengths = stops - starts
        posting_indices = np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        overlaps = np.bincount(
            posting_word_ids[posting_indices] - begin, minlength=end - begin
        )
        candidates = np.flatnonzero(overlaps >= max(1, int(threshold * sizes[word])))
        similarity = overlaps[candidates] / (
            sizes[begin + candidates] + sizes[word] - overlaps[candidates]
        )
        is_similar = similarity >= threshold
        results.append(
            (
                np.full(is_similar.sum(), word),
                begin + candidates[is_similar],
                similarity[is_similar],
            )
        )
    word, other, similarity = map(np.concatenate, zip(*results))
    columns = [vocab.take(word), vocab.take(other), pa.array(similarity)]
    return pa.table(columns, names=["word", "other", "similarity"])
