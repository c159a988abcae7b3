"""Near-duplicate detection with SimHash, using an inverted index over fingerprint bytes.

Fingerprints that differ in ``d`` bits share at least ``8 - d`` of their eight bytes. Candidate
pairs come from posting lists keyed by (position, byte). The Hamming distance is computed only for
pairs that share at least that many bytes.

A single-byte posting list would hold 1/256 of the corpus, so the lists of two or more positions are
intersected at index build time. A matching pair still co-occurs in the list of its first shared
bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gramloom.llm.arrays import (
    WordSpans,
    iter_chunk_slices,
    concat_ranges,
    run_bounds,
    rebatch_by_group,
)
from gramloom.llm.components import EDGE_SCHEMA, SpanningForest, connected_components
from gramloom.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    alias_columns,
    materialize_and_clean_shuffle,
    text_or_empty,
)
from gramloom.operators.skew import lookup, match
from gramloom.sources.shipping import ship_library

HASH_SEED = 42

_MEAN_LIST_LENGTH = 256
_RUN_ROWS = 32
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    the XXH64 hash of more than half of the text's shingles, including duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle. A text with no words has fingerprint 0 and is
    clustered like any other.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. ``component_id`` is
    the smallest id in the connected component, and is null only if all of its ids are null. See
    `find_near_duplicate_edges` for ``tile_rows``.
    """
    clustered = _assign_groups(docs, shingle_words, max_distance, tile_rows)
    return clustered.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster, choosing one with the smallest id."""
    clustered = _assign_groups(docs, shingle_words, max_distance, tile_rows)
    is_representative = (col("doc") == col("first.doc")) & (
        col("variant") == col("first.variant")
    )
    duplicate_keys = materialize_and_clean_shuffle(
        clustered.groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(bool_or(is_representative).alias("leads"), count("*").alias("rows"))
        .where(~col("leads") | (col("rows") > 1))
    )
    keyed_docs = docs.select(struct("*").alias("row"), *alias_columns(document_key()))
    unique_docs = match(keyed_docs, duplicate_keys, DOCUMENT_KEY_COLUMNS, "anti")
    repeated_docs = match(
        keyed_docs, duplicate_keys.where("leads"), DOCUMENT_KEY_COLUMNS, "semi"
    )
    if duplicate_keys.where("leads").isEmpty():
        return unique_docs.select("row.*")
    return unique_docs.unionByName(
        repeated_docs.dropDuplicates(DOCUMENT_KEY_COLUMNS)
    ).select("row.*")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a non-null text column as a signed bigint."""

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in iter_chunk_slices(texts):
            fingerprints[chunk] = _bitwise_majority(
                *_hash_shingles(texts[chunk], shingle_words)
            )
        return pa.array(fingerprints)

    return simhash(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all near-duplicate pairs.

    The input must have distinct ``fingerprint`` values.

    A cluster of near-duplicates fills the same few posting lists, but needs only enough edges to
    stay connected. In a list longer than ``tile_rows``, each fingerprint is therefore first
    compared only with its neighbours in sort order. This connects most of the list, and only the
    remaining fingerprints are compared with the full list, in tiles. Each task emits a spanning
    forest rather than all of its edges.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("beyond 7 bits, two fingerprints need not share a byte")
    ship_library(fingerprints.sparkSession)
    postings = _build_postings(fingerprints, max_distance)
    long_lists = materialize_and_clean_shuffle(
        postings.groupBy("list").count().where(col("count") > tile_rows)
    )
    short_postings = lookup(postings, long_lists, ["list"], "anti")
    groups = short_postings.select(
        col("list").alias("group"), "fingerprint", lit(True).alias("loose")
    )
    find_edges = partial(_find_group_edges, max_distance=max_distance)

    def compare_within_groups(df: DataFrame) -> DataFrame:
        sorted_groups = df.repartition("group").sortWithinPartitions(
            "group", desc("loose")
        )
        return sorted_groups.mapInArrow(find_edges, EDGE_SCHEMA)

    if long_lists.isEmpty():
        return compare_within_groups(groups)
    long_postings = materialize_and_clean_shuffle(
        lookup(postings, long_lists, ["list"], "semi")
    )
    runs = _build_sorted_runs(long_postings, min(tile_rows, _RUN_ROWS))
    roots = connected_components(runs.mapInArrow(find_edges, EDGE_SCHEMA))
    return compare_within_groups(
        groups.union(_loose_tiles(long_postings, roots, tile_rows))
    ).union(roots)


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's keys and fingerprint, plus the keys of its cluster's ``first`` document."""
    ship_library(docs.sparkSession)
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_docs = materialize_and_clean_shuffle(
        docs.select("doc_id", *alias_columns(document_key()), fingerprint_col)
    )
    first_doc = F.min(struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first")
    fingerprints = materialize_and_clean_shuffle(
        hashed_docs.groupBy("fingerprint").agg(first_doc)
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, tile_rows)
    )
    with_roots = match(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    with_roots = materialize_and_clean_shuffle(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    clusters = lookup(with_roots.drop("first"), representatives, ["root"]).drop("root")
    return lookup(hashed_docs, clusters, ["fingerprint"])


def _build_postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    num_fingerprints = fingerprints.count()
    min_shared_bytes = 8 - max_distance
    key_bytes = min(2, min_shared_bytes)
    while (
        key_bytes < min_shared_bytes
        and num_fingerprints > _MEAN_LIST_LENGTH * 256**key_bytes
    ):
        key_bytes += 1
    # At most max_distance bytes differ, so the first shared bytes must be among these positions.
    positions = range(max_distance + key_bytes)
    byte_keys = [
        shiftright("fingerprint", 8 * p).bitwiseAND(0xFF) + 256 * p for p in positions
    ]
    list_keys = [xxhash64(*subset) for subset in combinations(byte_keys, key_bytes)]
    return fingerprints.select(explode(array(*list_keys)).alias("list"), "fingerprint")


def _build_sorted_runs(postings: DataFrame, run_rows: int) -> DataFrame:
    """Group fingerprints that are adjacent in sort order, using a per-list bit rotation."""
    rotation = "int(pmod(list, 64))"
    rotated = expr(
        f"shiftleft(fingerprint, {rotation}) | shiftrightunsigned(fingerprint, -{rotation})"
    )
    sorted_postings = postings.repartitionByRange("list", rotated).sortWithinPartitions(
        "list", rotated
    )
    run_id = expr(f"monotonically_increasing_id() div {run_rows}")
    return sorted_postings.select(
        run_id.alias("group"), "fingerprint", lit(True).alias("loose")
    )


def _loose_tiles(postings: DataFrame, roots: DataFrame, tile_rows: int) -> DataFrame:
    """Build tile pairs that compare each ``loose`` fingerprint with its entire posting list.

    A fingerprint is ``loose`` if it is outside the list's largest connected component.
    """
    with_roots = lookup(
        postings, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    with_roots = materialize_and_clean_shuffle(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_sizes = with_roots.groupBy("list", "root").count()
    tile_counts = component_sizes.groupBy("list").agg(
        max_by("root", "count").alias("largest"),
        ceil(F.max("count") / tile_rows).alias("joined_tiles"),
        ceil((F.sum("count") - F.max("count")) / tile_rows).alias("loose_tiles"),
    )
    members = lookup(
        with_roots,
        materialize_and_clean_shuffle(tile_counts.where(col("loose_tiles") > 0)),
        ["list"],
    )
    # Loose tiles have ids from 0 upwards; tiles of the largest component have negative ids.
    is_loose = col("root") != col("largest")
    tile_hash = xxhash64("fingerprint")
    tile_id = when(is_loose, pmod(tile_hash, "loose_tiles")).otherwise(
        -1 - pmod(tile_hash, "joined_tiles")
    )
    min_tile_id = when(is_loose, -col("joined_tiles")).otherwise(0)
    tile_pairs = members.withColumn(
        "other", explode(sequence(min_tile_id, col("loose_tiles") - 1))
    )
    group_key = xxhash64(
        "list", least(tile_id, "other"), greatest(tile_id, "other")
    ).alias("group")
    return tile_pairs.where(tile_id != col("other")).select(
        group_key, "fingerprint", is_loose.alias("loose")
    )


def _find_group_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each ``loose`` fingerprint with all subsequent fingerprints in its ``group``."""
    forest = SpanningForest()
    for batch in rebatch_by_group(batches, "group"):
        fingerprints = batch["fingerprint"].to_numpy()
        bounds = run_bounds(batch["group"].to_numpy())
        group_end = np.repeat(bounds[1:], np.diff(bounds))
        rows = np.flatnonzero(batch["loose"].to_numpy(zero_copy_only=False))
        for offset in range(1, np.diff(bounds).max()):
            rows = rows[rows + offset < group_end[rows]]
            diff_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            shared_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
            matched_rows = rows[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            if len(matched_rows):
                forest.add(
                    fingerprints[matched_rows], fingerprints[matched_rows + offset]
                )
    yield pa.record_batch(list(forest.stars()), ["a", "b"])


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text."""
    words = WordSpans.between_spaces(pc.ascii_lower(texts)).single_spaced()
    bounds = words.bounds()
    word_counts = np.diff(bounds)
    counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    first_words = concat_ranges(bounds[:-1], counts)
    last_words = first_words + np.repeat(np.minimum(word_counts, size), counts) - 1
    data = words.units.tobytes()
    spans = zip(words.starts[first_words].data, words.ends[last_words].data)
    hashes = (xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans)
    return np.fromiter(hashes, "<u8", len(first_words)), counts


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
