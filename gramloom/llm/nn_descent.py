"""Approximate k-nearest-neighbour graph construction with NN-Descent, to find cosine-similar pairs.

A neighbour's neighbour is likely to be a neighbour (Dong, Charikar and Li, "Efficient k-nearest
neighbor graph construction for generic similarity measures", 2011). Each round therefore groups
the neighbours of every vector, compares them pairwise, and keeps the top matches for each. The
leaves (hash buckets) of new random projections are compared in the same way: they initialize the
graph, and help it escape the local optima that are common in high-dimensional data.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from gramloom.llm.arrays import run_bounds, mix64, rebatch_by_group
from gramloom.llm.components import SpanningForest
from gramloom.llm.rows import materialize_and_clean_shuffle
from gramloom.operators.ranking import top_k_per_group
from gramloom.operators.skew import lookup, lookup_each, match
from gramloom.sources.scratch import scratch_path, scratch_scope
from gramloom.sources.shipping import ship_library
from gramloom.sources.tables import create_literal_table, save_table

_LOG = logging.getLogger(__name__)
_PROPOSAL_SCHEMA = "node bigint, neighbour bigint, cosine double"
_ROWS_PER_BLOCK = 1024


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters for NN-Descent.

    A neighbour list starts with a capacity of ``neighbours``, which doubles whenever close pairs
    (those at or above the threshold) fill it, up to ``max_neighbours``. Each round adds
    ``projections`` random projections, with leaves of about ``leaf_rows`` vectors.

    The search stops after ``max_rounds``, or once all of the following hold:

    - Over all projections so far, an isolated pair at the threshold has shared a leaf with a
      probability of at least ``target_recall``.
    - Of the vectors with close neighbours, a fraction of at most ``tolerance`` gained one in the
      last round.
    - Recall, measured by brute force on a sample of ``probes`` vectors, is at least
      ``target_recall``.

    A vector is saturated if close pairs fill its list at maximum capacity. Saturated vectors are
    excluded from the last two metrics, which they would otherwise dominate.
    """

    neighbours: int = 6
    max_neighbours: int = 48
    projections: int = 6
    leaf_rows: int = 256
    probes: int = 2000
    target_recall: float = 0.95
    tolerance: float = 0.01
    max_rounds: int = 30


class NeighbourGraph(NamedTuple):
    """The result of an NN-Descent search.

    ``close`` holds the neighbour list entries (``node``, ``neighbour``) at or above the threshold.
    ``spanning`` holds edges (``a``, ``b``) that connect every close pair that was ever compared,
    including pairs that did not fit in a full list. ``recall`` is the mean fraction of a vector's
    close neighbours found in its list, measured on a sample of unsaturated vectors.
    """

    close: DataFrame
    spanning: DataFrame
    recall: float
    rounds: int


def run_nn_descent(
    vectors: DataFrame, threshold: float, plan: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Build the neighbour graph of a materialized table of vectors.

    Each row must have a unique ``node`` id and a finite, non-zero ``vector``.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    depth = (vectors.count() // plan.leaf_rows).bit_length()
    miss_prob = 1 - (1 - cosine_to_angle(threshold) / math.pi) ** depth
    knn_df = create_literal_table(spark, [], f"{_PROPOSAL_SCHEMA}, room int")
    forests = []
    for round_number in range(1, plan.max_rounds + 1):
        previous_pairs = _filter_close_pairs(knn_df, threshold)
        knn_df, forest = _refine_neighbour_lists(
            vectors, knn_df, threshold, plan, depth, seed=round_number
        )
        forests.append(forest)
        close_pairs = _filter_close_pairs(knn_df, threshold)
        collision_prob = 1 - miss_prob ** (round_number * plan.projections)
        enough_projections = not depth or (
            round_number > 1 and collision_prob >= plan.target_recall
        )
        if not enough_projections and round_number < plan.max_rounds:
            continue
        update_rate, recall = _measure_convergence(
            vectors, previous_pairs, close_pairs, threshold, plan
        )
        _LOG.info(
            "round %d adds to %.3f of the lists at a recall of %.3f",
            round_number,
            update_rate,
            recall,
        )
        converged = not depth or update_rate <= plan.tolerance
        if enough_projections and converged and recall >= plan.target_recall:
            break
    else:
        _LOG.warning(
            "the search ended after %d rounds at a recall of %.3f", round_number, recall
        )
    return NeighbourGraph(
        close_pairs, reduce(DataFrame.union, forests), recall, round_number
    )


def cosine_to_angle(cosine: float) -> float:
    """Convert a cosine to an angle in radians, clamping the input to [-1, 1]."""
    return math.acos(min(max(cosine, -1.0), 1.0))


def to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale by the largest component first so that the squared norm cannot overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def split_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows of each ``vector`` dimension, in order, with their `to_unit_matrix` result."""
    dimensions = pc.list_value_length(batch["vector"]).to_numpy()
    for dimension in np.unique(dimensions):
        rows = batch.filter(dimensions == dimension)
        yield rows, to_unit_matrix(rows["vector"])


def _filter_close_pairs(knn_df: DataFrame, threshold: float) -> DataFrame:
    return knn_df.where(col("cosine") >= threshold).select("node", "neighbour")


def _measure_convergence(
    vectors: DataFrame,
    previous_pairs: DataFrame,
    close_pairs: DataFrame,
    threshold: float,
    plan: NNDescentConfig,
) -> tuple[float, float]:
    """Return the update rate and the recall, both excluding saturated vectors.

    The update rate is the fraction of lists with close pairs that gained one in the last round.
    """
    with scratch_scope(vectors.sparkSession):
        degrees = close_pairs.groupBy("node").count()
        saturated = materialize_and_clean_shuffle(
            degrees.where(col("count") >= plan.max_neighbours).select("node")
        )
        expected = _count_exact_neighbours(
            match(vectors, saturated, ["node"], "anti"), threshold, plan
        )
        pairs = close_pairs.withColumn("now", lit(True)).union(
            previous_pairs.withColumn("now", lit(False))
        )
        exclusions = [(saturated.toDF(key), [key]) for key in ("node", "neighbour")]
        count_exprs = count_if("now").alias("now"), count_if(~col("now")).alias(
            "before"
        )
        node_counts = (
            lookup_each(pairs, exclusions, "anti").groupBy("node").agg(*count_exprs)
        )
        is_probe = expr(f"node in ({', '.join(['null', *map(str, expected)])})")
        num_linked, num_updated, probe_counts = node_counts.agg(
            F.count("*"),
            count_if(col("now") > col("before")),
            collect_list(when(is_probe, struct("node", "now"))),
        ).first()
    recall_sum = sum(
        min(Fraction(count, expected[node]), 1) for node, count in probe_counts
    )
    return num_updated / max(num_linked, 1), (
        float(recall_sum / len(expected)) if expected else 1.0
    )


def _count_exact_neighbours(
    vectors: DataFrame, threshold: float, plan: NNDescentConfig
) -> dict[int, int]:
    """Count the close neighbours of sampled probes by brute force, capped at ``max_neighbours``.

    Probes with no close neighbours are omitted.
    """
    sample = (
        vectors.select("node", "vector").orderBy(xxhash64("vector")).limit(plan.probes)
    )
    probes = {
        matrix.shape[1]: (rows["node"].to_numpy(), matrix)
        for batch in sample.toArrow().combine_chunks().to_batches()
        for rows, matrix in split_by_dimension(batch)
    }
    broadcast_probes = vectors.sparkSession.sparkContext.broadcast(probes)
    count_neighbours = partial(
        _count_probe_neighbours, probes=broadcast_probes, threshold=threshold
    )
    counts = vectors.select("node", "vector").mapInArrow(
        count_neighbours, "node bigint, close bigint"
    )
    capped_count = least(F.sum("close"), lit(plan.max_neighbours))
    return dict(counts.groupBy("node").agg(capped_count).collect())


def _count_probe_neighbours(
    batches: Iterable[pa.RecordBatch], probes: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    blocks = (
        b[i : i + _ROWS_PER_BLOCK]
        for b in batches
        for i in range(0, len(b), _ROWS_PER_BLOCK)
    )
    for rows, matrix in (
        part for block in blocks for part in split_by_dimension(block)
    ):
        if matrix.shape[1] in probes.value:
            probe_nodes, probe_matrix = probes.value[matrix.shape[1]]
            not_self = probe_nodes[:, None] != rows["node"].to_numpy()
            counts = ((probe_matrix @ matrix.T >= threshold) & not_self).sum(axis=1)
            yield pa.record_batch(
                {"node": probe_nodes[counts > 0], "close": counts[counts > 0]}
            )


def _refine_neighbour_lists(
    vectors: DataFrame,
    knn_df: DataFrame,
    threshold: float,
    plan: NNDescentConfig,
    depth: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Run one round and return the updated lists and a spanning forest of its close pairs.

    All other intermediate data is cleaned up.
    """
    spark = vectors.sparkSession
    knn_path = scratch_path(spark, "lists")
    forest_path = scratch_path(spark, "forest")
    with scratch_scope(spark):
        candidates = _build_candidate_groups(
            vectors, knn_df, threshold, plan, depth, seed
        )
        compare = partial(_compare_groups, threshold=threshold, plan=plan)
        proposals = materialize_and_clean_shuffle(
            candidates.mapInArrow(compare, _PROPOSAL_SCHEMA)
        )
        forest = proposals.where(col("cosine").isNull()).drop("cosine").toDF("a", "b")
        updated_df = _select_top_neighbours(
            proposals.dropna().unionByName(knn_df.drop("room")), threshold, plan
        )
        return save_table(updated_df, knn_path), save_table(forest, forest_path)


def _build_candidate_groups(
    vectors: DataFrame,
    knn_df: DataFrame,
    threshold: float,
    plan: NNDescentConfig,
    depth: int,
    seed: int,
) -> DataFrame:
    """Return the members of each neighbourhood and leaf, partitioned and sorted by ``group``.

    Each member has its ``vector``, and the cutoff ``cosine`` that a candidate must exceed to enter
    its neighbour list.
    """
    is_full = F.count("*") >= F.max("room")
    cutoffs = knn_df.groupBy("node").agg(when(is_full, F.min("cosine")).alias("cosine"))
    with_cutoffs = (
        vectors.select("node", "vector")
        .join(cutoffs, "node", "left")
        .fillna(-2.0, "cosine")
    )
    with_cutoffs = materialize_and_clean_shuffle(with_cutoffs)
    # Skip saturated lists, which gain nothing from exploring their neighbourhood.
    unsaturated = knn_df.join(
        with_cutoffs.where(col("cosine") >= threshold), "node", "anti"
    )
    # A vector can have any number of reverse neighbours, so sample a few of them in each round.
    random_order = xxhash64("node", "neighbour", lit(seed))
    reverse_edges = top_k_per_group(
        unsaturated, ["neighbour"], [random_order], plan.neighbours
    )
    forward_edges = unsaturated.select("node", explode(array("node", "neighbour")))
    neighbourhoods = (
        forward_edges.union(reverse_edges.select("neighbour", "node"))
        .toDF("group", "node")
        .distinct()
    )
    members = neighbourhoods.unionByName(_assign_leaves(vectors, plan, depth, seed))
    candidates = lookup(members, with_cutoffs, ["node"])
    return candidates.repartition("group").sortWithinPartitions("group", "node")


def _assign_leaves(
    vectors: DataFrame, plan: NNDescentConfig, depth: int, seed: int
) -> DataFrame:
    """Assign each ``node`` to one leaf ``group`` per projection."""

    @arrow_udf("array<bigint>")
    def hash_vectors(values: pa.Array) -> pa.Array:
        return _hash_to_leaves(values, plan.projections if depth else 1, depth, seed)

    members = materialize_and_clean_shuffle(
        vectors.select("node", explode_outer(hash_vectors("vector")).alias("leaf"))
    )
    # Any number of near-duplicates can share every leaf, so salt oversized leaves to split them.
    num_parts = ceil(F.count("*") / (2 * plan.leaf_rows)).alias("parts")
    oversized = materialize_and_clean_shuffle(
        members.groupBy("leaf").agg(num_parts).where(col("parts") > 1)
    )
    salt = pmod(xxhash64("node", "leaf"), coalesce("parts", lit(1)))
    group = xxhash64("leaf", salt).alias("group")
    return lookup(members, oversized, ["leaf"], "left").select("node", group)


def _hash_to_leaves(
    vectors: pa.Array, num_projections: int, depth: int, seed: int
) -> pa.Array:
    """Hash each vector to one leaf per projection by its signs on ``depth`` random hyperplanes."""
    leaves = np.empty((len(vectors), num_projections), np.uint64)
    indexed = pa.record_batch({"at": np.arange(len(vectors)), "vector": vectors})
    for rows, matrix in split_by_dimension(indexed):
        rng = np.random.default_rng([seed, matrix.shape[1]])
        signs = (
            matrix @ rng.standard_normal((matrix.shape[1], num_projections * depth)) > 0
        )
        coefficients = rng.integers(
            1 << 63, size=(num_projections, depth + 1), dtype=np.uint64
        )
        signatures = (
            signs.reshape(len(rows), num_projections, depth) * coefficients[:, 1:]
        ).sum(axis=2)
        leaves[rows["at"].to_numpy()] = mix64(signatures + coefficients[:, 0])
    offsets = np.arange(len(vectors) + 1) * num_projections
    return pa.ListArray.from_arrays(offsets, leaves.view(np.int64).ravel())


def _compare_groups(
    batches: Iterable[pa.RecordBatch], threshold: float, plan: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each group and yield proposed neighbour list entries.

    The final batch is a spanning forest of all close pairs seen, marked by a null ``cosine``.
    """
    forest = SpanningForest()
    for rows, matrix in (
        part
        for b in rebatch_by_group(batches, "group")
        for part in split_by_dimension(b)
    ):
        nodes = rows["node"].to_numpy()
        cutoffs = rows["cosine"].to_numpy()
        proposals = []
        for start, stop in pairwise(run_bounds(rows["group"].to_numpy()).tolist()):
            members = nodes[start:stop]
            cosines = matrix[start:stop] @ matrix[start:stop].T
            np.fill_diagonal(cosines, -math.inf)
            src, dst = np.nonzero(cosines >= threshold)
            if len(src):
                forest.add(members[src[src < dst]], members[dst[src < dst]])
            limits = np.bincount(src, minlength=len(members)) + plan.neighbours
            nearest = np.argsort(-cosines)[:, : min(limits.max(), plan.max_neighbours)]
            top_cosines = np.take_along_axis(cosines, nearest, axis=1)
            mask = (top_cosines > cutoffs[start:stop, None]) & (
                np.arange(top_cosines.shape[1]) < limits[:, None]
            )
            proposals.append(
                (
                    np.repeat(members, mask.sum(axis=1)),
                    members[nearest[mask]],
                    top_cosines[mask],
                )
            )
        yield pa.record_batch(
            [*map(np.concatenate, zip(*proposals))], ["node", "neighbour", "cosine"]
        )
    nodes, roots = forest.stars()
    yield pa.record_batch(
        {"node": nodes, "neighbour": roots, "cosine": pa.nulls(len(nodes), "f8")}
    )


def _select_top_neighbours(
    entries: DataFrame, threshold: float, plan: NNDescentConfig
) -> DataFrame:
    """Keep each node's top neighbours, with its list capacity after any doubling in ``room``."""
    deduplicated = (
        entries.repartition("node").groupBy("node", "neighbour").agg(F.max("cosine"))
    )
    order = [desc("cosine"), xxhash64("node", "neighbour")]
    ranked = top_k_per_group(
        deduplicated.toDF(*entries.columns), ["node"], order, plan.max_neighbours
    )
    num_close = count_if(col("cosine") >= threshold).over(Window.partitionBy("node"))
    doublings = greatest(ceil(log2((num_close + 1) / plan.neighbours)), lit(0))
    capacity = least(
        plan.neighbours * F.pow(2, doublings), lit(plan.max_neighbours)
    ).cast("int")
    return (
        ranked.withColumn("room", capacity)
        .where(col("place") <= col("room"))
        .drop("place")
    )
