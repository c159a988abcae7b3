"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from gramloom.llm.rows import materialize_and_clean_shuffle
from gramloom.operators.skew import lookup
from gramloom.sources.shipping import ship_library

EDGE_SCHEMA = "a bigint, b bigint"
EDGES_PER_TASK = 500_000


class SpanningForest:
    """Task-local union-find that compacts edges to at most one per node, preserving connectivity."""

    def __init__(self) -> None:
        self._links = [np.zeros((2, 0), np.int64)]
        self._added = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add an edge between ``a[i]`` and ``b[i]`` for each index ``i``."""
        self._links.append(np.stack([a, b]))
        self._added += len(a)
        if self._added > EDGES_PER_TASK:
            self._links, self._added = [np.stack(self.stars())], 0

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots. A component's root is its smallest node."""
        nodes, node_indices = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        a, b = node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            is_unmerged = parent[a] != parent[b]
            a = parent[a[is_unmerged]]
            b = parent[b[is_unmerged]]
        is_non_root = nodes[parent] != nodes
        return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``root`` for the edges (``a``, ``b``); connected nodes share a root.

    The root is one of the component's nodes. A node missing from the result is its own root.

    Each round contracts every node into its neighbour with the lowest random rank, which shrinks
    even a path by a constant factor (Łącki et al., "Connected Components at Scale via Local
    Contractions", 2018). Once at most ``edges_per_task`` edges remain, one task processes them.
    """
    ship_library(edges.sparkSession)
    leaders_by_round = []
    while (
        edges := materialize_and_clean_shuffle(_normalize_edges(edges))
    ).count() > edges_per_task:
        leaders = materialize_and_clean_shuffle(
            _select_leaders(edges, seed=len(leaders_by_round))
        )
        leaders_by_round.append(leaders)
        for endpoint in ("a", "b"):
            with_leader = lookup(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = with_leader.drop(endpoint).withColumnRenamed("root", endpoint)
    roots = edges.coalesce(1).mapInArrow(
        _compute_local_components, "node bigint, root bigint"
    )
    for leaders in reversed(leaders_by_round):
        with_final_root = lookup(
            leaders,
            materialize_and_clean_shuffle(roots).toDF("root", "above"),
            ["root"],
            "left",
        )
        roots = with_final_root.select("node", coalesce("above", "root").alias("root"))
    return materialize_and_clean_shuffle(roots)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = explode(array("a", "b"))
    neighbours = edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("other")
    )
    rank = xxhash64(lit(seed), "other")
    return neighbours.groupBy("node").agg(min_by("other", rank).alias("root"))


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    forest = SpanningForest()
    for batch in batches:
        forest.add(batch["a"].to_numpy(), batch["b"].to_numpy())
    yield pa.record_batch(list(forest.stars()), ["node", "root"])
