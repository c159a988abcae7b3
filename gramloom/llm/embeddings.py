"""Near-duplicate detection for embeddings, using connected components over cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array_compact,
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gramloom.llm.arrays import run_bounds, rebatch_by_group
from gramloom.llm.components import connected_components
from gramloom.llm.nn_descent import (
    NNDescentConfig,
    NeighbourGraph,
    cosine_to_angle,
    split_by_dimension,
    run_nn_descent,
    to_unit_matrix,
)
from gramloom.llm.rows import materialize_and_clean_shuffle
from gramloom.operators.skew import lookup, lookup_each, match
from gramloom.sources.scratch import scratch_path, scratch_scope
from gramloom.sources.tables import save_table

_DIGEST = ["high", "low"]
_ROUNDING_MARGIN = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    plan: NNDescentConfig = NNDescentConfig(),
    tile_rows: int = 1024,
) -> DataFrame:
    """Cluster by ``embedding`` and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the neighbour search finds the pair and their cosine similarity, in
    double precision, is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and the row with that id is marked ``kept``.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Duplicate rows count as separate vectors. A
    null id is used as ``component_id`` only if the component has no other id.

    Identical vectors are deduplicated before the search. Links are exact for dense nodes, i.e.
    those that saturate even the largest neighbour list. Their links to other components are found
    first, and those components are merged. All of their links are then counted without
    materializing the pairs: by the triangle inequality among near-duplicates of one vector, and
    otherwise by comparing tiles of ``tile_rows`` rows.
    """
    hash_cols = [xxhash64(lit(name), "embedding").alias(name) for name in _DIGEST]
    valid_df = embeddings.where(_is_valid_vector("embedding")).select(
        "vec_id", "embedding", *hash_cols
    )
    distinct_df = valid_df.groupBy(*_DIGEST).agg(
        first("embedding").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    # Sort first so that a retried task assigns the same node ids.
    sorted_df = distinct_df.sortWithinPartitions(*_DIGEST)
    vectors = materialize_and_clean_shuffle(
        sorted_df.withColumn("node", monotonically_increasing_id())
    )
    graph = run_nn_descent(vectors, threshold, plan)
    nodes = _merge_bridged_components(
        materialize_and_clean_shuffle(_assign_components(vectors, graph, plan)),
        threshold,
        tile_rows,
    )
    link_counts = _count_sparse_links(nodes, graph).union(
        _count_dense_links(nodes, threshold, tile_rows)
    )
    link_totals = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    node_stats = match(
        lookup(nodes.drop("vector"), component_ids, ["root"]),
        link_totals,
        ["node"],
        "left",
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    results_by_hash = node_stats.select(*_DIGEST, n_links, "component_id")
    clustered_df = lookup(valid_df.drop("embedding"), results_by_hash, _DIGEST).drop(
        *_DIGEST
    )
    invalid_df = embeddings.where(~_is_valid_vector("embedding")).select(
        "vec_id", lit(0), "vec_id"
    )
    return clustered_df.union(invalid_df).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _max_abs_value(vector: str) -> Column:
    # NaN sorts above infinity, and array_min and array_max ignore nulls.
    return greatest(array_max(vector), -array_min(vector))


def _is_valid_vector(vector: str) -> Column:
    max_abs = _max_abs_value(vector)
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return coalesce((max_abs > 0) & (max_abs < float("inf")) & has_no_nulls, lit(False))


def _assign_components(
    vectors: DataFrame, graph: NeighbourGraph, plan: NNDescentConfig
) -> DataFrame:
    """Add each node's component ``root``, and flag dense nodes (full neighbour list) as ``crowded``."""
    dense_flags = graph.close.groupBy("node").agg(
        (count("*") >= plan.max_neighbours).alias("crowded")
    )
    with_roots = match(vectors, connected_components(graph.spanning), ["node"], "left")
    flagged = match(with_roots, dense_flags.where("crowded"), ["node"], "left").fillna(
        False, "crowded"
    )
    return flagged.withColumn("root", coalesce("root", "node"))


def _merge_bridged_components(
    nodes: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Assign a single ``root`` to components connected by a link with a dense endpoint."""
    if nodes.where("crowded").isEmpty():
        return nodes
    path = scratch_path(nodes.sparkSession, "bridges")
    with scratch_scope(nodes.sparkSession):
        bridges = save_table(_find_bridge_edges(nodes, threshold, tile_rows), path)
    if bridges.isEmpty():
        return nodes
    joined = lookup(
        nodes, connected_components(bridges).toDF("root", "above"), ["root"], "left"
    )
    return materialize_and_clean_shuffle(
        joined.withColumn("root", coalesce("above", "root")).drop("above")
    )


def _find_bridge_edges(nodes: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return root pairs (``a``, ``b``) of components connected by a link with a dense endpoint.

    The dense nodes of a component form a cluster, whose id (``crowd``) is the component's root.
    """
    dense_nodes = nodes.where("crowded")
    row_tile_count = ceil(count("*") / tile_rows).alias("tiles")
    clusters = materialize_and_clean_shuffle(
        dense_nodes.groupBy("root").agg(row_tile_count, F.min("node").alias("node"))
    )
    cluster_bounds = materialize_and_clean_shuffle(
        _compute_cluster_bounds(dense_nodes, clusters, threshold)
    )
    grid_cols = {
        "down": lit(math.ceil(cluster_bounds.count() / tile_rows)),
        "across": lit(math.ceil(nodes.count() / tile_rows)),
        "crowd": lit(0),
    }
    nearby_nodes = _find_nodes_within_bounds(
        cluster_bounds.withColumns(grid_cols), nodes.withColumns(grid_cols)
    )
    # Linked clusters are within each other's bounds, so compare them in one direction only.
    needs_comparison = ~col("crowded") | (col("crowd") < col("root"))
    candidates = materialize_and_clean_shuffle(
        lookup(
            materialize_and_clean_shuffle(nearby_nodes).drop("root"), nodes, ["node"]
        ).where(needs_comparison)
    )
    if candidates.isEmpty():
        return candidates.select("crowd", "root").toDF("a", "b")
    column_tile_counts = candidates.groupBy("crowd").agg(
        ceil(count("*") / tile_rows).alias("across")
    )
    grid_shapes = materialize_and_clean_shuffle(
        match(
            column_tile_counts, clusters.drop("node").toDF("crowd", "down"), ["crowd"]
        )
    )
    rows = dense_nodes.withColumns({"crowd": col("root"), "min_cosine": lit(threshold)})
    linked_nodes = _find_nodes_within_bounds(
        *(
            materialize_and_clean_shuffle(lookup(side, grid_shapes, ["crowd"]))
            for side in (rows, candidates)
        )
    )
    return linked_nodes.select("crowd", "root").distinct().toDF("a", "b")


def _compute_cluster_bounds(
    dense_nodes: DataFrame, clusters: DataFrame, threshold: float
) -> DataFrame:
    """Return each cluster's centroid as ``vector``, with a ``min_cosine`` bound around it.

    By the triangle inequality, any node linked to a cluster member lies within the cluster's
    angular radius plus the threshold angle. This holds for any centre, so a member is used as the
    fallback when the mean is not a valid vector.
    """
    representatives = match(dense_nodes, clusters.select("node"), ["node"])
    with_means = match(
        representatives,
        _compute_centroids(dense_nodes, clusters.drop("node")),
        ["root"],
        "left",
    )
    centroids = materialize_and_clean_shuffle(
        with_means.select("root", coalesce("centre", "vector").alias("centre"))
    )
    with_centroids = lookup(dense_nodes.select("root", "vector"), centroids, ["root"])
    cosines = with_centroids.mapInArrow(
        _compute_centroid_cosines, "root bigint, cosine double"
    )
    radius = acos(greatest(F.min("cosine") - _ROUNDING_MARGIN, lit(-1.0)))
    max_angle = least(radius + cosine_to_angle(threshold), lit(math.pi))
    bounds = cosines.groupBy("root").agg(
        (cos(max_angle) - _ROUNDING_MARGIN).alias("min_cosine")
    )
    cluster_bounds = match(bounds, centroids, ["root"]).withColumnRenamed(
        "centre", "vector"
    )
    return cluster_bounds.withColumn("node", col("root"))


def _compute_centroid_cosines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, matrix in (
        part for batch in batches for part in split_by_dimension(batch)
    ):
        cosines = np.einsum("ij,ij->i", matrix, to_unit_matrix(rows["centre"]))
        yield pa.record_batch({"root": rows["root"], "cosine": cosines})


def _find_nodes_within_bounds(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Find the nodes in ``columns`` that meet the ``min_cosine`` of a row with a different root.

    Only pairs with the same input ``crowd`` are compared. The output has the matched ``node`` and
    its ``root``, plus the root of the matching row as ``crowd``.
    """
    columns = columns.withColumn("min_cosine", lit(math.inf))
    tiles = _build_tiles(rows, columns, "crowd", "root", "min_cosine")
    return tiles.mapInArrow(
        _filter_tiles_by_bounds, "crowd bigint, node bigint, root bigint"
    )


def _filter_tiles_by_bounds(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, matrix in (
        part
        for b in rebatch_by_group(batches, "tile")
        for part in split_by_dimension(b)
    ):
        tile, is_row, node, root, min_cosine = (
            column.to_numpy(zero_copy_only=False)
            for column in batch.drop_columns("vector").columns
        )
        for start, stop in pairwise(run_bounds(tile)):
            rows = start + np.flatnonzero(is_row[start:stop])
            columns = start + np.flatnonzero(~is_row[start:stop])
            is_match = matrix[rows] @ matrix[columns].T >= min_cosine[rows, None]
            is_match &= root[rows, None] != root[columns]
            run_starts = run_bounds(root[rows])[:-1]
            run_idx, column_idx = np.nonzero(
                np.logical_or.reduceat(is_match, run_starts)
            )
            cluster_ids = root[rows[run_starts[run_idx]]]
            match_idx = columns[column_idx]
            yield pa.record_batch(
                {"crowd": cluster_ids, "node": node[match_idx], "root": root[match_idx]}
            )


def _count_sparse_links(nodes: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Return partial ``links`` counts per ``node`` for pairs with no dense endpoint."""
    pairs = graph.close.union(graph.close.select("neighbour", "node")).distinct()
    sparse_nodes = nodes.where(~col("crowded"))
    neighbour_copies = sparse_nodes.select(
        col("node").alias("neighbour"), col("copies").alias("links")
    )
    endpoint_lookups = [
        (sparse_nodes.select("node"), ["node"]),
        (neighbour_copies, ["neighbour"]),
    ]
    return lookup_each(pairs, endpoint_lookups).select("node", "links")


def _count_dense_links(nodes: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return partial ``links`` counts per ``node`` for pairs with a dense endpoint."""
    is_dense = col("crowded")
    is_core = col("core").isNotNull()
    count_links = partial(_compared_links, threshold=threshold, tile_rows=tile_rows)
    tile_count = ceil(count_if(is_dense) / tile_rows).alias("tiles")
    large_clusters = materialize_and_clean_shuffle(
        nodes.groupBy("root").agg(tile_count).where(col("tiles") > 1)
    )
    if large_clusters.isEmpty():
        return count_links(nodes, rows=is_dense, columns=lit(True))
    core_nodes = materialize_and_clean_shuffle(
        _find_core_nodes(nodes.where(is_dense), large_clusters, threshold)
    )
    core_sizes = core_nodes.groupBy("root").agg(F.sum("copies").alias("size"))
    core_link_count = (col("size") - col("copies")).alias("links")
    core_links = lookup(core_nodes, core_sizes, ["root"]).select(
        "node", core_link_count
    )
    flagged = materialize_and_clean_shuffle(
        match(
            nodes, core_nodes.select("node", lit(True).alias("core")), ["node"], "left"
        )
    )
    non_core_links = count_links(flagged, rows=is_dense & ~is_core, columns=lit(True))
    return core_links.union(non_core_links).union(
        count_links(flagged, rows=is_core, columns=~is_dense)
    )


def _find_core_nodes(
    nodes: DataFrame, clusters: DataFrame, threshold: float
) -> DataFrame:
    """Return the nodes within half the threshold angle of their cluster's centroid.

    Any two such nodes in a cluster are linked. This holds for any centre, so the mean of a single
    tile of the cluster is sufficient.
    """
    centroids = _compute_centroids(nodes, clusters)
    with_centroids = lookup(
        nodes.select("root", "node", "copies", "vector"), centroids, ["root"]
    )
    filter_core = partial(
        _filter_near_centroid,
        min_cosine=math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN,
    )
    return with_centroids.mapInArrow(
        filter_core, "root bigint, node bigint, copies bigint"
    )


def _compute_centroids(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Estimate the ``centre`` of each ``root`` as the mean of one tile, dropping invalid means."""
    sample = lookup(nodes, clusters, ["root"])
    sample = sample.where(pmod(xxhash64("node"), "tiles") == 0)
    with_scale = sample.select(
        "root", "vector", _max_abs_value("vector").alias("scale")
    )
    exploded = with_scale.select(
        "root", "scale", posexplode("vector").alias("axis", "value")
    )
    means = exploded.groupBy("root", "axis").agg(
        avg(col("value") / col("scale")).alias("mean")
    )
    centroid = sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre")
    return materialize_and_clean_shuffle(
        means.groupBy("root").agg(centroid).where(_is_valid_vector("centre"))
    )


def _filter_near_centroid(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for rows, matrix in (
        part for batch in batches for part in split_by_dimension(batch)
    ):
        cosines = np.einsum("ij,ij->i", matrix, to_unit_matrix(rows["centre"]))
        yield rows.select(["root", "node", "copies"]).filter(cosines >= min_cosine)


def _compared_links(
    nodes: DataFrame, rows: Column, columns: Column, threshold: float, tile_rows: int
) -> DataFrame:
    """Return partial ``links`` counts per ``node`` between each component's ``rows`` and ``columns``.

    The nodes selected by ``rows`` must be either a subset of, or disjoint from, those selected by
    ``columns``.
    """
    grid_shapes = nodes.groupBy("root").agg(
        ceil(count_if(rows) / tile_rows).alias("down"),
        ceil(count_if(columns) / tile_rows).alias("across"),
    )
    with_grid = materialize_and_clean_shuffle(
        lookup(
            nodes,
            materialize_and_clean_shuffle(
                grid_shapes.where(least("down", "across") > 0)
            ),
            ["root"],
        )
    )
    row_nodes = with_grid.where(rows).withColumn("credited", lit(True))
    column_nodes = with_grid.where(columns).withColumn("credited", ~rows)
    tiles = _build_tiles(row_nodes, column_nodes, "root", "copies", "credited")
    return tiles.mapInArrow(
        partial(_count_tile_links, threshold=threshold), "node bigint, links bigint"
    )


def _build_tiles(
    rows: DataFrame, columns: DataFrame, key: str, *extra_cols: str
) -> DataFrame:
    """Partition and sort by ``tile`` so each row/column pair of a ``key`` is in exactly one tile.

    Both inputs must include their key's grid shape as the tile counts ``down`` and ``across``.
    """

    def assign_tiles(df: DataFrame, bucket_axis: str, replicate_axis: str) -> DataFrame:
        replicated = df.withColumn(
            replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
        )
        bucketed = replicated.withColumn(
            bucket_axis, pmod(xxhash64("node"), bucket_axis)
        )
        tile = xxhash64(key, col("down").cast("bigint"), col("across").cast("bigint"))
        is_row = lit(bucket_axis == "down").alias("is_row")
        return bucketed.select(
            tile.alias("tile"), is_row, "node", "vector", *extra_cols
        )

    tiles = assign_tiles(rows, "down", "across").union(
        assign_tiles(columns, "across", "down")
    )
    return tiles.repartition("tile").sortWithinPartitions("tile")


def _count_tile_links(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, matrix in (
        part
        for b in rebatch_by_group(batches, "tile")
        for part in split_by_dimension(b)
    ):
        tile, is_row, node, copies, is_counted = (
            column.to_numpy(zero_copy_only=False)
            for column in batch.drop_columns("vector").columns
        )
        link_counts = np.zeros(len(batch), np.int64)
        for start, stop in pairwise(run_bounds(tile)):
            rows = start + np.flatnonzero(is_row[start:stop])
            columns = start + np.flatnonzero(~is_row[start:stop])
            is_linked = matrix[rows] @ matrix[columns].T >= threshold
            is_linked &= node[rows, None] != node[columns]
            link_counts[rows] = is_linked @ copies[columns]
            link_counts[columns] = copies[rows] @ is_linked
        yield pa.record_batch({"node": node, "links": link_counts * is_counted})
