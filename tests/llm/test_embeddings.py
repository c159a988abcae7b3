"""Tests for embedding clustering, checked against the full cosine similarity matrix."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from gramloom.llm import embeddings
from gramloom.llm.embeddings import cluster_embeddings
from gramloom.llm.nn_descent import NNDescentConfig, run_nn_descent
from gramloom.sources.tables import create_literal_table
from tests.llm import support

SCHEMA = "vec_id bigint, embedding array<float>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_finds_links_among_noise_and_counts_them_exactly_in_dense_clusters(spark):
    rng = np.random.default_rng(0)
    noise = normalize_vectors(rng.standard_normal((2000, 48)))
    adjacent_centre = generate_vectors_at_cosine(rng, noise[:1], 0.92)
    groups = [
        noise,
        generate_vectors_at_cosine(rng, noise[100:300], 0.905),
        generate_vectors_at_cosine(rng, noise[300:400], 0.895),
        generate_vectors_at_cosine(rng, noise[[0] * 150], 0.999),
        generate_vectors_at_cosine(rng, adjacent_centre[[0] * 150], 0.999),
        generate_vectors_at_cosine(rng, noise[[1] * 20], 0.99),
        generate_vectors_at_cosine(rng, noise[[2] * 200], 0.948),
        noise[[3] * 700],
    ]
    vectors = np.concatenate(groups).astype(np.float32)
    df = create_literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    result = cluster_embeddings(
        df, plan=NNDescentConfig(leaf_rows=64), tile_rows=100
    ).toArrow()
    link_counts, component_ids, is_kept = (
        column.to_numpy() for column in result.sort_by("vec_id").columns[1:]
    )

    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    expected = adjacency.sum(axis=1)
    reachable = support.reference_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(np.triu(adjacency)))
    )
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= 0.99 * expected.sum()
    assert (link_counts == expected)[expected == 1].mean() >= 0.95
    assert (link_counts == expected)[expected > 100].all()
    assert all(
        component_id in reachable[node] and component_id <= node
        for node, component_id in enumerate(component_ids)
    )
    assert (is_kept == (component_ids == np.arange(len(unit_vectors)))).all()


def test_counts_near_duplicates_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    clusters = [
        generate_vectors_at_cosine(
            rng, normalize_vectors(rng.standard_normal((1, dim)))[[0] * 300], 0.99
        ).tolist()
        for dim in (16, 24)
    ]
    df = create_literal_table(
        spark, enumerate([*clusters[0], *clusters[1], *clusters[1][:50]]), SCHEMA
    )
    compared_links = support.capture_return_values(
        monkeypatch, embeddings, "_compared_links"
    )
    result = cluster_embeddings(
        df, plan=NNDescentConfig(leaf_rows=1024), tile_rows=50
    ).collect()
    assert support.count_rows_by(result, "n_links", "component_id") == {
        (299, 0): 300,
        (349, 300): 350,
    }
    assert [links.count() for links in compared_links] == [0, 0]


def test_invalid_vectors_have_no_links(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e38, 1e37]),
        (None, [1e-40, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (4, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
        *enumerate(
            [None, [], [0.0, 0.0], [0.0, 0.0], [1.0, None], [math.nan, 1.0]], start=10
        ),
        (16, [-math.inf, 1.0]),
        (17, [-math.inf, 1.0]),
    ]
    df = support.add_conflicting_columns(
        create_literal_table(spark, rows, SCHEMA), "node", "kept"
    )
    linked = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 3, 1, False)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in rows[4:]]
    assert Counter(map(tuple, cluster_embeddings(df).collect())) == Counter(
        linked + singletons
    )


def test_nn_descent_grows_neighbour_lists_to_reach_target_recall(spark):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.standard_normal((10, 32)))
    vectors = generate_vectors_at_cosine(rng, np.repeat(centres, 20, axis=0), 0.99)
    df = create_literal_table(
        spark, enumerate(vectors.tolist()), "node bigint, vector array<double>"
    )
    # On their own, leaves of two or three vectors could not find 10% of the pairs in so few rounds.
    config = NNDescentConfig(
        neighbours=4, projections=2, leaf_rows=1, tolerance=1.0, target_recall=0.9
    )
    graph = run_nn_descent(df, 0.9, config)
    assert graph.rounds <= 7
    assert graph.recall == graph.close.count() / (200 * 19) >= 0.9


def test_dense_cluster_does_not_stop_search_for_isolated_pairs_early(spark):
    rng = np.random.default_rng(3)
    noise = normalize_vectors(rng.standard_normal((1800, 48)))
    near_duplicates = generate_vectors_at_cosine(rng, noise[:200], 0.905)
    vectors = np.concatenate(
        [
            noise,
            near_duplicates,
            generate_vectors_at_cosine(rng, noise[[-1] * 1000], 0.999),
        ]
    )
    df = create_literal_table(
        spark, enumerate(vectors.tolist()), "node bigint, vector array<double>"
    )
    graph = run_nn_descent(df, 0.9, NNDescentConfig(projections=2, leaf_rows=32))
    pair_recall = (
        graph.close.where("node < 200 and neighbour = node + 1800").count() / 200
    )
    assert pair_recall >= 0.95
    assert graph.recall == pair_recall


def test_vectors_linked_to_dense_cluster_join_its_component(spark, either_size):
    rng = np.random.default_rng(4)
    centre = normalize_vectors(rng.standard_normal((1, 48)))
    cluster = generate_vectors_at_cosine(rng, centre[[0] * 1500], 0.99)
    outward_directions = normalize_vectors(cluster - 0.99 * centre)

    def rotate_outward(member_indices, angle):
        angle += math.acos(0.99)
        return (
            math.cos(angle) * centre
            + math.sin(angle) * outward_directions[member_indices]
        )

    # Each border vector links to one cluster member, and the first is also in a second cluster.
    border_vectors = rotate_outward(slice(0, 20), math.acos(0.901))
    second_cluster = generate_vectors_at_cosine(
        rng, rotate_outward([0] * 300, math.acos(0.901) + math.acos(0.99)), 0.99
    )
    below_threshold = rotate_outward(slice(20, 30), math.acos(0.899))
    noise = normalize_vectors(rng.standard_normal((200, 48)))
    vectors = np.concatenate(
        [cluster, border_vectors, second_cluster, below_threshold, noise]
    ).astype(np.float32)
    df = create_literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    result = cluster_embeddings(
        df, plan=NNDescentConfig(leaf_rows=32), tile_rows=200
    ).toArrow()
    link_counts, component_ids, is_kept = (
        column.to_numpy() for column in result.sort_by("vec_id").columns[1:]
    )

    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    assert is_kept.sum() == 211
    assert component_ids.tolist() == [0] * 1820 + list(range(1820, 2030))
    assert (link_counts == (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1).all()
