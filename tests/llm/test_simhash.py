"""Tests for SimHash clustering and connected components against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from gramloom.llm import queries, simhash
from gramloom.llm.components import EDGE_SCHEMA, connected_components
from gramloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    cluster_by_simhash,
)
from gramloom.sources.tables import create_literal_table
from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    reference_connected_components,
    reference_simhash_groups,
    generate_words,
    count_rows_by,
)

FINGERPRINT_SCHEMA = "fingerprint bigint"


def build_corpus():
    base = generate_words(0, 900)
    variants = [
        " ".join([*base[:pos], "changed", *base[pos + 1 :]])
        for pos in range(0, 900, 30)
    ]
    texts = [
        *variants,
        " ".join(generate_words(1, 150_000)),
        "One  Two\nthree",
        "one two three",
        "a " * 500,
    ]
    rows = list(enumerate([*texts, "É", "é"], start=10))
    duplicates = [rows[0], (11, "another text of that id"), (None, variants[3])]
    return [*rows, *duplicates, *support.EDGE_CASE_DOCUMENTS]


def test_clusters_match_brute_force(spark, as_if_large):
    rows = build_corpus()
    result = cluster_by_simhash(create_documents_df(spark, rows), tile_rows=4).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == Counter(reference_simhash_groups(rows))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = build_corpus()
    docs_df = support.add_conflicting_columns(
        create_documents_df(spark, rows), "fingerprint", "leads"
    )
    deduped = drop_near_duplicates(docs_df).collect()
    component_ids = {
        component_id for _, _, component_id in reference_simhash_groups(rows)
    }
    assert Counter(row.doc_id for row in deduped) == Counter(component_ids)
    assert (11, "another text of that id") in count_rows_by(deduped, "doc_id", "text")
    support.assert_extra_columns_preserved(deduped)


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(4, 1024), (4, 3), (0, 1024), (7, 50)]
)
def test_finds_near_duplicates_regardless_of_differing_bit_positions(
    spark, max_distance, tile_rows
):
    rng, fingerprints = random.Random(max_distance), set()
    for changed_bytes in combinations(range(8), 4):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << (8 * byte + rng.randrange(8)) for byte in changed_bytes),
        }
    for centre in [rng.getrandbits(64) for _ in range(4)] * 80:
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9)))
        )
    signed = {value - 2**64 * (value >> 63) for value in fingerprints}
    fingerprints_df = create_literal_table(
        spark, [(value,) for value in signed], FINGERPRINT_SCHEMA
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, tile_rows
    ).collect()
    pairs = combinations(signed, 2)
    expected_edges = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected_edges)


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    cluster = range(2048)
    outliers = [0b1111 << 56, 0b11111 << 59]
    fingerprints_df = create_literal_table(
        spark,
        [(v - 2**64 * (v >> 63),) for v in [*cluster, *outliers]],
        FINGERPRINT_SCHEMA,
    )
    tile_dfs = support.capture_return_values(monkeypatch, simhash, "_loose_tiles")
    edges = find_near_duplicate_edges(fingerprints_df, 4, tile_rows=32).collect()
    assert reference_connected_components([*cluster, outliers[0]], edges)[0] == {
        *cluster,
        outliers[0],
    }
    # Each fingerprint is in 15 buckets. Comparing all pairs of 64 tiles would take 63 rows
    # per fingerprint per bucket.
    assert tile_dfs[0].count() < 15 * len(cluster)


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, 1001 + leaf) for leaf in range(100)]
    edges = [*chain, *star, (-1, -2), (-2, -1), (5000, 5000)]
    edges_df = create_literal_table(spark, edges, EDGE_SCHEMA)
    roots = dict(connected_components(edges_df, edges_per_task=8).collect())
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    for node, component in components.items():
        assert {
            n for n in components if roots.get(n, n) == roots.get(node, node)
        } == component
        assert roots.get(node, node) in component


def test_report_matches_reference_on_generated_documents(spark, small_dir):
    rows = support.read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_simhash_groups(rows)
    ]
    assert (
        sorted(map(tuple, queries.simhash_duplicates(spark, small_dir).collect()))
        == expected
    )
