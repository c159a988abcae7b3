"""Tests for the Jaccard similarity join on words with large follower sets."""

from __future__ import annotations

import random
from itertools import combinations

from gramloom.operators import overlaps
from gramloom.operators.similarity import find_similar_by_followers
from tests.support import stored_tables, collect_sorted_rows, create_words_df


def test_large_set_similarity_is_exact_without_materializing_candidate_pairs(
    spark, monkeypatch, either_size
):
    rng = random.Random(5)
    followers = {
        f"w{i:03}": set(rng.sample(range(150), 20 + i // 2)) for i in range(140)
    }
    followers |= {
        f"x{i:03}": set(sorted(followers[f"w{i:03}"])[:9]) for i in range(0, 30, 2)
    }
    expected = [
        (a, b, len(followers[a] & followers[b]) / len(followers[a] | followers[b]))
        for a, b in combinations(followers, 2)
    ]
    monkeypatch.setattr(overlaps, "BLOCK_SIZE", 1500)
    monkeypatch.setattr(overlaps, "_FOLLOWERS_PER_ROW", 16)
    words_df = create_words_df(
        spark, *(f"{word} {f}" for word, members in followers.items() for f in members)
    )
    with stored_tables(spark) as row_counts:
        assert collect_sorted_rows(find_similar_by_followers(words_df)) == [
            pair for pair in expected if pair[2] >= 0.3
        ]
    assert max(map(sum, row_counts)) <= sum(map(len, followers.values()))
