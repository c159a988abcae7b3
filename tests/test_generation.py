"""Test text generation by greedy search and random sampling."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from gramloom.operators import generation
from gramloom.plans import serving, sql_parts
from gramloom.plans.inputs import Inputs
from tests.support import (
    LARGE_TABLE_CONF,
    create_model_df,
    query_rows,
    settings,
    collect_sorted_rows,
)


def test_greedy_search_follows_cycles_and_stops_at_unknown_context(spark):
    model_df = create_model_df(
        spark, {"a b a": 0.5, "b a b": 0.5, "b a z": 0.25, "x y z": 1.0}
    )
    paths = {
        row.w1: row for row in generation.greedy_search(model_df, length=7).collect()
    }
    assert (paths["a"].continuation, paths["a"].words) == ("a b a b a b a", 7)
    assert paths["a"].log_p == pytest.approx(7 * math.log(0.5))
    assert (paths["x"].continuation, paths["x"].words) == ("z", 1)


def test_finished_paths_are_excluded_from_later_joins(spark, monkeypatch):
    def spy_lookup(df, *args, join=generation.lookup_in_buckets):
        row_counts.append(df.count())
        return join(df, *args)

    row_counts = []
    monkeypatch.setattr(generation, "lookup_in_buckets", spy_lookup)
    model_df = create_model_df(spark, {"a b c": 1.0, "b c d": 1.0, "x x x": 1.0})
    paths_df = generation.sample_paths(model_df, length=4).select("continuation")
    assert (row_counts, collect_sorted_rows(paths_df)) == (
        [3, 2, 1, 1],
        [("c d",), ("d",), ("x x x x",)],
    )


@pytest.mark.parametrize(
    ("folder", "either_size"),
    [("medium_dir", "as_is"), ("odd_dir", "large")],
    indirect=["either_size"],
)
def test_sampled_paths_follow_model_distribution(spark, request, either_size, folder):
    data_dir = request.getfixturevalue(folder)
    model = defaultdict(dict)
    for w1, w2, w3, p in query_rows(data_dir, sql_parts.STORED_MODEL):
        model[w1, w2][w3] = p
    rows = serving.sample_continuations(spark, data_dir).collect()
    assert sorted((row.w1, row.w2) for row in rows) == sorted(model)

    argmax_count, argmax_probs = 0, []
    for row in rows:
        path = [row.w1, row.w2, *row.continuation.split(" ")]
        assert row.words == len(path) - 2 <= 10
        assert row.words == 10 or tuple(path[-2:]) not in model
        for w1, w2, w3 in zip(path, path[1:], path[2:]):
            probs = model[w1, w2].values()
            max_p = max(probs)
            argmax_count += model[w1, w2][w3] == max_p
            argmax_probs.append(sum(p for p in probs if p == max_p) / sum(probs))
    stddev = math.sqrt(sum(prob * (1 - prob) for prob in argmax_probs))
    assert abs(argmax_count - sum(argmax_probs)) <= 4 * stddev


def test_paths_sharing_a_context_are_sampled_independently(spark):
    probs = {"big": 0.6, "mid": 0.3, "low": 0.05, "low2": 0.05, "never": 1e-30}
    model = {f"s{i} a b": 1.0 for i in range(4000)} | {
        f"a b {w}": p / 4 for w, p in probs.items()
    }
    paths = generation.sample_paths(create_model_df(spark, model), length=2).collect()
    sample_counts = Counter(row.continuation.split()[-1] for row in paths)
    for word, p in probs.items():
        assert abs(sample_counts[word] - p * len(paths)) <= 4 * math.sqrt(
            len(paths) * p * (1 - p)
        )


def test_seeded_sampling_is_deterministic_regardless_of_partitioning(spark, odd_dir):
    model_df = Inputs(spark, odd_dir).model()
    baseline = collect_sorted_rows(generation.sample_paths(model_df, length=3, seed=1))
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            collect_sorted_rows(
                generation.sample_paths(model_df.repartition(5), length=3, seed=1)
            )
            == baseline
        )
    assert (
        collect_sorted_rows(generation.sample_paths(model_df, length=3, seed=2))
        != baseline
    )
