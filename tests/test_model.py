"""Tests for n-gram counting, scoring and sort order against hand-computed results."""

from __future__ import annotations

import pytest

from gramloom import ANY_CHARACTER, LETTERS, WordRule, build_model
from gramloom.operators import counts, statistics
from gramloom.operators.model import score_counts
from gramloom.plans.inputs import Inputs
from gramloom.sources.scratch import materialize_by_order
from tests.support import (
    create_lines_df,
    settings,
    collect_sorted_rows,
    create_words_df,
)


def test_short_lines_contribute_only_to_lower_orders(spark):
    counts_df = counts.with_ngram_text(
        counts.ngram_counts(create_words_df(spark, "x y", "z", ""))
    )
    assert collect_sorted_rows(counts_df) == [
        (0, "", 3),
        (1, "x", 1),
        (1, "y", 1),
        (1, "z", 1),
        (2, "x y", 1),
    ]


def test_empty_lines_produce_no_counts_or_total_row(spark):
    assert counts.ngram_counts(create_words_df(spark, "", "")).count() == 0


def test_ties_sort_by_code_point_and_line_final_bigrams_are_counted(spark):
    corpus = create_lines_df(spark, "x y c", "x y c", "x y b", "x y a", "x y")
    model = build_model(corpus, WordRule(LETTERS)).collect()
    assert [row.w3 for row in model] == ["c", "a", "b"]
    assert [row.p for row in model] == pytest.approx(
        [0.373218186, 0.182273447, 0.182273447]
    )


def test_probability_near_one_sorts_first(spark):
    model = build_model(
        create_lines_df(spark, "x " * 5000 + "y"), WordRule(ANY_CHARACTER)
    ).collect()
    assert [row.w3 for row in model] == ["x", "y"]
    assert [row.p for row in model] == pytest.approx(
        [0.999799964, 0.000200020], abs=1e-9
    )


def test_trigram_stats_satisfy_count_invariants(spark, small_dir):
    counts_df = materialize_by_order(Inputs(spark, small_dir).corpus_counts())
    total_words = sum(row.cnt for row in counts.select_order(counts_df, 1).collect())
    for row in statistics.compute_trigram_stats(counts_df).collect():
        assert 0 < row.n3 <= row.c2 <= row.c1 <= row.c0 == total_words
        assert row.n3 <= row.n2 <= min(row.n1, row.c1)
    assert all(0 < row.p < 1 for row in score_counts(counts_df).collect())


def test_merged_partial_counts_match_full_counts(spark, small_dir):
    words = Inputs(spark, small_dir).corpus_words()
    first, second = (
        counts.ngram_counts(words.where(f"line_no % 2 = {k}")) for k in (0, 1)
    )
    assert collect_sorted_rows(
        counts.merge_counts(first.union(second))
    ) == collect_sorted_rows(counts.ngram_counts(words))


def test_counts_filtered_for_small_text_keep_only_its_ngrams_and_total(spark):
    corpus = create_words_df(spark, "a b c", "a b d")
    text = create_words_df(spark, "a b z")
    counts_df = counts.with_ngram_text(counts.ngram_counts(corpus, needed_for=text))
    assert collect_sorted_rows(counts_df) == [
        (0, "", 6),
        (1, "a", 2),
        (1, "b", 2),
        (2, "a b", 2),
    ]


def test_merged_numerators_and_denominators_match_direct_stats(spark, small_dir):
    counts_df = materialize_by_order(Inputs(spark, small_dir).corpus_counts())
    partial_stats = statistics.union_stats(
        statistics.numerators(counts_df), statistics.denominators(counts_df)
    )
    assert collect_sorted_rows(
        statistics.merge_stats(partial_stats)
    ) == collect_sorted_rows(statistics.compute_trigram_stats(counts_df))


def test_model_is_independent_of_partition_count(spark, small_dir, many_files):
    inputs = Inputs(spark, small_dir)
    results = []
    for num_partitions in (1, 13):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            corpus = inputs.table("corpus_lines").repartition(num_partitions)
            results.append(build_model(corpus, inputs.rule).collect())
    assert results[0] == results[1]
