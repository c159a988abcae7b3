"""Tests that scoring held-out text shuffles and materializes little more than the rows it needs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, explode, lit, log10

from gramloom.learning.mixtures import fit_order_weights
from gramloom.operators import evaluation, sifting
from gramloom.operators.counts import ngram_counts, with_ngram_text, trigrams
from gramloom.sources import scratch
from tests.support import (
    reference_ngram_counts,
    measure_shuffle_rows,
    stored_tables,
    collect_sorted_rows,
    create_words_df,
)

LINES = [f"a{i} b{i} c{i} d{i}" for i in range(500)]


@pytest.fixture
def shuffles(monkeypatch):
    """Record the row count of each shuffle in the plans that the test materializes."""
    shuffle_row_counts = []
    original_save = scratch.save_table

    def save_and_record_shuffles(df, path, **options):
        shuffle_row_counts.extend(measure_shuffle_rows(df))
        return original_save(df, path, **options)

    monkeypatch.setattr(scratch, "save_table", save_and_record_shuffles)
    return shuffle_row_counts


@pytest.mark.parametrize(("blocks", "most"), [(sifting.MAX_BLOCKS, 2000), (1, 20_000)])
def test_bloom_prefilter_has_no_false_negatives(
    spark, as_if_large, monkeypatch, blocks, most
):
    monkeypatch.setattr(sifting, "MAX_BLOCKS", blocks)
    keys_df = spark.range(0, 20_000, 20)
    filtered_rows = collect_sorted_rows(
        sifting.bloom_prefilter(spark.range(20_000), keys_df, "id")
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(filtered_rows)
        and len(set(filtered_rows)) == len(filtered_rows) <= most
    )


def test_bloom_prefilter_has_few_false_positives_for_small_key_set(spark):
    assert (
        1000
        <= sifting.bloom_prefilter(
            spark.range(1_000_000), spark.range(1000), "id"
        ).count()
        < 1100
    )


def test_bloom_prefilter_does_not_materialize_keys(spark, as_if_large):
    with stored_tables(spark) as row_counts:
        assert (
            sifting.bloom_prefilter(spark.range(1000), spark.range(5000), "id").count()
            == 1000
        )
    assert row_counts == []


def test_heldout_trigrams_are_not_shuffled_per_statistic(spark, as_if_large, shuffles):
    counts = ngram_counts(create_words_df(spark, *LINES[:5]))
    stats = evaluation.add_heldout_stats(
        trigrams(create_words_df(spark, *LINES)), counts
    )
    assert 1000 <= sum(shuffles + measure_shuffle_rows(stats)) < 2500


def test_stats_for_common_rare_and_unseen_words_match_reference_counts(
    spark, either_size
):
    corpus = [f"w{i % 7} the w{i % 5} w{i % 11} w{i}" for i in range(60)] + [
        "the end",
        "alone",
    ]
    heldout = [*corpus[:12], *["w0 the w0"] * 9, "new the end new alone w3 w3 w14"]
    reference_counts = {}
    for n in (1, 2, 3):
        reference_counts |= reference_ngram_counts([line.split() for line in corpus], n)
    total = sum(len(line.split()) for line in corpus)
    expected = []
    for w1, w2, w3 in reference_ngram_counts(
        [line.split() for line in heldout], 3
    ).elements():
        ngrams = [(w3,), (w2, w3), (w1, w2, w3), (w2,), (w1, w2)]
        expected.append(
            (w1, w2, w3, total, *(reference_counts.get(ngram, 0) for ngram in ngrams))
        )
    counts = ngram_counts(create_words_df(spark, *corpus))
    stats = evaluation.add_heldout_stats(
        trigrams(create_words_df(spark, *heldout)), counts
    )
    actual = stats.select("w1", "w2", "w3", "c0", "n1", "n2", "n3", "c1", "c2")
    assert collect_sorted_rows(actual) == sorted(expected, key=repr)


def test_only_heldout_trigrams_with_rare_words_are_reshuffled(
    spark, as_if_large, shuffles, monkeypatch
):
    monkeypatch.setattr(evaluation, "COMMON_WORDS", 1, raising=False)
    counts = ngram_counts(create_words_df(spark, "the the the rare rare"))
    heldout = create_words_df(
        spark, *(f"a{i} b{i} the" for i in range(1000)), "a b rare new"
    )
    stats = evaluation.add_heldout_stats(trigrams(heldout), counts)
    assert 1000 <= sum(shuffles + measure_shuffle_rows(stats)) < 1100
    expected = [("new", 0, 1), ("rare", 2, 1), ("the", 3, 1000)]
    assert collect_sorted_rows(stats.groupBy("w3", "n1").count()) == expected


def test_heldout_trigrams_are_not_replicated_per_genre(spark, as_if_large):
    genres = explode(lit([f"genre{i}" for i in range(10)]))
    corpus = create_words_df(spark, "a b z").withColumn("model_genre", genres)
    heldout = create_words_df(spark, *(f"a{i} b z" for i in range(100))).withColumn(
        "genre", lit("x")
    )
    with stored_tables(spark) as row_counts:
        perplexities = evaluation.genre_perplexities(
            heldout, ngram_counts(corpus, ["model_genre"])
        )
        assert [row.scored for row in perplexities.collect()] == [100] * 10
    assert max(map(sum, row_counts)) <= 100


def test_counts_are_prefiltered_for_heldout_text_of_any_size(spark, as_if_large):
    corpus = create_words_df(spark, *LINES)
    heldout = create_words_df(spark, *LINES[:20], "a0 b1 new")
    full = ngram_counts(corpus)
    filtered = ngram_counts(corpus, needed_for=heldout)
    assert (
        set(collect_sorted_rows(filtered)) <= set(collect_sorted_rows(full))
        and filtered.count() < full.count() / 10
    )
    lines = heldout.withColumnRenamed("line_id", "heldout_id")
    scores = [
        collect_sorted_rows(evaluation.score_lines(lines, counts))
        for counts in (filtered, full)
    ]
    assert scores[0] == scores[1]


def test_weight_fitting_materializes_only_required_counts(spark, as_if_large):
    corpus = create_words_df(spark, *LINES)
    heldout = create_words_df(spark, *LINES[:20])
    with stored_tables(spark) as row_counts:
        weights = fit_order_weights(
            heldout, ngram_counts(corpus, needed_for=heldout), 1
        ).first()
    assert (weights.l1, weights.l2, weights.l3) == pytest.approx(
        (1 / 4001, 2000 / 4001, 2000 / 4001)
    )
    assert max(map(sum, row_counts)) < len(LINES)


def test_weight_fitting_shuffles_each_heldout_trigram_at_most_twice(
    spark, as_if_large, shuffles
):
    corpus = create_words_df(spark, *LINES[:5])
    heldout = create_words_df(spark, *LINES)
    weights = fit_order_weights(heldout, ngram_counts(corpus), 1).first()
    assert (weights.l1, weights.l2, weights.l3) == pytest.approx(
        (1 / 41, 20 / 41, 20 / 41)
    )
    assert 1000 <= sum(shuffles) < 2500


def test_backoff_scoring_materializes_only_required_model_entries(spark, as_if_large):
    counts = with_ngram_text(
        ngram_counts(create_words_df(spark, *LINES), orders=[1, 2, 3])
    )
    model = counts.withColumns(
        {"log_p": -log10(col("cnt") + 1), "log_backoff": lit(-1.0)}
    )
    with stored_tables(spark) as row_counts:
        scores = evaluation.backoff_scores(
            create_words_df(spark, "a0 b0 c1"), model, 3
        ).collect()
    assert sum(row.log_p for row in scores) == pytest.approx(3 * math.log10(0.5) - 2)
    assert max(map(sum, row_counts)) < 20
