"""Tests comparing trigram statistics computed directly from text with those joined from counts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from gramloom.jobs.build import build_model_per_group
from gramloom.operators.counts import ngram_counts
from gramloom.operators.model import score_counts, score_words
from gramloom.operators.skew import HOT_KEY_SETTING
from gramloom.operators.statistics import compute_trigram_stats
from gramloom.operators.surroundings import compute_text_stats
from gramloom.operators.words import WordRule, extract_words
from gramloom.sources.tables import create_literal_table
from tests.support import settings, collect_sorted_rows, create_words_df

LINES = ["a b c a b", "a b", "b", "", "c a b c d", "a a a a", "e d c", "e d c"]


def test_stats_from_text_match_stats_from_counts(spark, either_size):
    words = create_words_df(spark, *LINES)
    assert collect_sorted_rows(compute_text_stats(words)) == collect_sorted_rows(
        compute_trigram_stats(ngram_counts(words))
    )


def test_score_words_shuffles_once_without_bigram_joins(spark):
    plan = (
        score_words(create_words_df(spark, *LINES))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == plan.count("Join [w3") == 1


def test_per_group_models_are_correct_and_compressed_with_partial_vocabulary_broadcast(
    spark, tmp_path
):
    rng = random.Random(0)
    vocabulary = [first + second for first in "abcdef" for second in "ghijkl"]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    rows = [
        (key, " ".join(rng.choices(vocabulary, weights, k=6)))
        for key in ["x", "", None] * 40
    ]
    corpus = create_literal_table(spark, rows, "kind string, line string")
    rule = WordRule("a-z")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "200", HOT_KEY_SETTING: "25"}
    ):
        models = build_model_per_group(corpus, str(tmp_path / "models"), rule, "kind")
    counts = ngram_counts(extract_words(corpus, rule), ["kind"])
    assert collect_sorted_rows(models) == collect_sorted_rows(
        score_counts(counts, ["kind"])
    )
    metadata = pq.read_metadata(next(tmp_path.rglob("*.parquet")))
    assert metadata.row_group(0).column(0).compression == "ZSTD"
