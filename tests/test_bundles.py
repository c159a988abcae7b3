"""Test that counts restricted to a query text are exact and shuffle size scales at most linearly."""

from __future__ import annotations

import io
import random
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import array, col, lit

from gramloom.operators.counts import ngram_counts
from gramloom.sources.tables import create_literal_table
from tests.support import (
    reference_ngram_counts,
    settings,
    collect_sorted_rows,
    create_words_df,
)


def generate_lines(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"w{rank}" for rank in range(200)]
    weights = [1 / (rank + 1) for rank in range(200)]
    return [" ".join(rng.choices(vocabulary, weights, k=i % 12)) for i in range(count)]


def measure_shuffle_bytes(df) -> float:
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    sizes = re.findall(r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)", plan.getvalue())
    return sum(float(size) * 1024 ** "BKM".index(unit) for size, unit in sizes)


def test_shuffle_size_scales_at_most_linearly_with_input(spark):
    def measure_at_scale(scale):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": str(scale)}):
            corpus_df = create_words_df(spark, *generate_lines(2400 * scale, 1))
            query_df = create_words_df(spark, *generate_lines(240 * scale, 2))
            return measure_shuffle_bytes(ngram_counts(corpus_df, needed_for=query_df))

    assert 0 < measure_at_scale(8) < 8.2 * measure_at_scale(1)


@pytest.mark.parametrize("orders", [(0, 1, 2, 3), (0, 1), (0, 2), (3,), (1, 5)])
def test_counts_exactly_the_ngrams_shared_with_query_text(spark, orders):
    edge_case_words = ["", "a b", "\0", "שלום", "", "😀"]
    corpus_lines = [
        *map(str.split, generate_lines(300, 1)),
        edge_case_words,
        ["w0"] * 50,
        None,
    ]
    query_lines = [
        *map(str.split, generate_lines(60, 2)),
        edge_case_words,
        ["w0"] * 5,
        None,
    ]
    rows = [
        ([None, "", "law"][i % 3], i % 4, words) for i, words in enumerate(corpus_lines)
    ]
    expected = Counter()
    for n in orders:
        query_ngrams = {
            ngram[:n]
            for ngram in reference_ngram_counts(filter(None, query_lines), max(n, 1))
        }
        for genre, weight, words in rows:
            for ngram in reference_ngram_counts([words or []], max(n, 1)).elements():
                if ngram[:n] in query_ngrams:
                    expected[
                        genre, n, *ngram[:n], *[None] * (max(orders) - n)
                    ] += weight
    words = create_literal_table(
        spark, rows, "genre string, weight int, words array<string>"
    )
    query_df = create_literal_table(spark, zip(query_lines), "words array<string>")
    weights = {"whole": col("weight"), "half": col("weight") / 2}
    counts_df = ngram_counts(words, ["genre"], weights, orders, needed_for=query_df)
    assert counts_df.dtypes == ngram_counts(words, ["genre"], weights, orders).dtypes
    assert collect_sorted_rows(counts_df) == sorted(
        ((*k, v, v / 2) for k, v in expected.items()), key=repr
    )


def test_hot_bigram_exceeding_per_task_window_limit_is_fully_counted(spark):
    words = array(lit("of"), lit("the"), (col("id") % 700_000).cast("string"))
    corpus_df = spark.range(2_100_000, numPartitions=2).select(words.alias("words"))
    query_df = create_words_df(spark, "of the 7").select("words")
    counts_df = ngram_counts(
        corpus_df.union(query_df), orders=[2, 3], needed_for=query_df
    )
    expected = [(2, "of", "the", None, 2_100_001), (2, "the", "7", None, 4)]
    assert collect_sorted_rows(counts_df) == [*expected, (3, "of", "the", "7", 4)]


def test_small_query_text_filters_corpus_before_shuffle(spark):
    corpus_df = create_words_df(spark, *(f"a{i} b{i}" for i in range(5000)))
    counts_df = ngram_counts(
        corpus_df, orders=[2], needed_for=create_words_df(spark, "a7 b7 a8")
    )
    assert measure_shuffle_bytes(counts_df) < 1000
    assert collect_sorted_rows(counts_df) == [(2, "a7", "b7", 1)]
