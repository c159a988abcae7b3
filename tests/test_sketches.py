"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from gramloom.operators import sketches
from gramloom.plans import approximate, sql_parts
from gramloom.sources.tables import save_table
from tests.support import (
    query_filtered_words,
    list_part_files,
    reference_ngram_counts,
    query_rows,
)


@pytest.fixture(params=["odd", "odd_as_if_large", "sf0.1"])
def data_dir(request, odd_dir, data_root):
    if request.param.endswith("large"):
        request.getfixturevalue("as_if_large")
    return (
        odd_dir if request.param.startswith("odd") else str(data_root / request.param)
    )


def test_distinct_ngram_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        f"""
        SELECT coalesce(day, 'all'), n, count(*), count(DISTINCT {sql_parts.NGRAM})
        FROM (
            SELECT *, strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d') AS day
            FROM ({sql_parts.occurrences(sql_parts.CORPUS_WORDS)}) WHERE n > 0)
        GROUP BY n, ROLLUP (day)""",
    )
    rows = sorted(
        map(tuple, approximate.approx_distinct_ngrams(spark, data_dir).collect())
    )
    for (*actual, estimate), (*expected, distinct_count) in zip(
        rows, sorted(exact_rows), strict=True
    ):
        assert actual == expected
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_heavy_hitters_include_all_frequent_trigrams_and_no_rare_ones(spark, data_dir):
    counts = reference_ngram_counts(query_filtered_words(data_dir), 3)
    total = counts.total()
    rows = approximate.approx_frequent_trigrams(spark, data_dir).collect()
    assert {row[:3] for row in rows} >= {
        trigram for trigram, cnt in counts.items() if cnt >= total / 2000
    }
    for row in rows:
        assert row.total == total
        assert counts[row[:3]] >= total / 4000
        assert 0 <= row.est_cnt - counts[row[:3]] <= total / 8000


def test_count_estimates_never_undercount_and_rarely_exceed_error_bound(
    spark, data_dir
):
    counts = reference_ngram_counts(query_filtered_words(data_dir), 3)
    total = counts.total()
    heldout_trigrams = reference_ngram_counts(
        query_filtered_words(data_dir, "heldout_lines"), 3
    )
    rows = approximate.approx_count_lookup(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(heldout_trigrams)
    assert {row.total for row in rows} == {total}
    errors = [row.est_cnt - counts[row[:3]] for row in rows]
    assert min(errors) >= 0
    assert sum(error > total / 20_000 for error in errors) <= 0.01 * len(rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    model_trigrams = {row[:3] for row in query_rows(data_dir, sql_parts.STORED_MODEL)}
    heldout_trigrams = reference_ngram_counts(
        query_filtered_words(data_dir, "heldout_lines"), 3
    )
    rows = approximate.approx_trigram_membership(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(heldout_trigrams)
    assert all(row.maybe_known for row in rows if row[:3] in model_trigrams)
    false_positive_flags = [
        row.maybe_known for row in rows if row[:3] not in model_trigrams
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_saved_bloom_filter_uses_at_most_two_bytes_per_trigram(spark, tmp_path):
    num_distinct = 200_000
    word = (col("id") % num_distinct).cast("string")
    model = (
        spark.range(2 * num_distinct)
        .select(word, lit("b"), lit("c"))
        .toDF("w1", "w2", "w3")
    )
    save_table(sketches.build_bloom_filter(model), str(tmp_path / "bloom"))
    assert (
        sum(path.stat().st_size for path in list_part_files(tmp_path / "bloom"))
        <= 2 * num_distinct
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    probabilities = sorted(row[3] for row in query_rows(data_dir, sql_parts.MODEL_ROWS))
    quantiles = dict(
        approximate.approx_probability_quantiles(spark, data_dir).collect()
    )
    assert list(quantiles) == list(range(1, 64))
    assert list(quantiles.values()) == sorted(quantiles.values())
    for index, p in quantiles.items():
        assert p in probabilities
        assert (
            bisect_left(probabilities, p)
            <= (index / 64 + 0.001) * len(probabilities) + 1
        )
        assert (
            bisect_right(probabilities, p)
            >= (index / 64 - 0.001) * len(probabilities) - 1
        )
