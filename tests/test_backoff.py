"""Test back-off models against pure-Python references and probability invariants."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from gramloom.jobs import merging
from gramloom.operators import evaluation
from gramloom.operators.counts import with_ngram_text
from gramloom.plans import models, sql_parts
from gramloom.plans.inputs import Inputs
from gramloom.sources.arpa import read_arpa
from gramloom.sources.scratch import materialize_by_order
from gramloom.sources.tables import create_literal_table
from tests.support import (
    query_filtered_words,
    reference_ngram_counts,
    query_rows,
    collect_sorted_rows,
)


class Decoder:
    """Reference decoder that looks up probabilities in a log10 back-off model."""

    def __init__(self, table):
        rows = {tuple(row.ngram.split()): row for row in table.collect()}
        self.p = {ngram: 10**row.log_p for ngram, row in rows.items()}
        self.backoff = {
            ngram: 10 ** (row.log_backoff or 0) for ngram, row in rows.items()
        }
        self.words = [ngram[0] for ngram in rows if len(ngram) == 1]

    def probability(self, ngram):
        if ngram in self.p:
            return self.p[ngram]
        return self.backoff.get(ngram[:-1], 1) * self.probability(ngram[1:])

    def after(self, history):
        return {word: self.probability((*history, word)) for word in self.words}


def reference_witten_bell(lines):
    followers = defaultdict(Counter)
    for n in (1, 2, 3):
        for ngram, count in reference_ngram_counts(lines, n).items():
            followers[ngram[:-1]][ngram[-1]] = count

    def probability(ngram):
        counts = followers[ngram[:-1]]
        if len(ngram) == 1:
            return counts[ngram[0]] / counts.total()
        lower_order_p = probability(ngram[1:])
        return (
            (counts[ngram[-1]] + len(counts) * lower_order_p)
            / (counts.total() + len(counts))
            if counts
            else lower_order_p
        )

    return probability


def assert_is_mixture(merged_df, texts, weights):
    decoder = Decoder(merged_df)
    components = {name: reference_witten_bell(texts[name]) for name in weights}
    lines = [words for name in weights for words in texts[name]]
    ngrams = {ngram for n in (1, 2, 3) for ngram in reference_ngram_counts(lines, n)}
    expected = {
        ngram: sum(weights[name] * components[name](ngram) for name in weights)
        for ngram in ngrams
    }
    assert decoder.p == pytest.approx(expected)
    for history in [(), *(ngram for ngram in ngrams if len(ngram) < 3)]:
        assert sum(decoder.after(history).values()) == pytest.approx(1)


def test_merged_genre_models_form_normalized_uniform_mixture(
    spark, odd_dir, either_size
):
    query = f"""
    SELECT genre, list(words) FROM ({sql_parts.CORPUS_WORDS}) JOIN books USING (book_id)
    WHERE genre IS NOT NULL AND len(words) > 0 GROUP BY genre"""
    texts = dict(query_rows(odd_dir, query))
    weights = dict.fromkeys(texts, 1 / len(texts))
    assert_is_mixture(models.merge_backoff_models(spark, odd_dir), texts, weights)


def test_merge_applies_weights_and_omits_backoff_for_fully_covered_history(
    spark, tmp_path
):
    texts = {"x": [["a", "a", "b"]], "y": [["b", "a"], ["b"]], "unused": [["c"]]}
    rows = [(name, " ".join(words)) for name, lines in texts.items() for words in lines]
    corpus_df = create_literal_table(spark, rows, "kind string, line string")
    models_path = str(tmp_path / "models")
    with pytest.raises(ValueError, match="stop list"):
        merging.build_backoff_models(corpus_df, models_path, "kind", "a-z")
    merging.build_backoff_models(corpus_df, models_path, "kind", "a-z", stop_words=())
    with pytest.raises(ValueError, match="no model named 'z'"):
        merging.merge_stored_models(
            spark, models_path, str(tmp_path / "arpa"), {"x": 1, "z": 1}
        )
    merged_df = merging.merge_stored_models(
        spark, models_path, str(tmp_path / "arpa"), {"x": 3, "y": 1}
    )
    assert_is_mixture(merged_df, texts, {"x": 0.75, "y": 0.25})
    assert collect_sorted_rows(merged_df.dropna().select("ngram")) == [("a a",), ("b",)]
    assert collect_sorted_rows(
        read_arpa(spark, str(tmp_path / "arpa"))
    ) == collect_sorted_rows(merged_df)


def test_five_gram_scores_match_reference_decoder(spark, odd_dir):
    model_df = materialize_by_order(
        models.modified_kneser_ney_five_gram(spark, odd_dir)
    )
    decoder = Decoder(model_df)
    heldout_df = Inputs(spark, odd_dir).heldout_words()
    expected = [
        math.log10(decoder.probability(tuple(words[max(0, index - 4) : index + 1])))
        for words in query_filtered_words(odd_dir, "heldout_lines")
        for index, word in enumerate(words)
        if word in decoder.words
    ]
    scores = (
        evaluation.backoff_scores(heldout_df, model_df, order=5)
        .dropna(subset="log_p")
        .collect()
    )
    assert sorted(row.log_p for row in scores) == pytest.approx(sorted(expected))


def test_backoff_weights_require_no_extra_join(spark, odd_dir):
    model_df = models.modified_kneser_ney_five_gram(spark, odd_dir)
    assert "Join" not in model_df._jdf.queryExecution().executedPlan().toString()
    histories = {
        row.ngram.rpartition(" ")[0] for row in model_df.where("n > 1").collect()
    }
    assert {row.ngram for row in model_df.dropna().collect()} == histories
