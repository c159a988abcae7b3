"""Tests for language identification: held-out accuracy, sparsity and calibration."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from gramloom.llm import language, queries
from gramloom.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from gramloom.llm.logistic import Ftrl, SparseRows, fit_temperature, softmax
from tests.llm import support
from tests.llm.support import create_documents_df

SCHEMA = "doc_id bigint, text string, lang string"

# Syllables of three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ti", "mu", "ro"],
    "st": ["sch", "ung", "ti", "ß"],
    "cy": ["ж", "да", "ро"],
}


def generate_sentence(lang: str, seed: int, num_words: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    langs = ["ka"] * 400 + ["st"] * 40 + ["cy"] * 3
    rows = [(n, generate_sentence(lang, n), lang) for n, lang in enumerate(langs)]
    edge_cases = [
        (None, generate_sentence("ka", -1), "ka"),
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, "abc", None),
    ]
    return fit_language_model(
        create_documents_df(spark, [*rows, *edge_cases, rows[0]], SCHEMA),
        max_examples=150,
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("cy", "ka", "st")


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    cases = {generate_sentence(lang, 1000).upper(): lang for lang in SYLLABLES}
    cases[f"{generate_sentence('ka', 1, 2)} {generate_sentence('st', 2, 50_000)}"] = (
        "st"
    )
    cases |= dict.fromkeys([None, "", " \n", "12 + 3 ² \U0001f600"], "und")
    docs = create_documents_df(
        spark, [(None, text, "wrong") for text in [*cases, ""]], SCHEMA
    )
    result = identify_language(
        support.add_conflicting_columns(docs, "score"), model
    ).collect()
    assert len(result) == len(cases) + 1
    assert {row.text: row.lang_pred for row in result} == cases
    assert all(
        r.score == 0 if r.lang_pred == "und" else 1 / 3 < r.score <= 1 for r in result
    )
    support.assert_extra_columns_preserved(result)


def test_scores_are_independent_of_chunk_size(model, monkeypatch):
    texts = [
        f"{generate_sentence('ka', 1)} {generate_sentence('st', 2)}",
        "",
        "1 2 3 4 5 6 7 8",
        generate_sentence("cy", 3),
    ]
    _, scores = model.predict(texts)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert model.predict(texts)[1] == pytest.approx(scores)
    assert model.predict(texts[2:3])[0] == ["und"]


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    rows = [
        (1, generate_sentence("ka", 5)),
        (2, generate_sentence("st", 5)),
        (3, "שלום עולם"),
        (4, None),
    ]
    docs = support.add_conflicting_columns(
        create_documents_df(spark, rows), "score", "lang_pred"
    )
    assert (
        filter_by_language(docs, model).collect() == docs.where("doc_id <= 2").collect()
    )
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["st"]).collect()
    ] == [2]


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = create_documents_df(spark, [(1, "text", None)], SCHEMA)
    prediction = identify_language(docs, fit_language_model(docs)).first()
    assert (prediction.lang_pred, prediction.score) == ("und", 0)


def test_l1_penalty_zeroes_noise_feature_weights():
    labels = np.arange(600) % 2
    noise = np.random.default_rng(0).integers(2, 500, 600)
    rows = [
        (np.array(feature_indices), np.ones(2, "f4"))
        for feature_indices in zip(labels, noise)
    ]
    weights = Ftrl(l1=2.0, steps=100).fit(rows, labels, 2, 500)
    assert np.flatnonzero(weights.any(axis=0)).tolist() == [0, 1]
    assert (SparseRows.of(rows).logits(weights).argmax(axis=1) == labels).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = dict(
        support.read_stored_rows(medium_dir, "documents", "doc_id", "lang")
    )
    report = sorted(queries.language_predictions(spark, medium_dir).collect())
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in report
    )
    assert (
        np.mean([r.lang_pred == true_labels[r.doc_id] for r in report if r.held_out])
        >= 0.97
    )

    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = queries.read_table(spark, medium_dir, "documents")
    relabelled = docs.withColumn("lang", when(is_held_out, "xx").otherwise(col("lang")))
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    relabelled_report = sorted(
        queries.language_predictions(spark, str(tmp_path)).collect()
    )
    assert [r.lang_pred for r in relabelled_report] == [r.lang_pred for r in report]
    assert [r.score for r in relabelled_report] == pytest.approx(
        [r.score for r in report], abs=1e-5
    )
