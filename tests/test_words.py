"""Tests for tokenization and word filtering, using synthetic malformed text."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gramloom import HEBREW, LETTERS, WordRule
from gramloom.operators import words
from gramloom.plans.catalog import PLANS, equivalent_sql
from tests.support import (
    assert_same_rows,
    create_lines_df,
    reference_tokenize,
    run_duckdb_query,
    collect_sorted_rows,
)


def collect_word_lists(df) -> list[list[str]]:
    return [row.words for row in df.orderBy("line_id").collect()]


def test_splitting_trimming_and_filtering_rules(spark):
    expected = {
        "x the y, 12 z q": ["x", "z", "q"],
        "The the": ["The"],
        "x\ty\fz\rq\nr": ["x", "y", "z", "q", "r"],
        "x\x0by z": ["z"],
        "x\N{NO-BREAK SPACE}y z": ["z"],
        "\x01x\x01 y": ["x", "y"],
        "x\N{LINE SEPARATOR} y": ["y"],
        "x x x": ["x", "x", "x"],
        "1 2": [],
        "": [],
        None: [],
    }
    words_df = words.extract_words(
        create_lines_df(spark, *expected), WordRule(LETTERS, ["the"])
    )
    assert collect_word_lists(words_df) == list(expected.values())


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text("אבת a1, \t\n\r\f\x00\x0b\x1f\x85\xa0🙂", max_size=14), min_size=60
    )
)
def test_single_pass_and_stepwise_extraction_match_python_reference(spark, lines):
    lines_df = create_lines_df(spark, *lines)
    tokens = [reference_tokenize(line) for line in lines]
    expected = [
        [t for t in row if re.fullmatch("[א-ת]+", t) and t != "ב"] for row in tokens
    ]
    stepwise_df = words.remove_stopwords(
        words.filter_alphabet(words.tokenize(lines_df), HEBREW), ["ב"]
    )
    assert collect_word_lists(words.tokenize(lines_df)) == tokens
    assert collect_word_lists(stepwise_df) == expected
    assert (
        collect_word_lists(words.extract_words(lines_df, WordRule(HEBREW, ["ב"])))
        == expected
    )


def test_long_lines_and_tokens_are_not_truncated(spark):
    lines_df = create_lines_df(
        spark, "אב " * 200_000, "ת" * 200_000, "ת" * 200_000 + "!"
    )
    actual = collect_word_lists(words.extract_words(lines_df, WordRule(HEBREW)))
    assert actual == [["אב"] * 200_000, ["ת" * 200_000], []]


def test_normalization_removes_vowel_points(spark):
    unpointed_text = "(שלום) עולם־טוב! א1ב"
    pointed_text = re.sub("([א-ת])", "\\1\N{HEBREW POINT QAMATS}", unpointed_text)
    words_df = words.extract_words(
        create_lines_df(spark, unpointed_text, pointed_text),
        WordRule(HEBREW, normalize=True),
    )
    assert collect_word_lists(words_df) == [["שלום", "עולם", "טוב"]] * 2


def test_stop_words_need_no_escaping(spark):
    stop_words = ["it's", "back\\slash", "${spark.app.name}", "`", "%"]
    tokens_df = words.tokenize(create_lines_df(spark, " ".join([*stop_words, "kept"])))
    assert collect_word_lists(words.remove_stopwords(tokens_df, stop_words)) == [
        ["kept"]
    ]


def test_stop_words_above_inline_limit_use_join(spark):
    padding_df = spark.range(words.MAX_INLINE_STOP_WORDS).select(
        col("id").cast("string")
    )
    stop_words_df = padding_df.union(
        create_lines_df(spark, "the", "the", None).select("line")
    ).toDF("word")
    rule = WordRule(LETTERS, stop_words_df)
    assert not isinstance(rule.stop_words, frozenset)

    lines_df = create_lines_df(
        spark, "the cat the hat cat", "the cat the hat cat", "no stop", "the", None
    )
    expected = [["cat", "hat", "cat"], ["cat", "hat", "cat"], ["no", "stop"], [], []]
    assert collect_word_lists(words.extract_words(lines_df, rule)) == expected
    flagged_df = words.flag_stop_words(lines_df, rule, "line", "listed").select(
        "line_id", "listed"
    )
    assert collect_sorted_rows(flagged_df) == [
        (0, False),
        (1, False),
        (2, False),
        (3, True),
        (4, False),
    ]


@pytest.mark.parametrize(
    "name", ["filter_words", "personal_model", "stream_trending_words"]
)
def test_plans_match_duckdb_when_stop_words_are_joined(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(words, "MAX_INLINE_STOP_WORDS", 1)
    assert_same_rows(
        PLANS[name](spark, odd_dir).toArrow(),
        run_duckdb_query(odd_dir, equivalent_sql(name)),
    )


def test_rejects_invalid_word_rules(spark):
    with pytest.raises(ValueError, match="no space"):
        words.extract_words(create_lines_df(spark, "a b"), WordRule("a-z "))
    with pytest.raises(TypeError):
        WordRule(LETTERS, "the")
