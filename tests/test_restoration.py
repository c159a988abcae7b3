"""Tests for word segmentation against an exhaustive search."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import pytest

from gramloom.operators.restoration import split_unknown_words
from gramloom.plans import heldout
from gramloom.sources.tables import create_literal_table
from tests.support import query_filtered_words


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_segmentation_maximizes_log_probability(spark, request, as_if_large, folder):
    data_dir = request.getfixturevalue(folder)
    counts = Counter(word for words in query_filtered_words(data_dir) for word in words)
    log_probs = {word: math.log(cnt / counts.total()) for word, cnt in counts.items()}

    @cache
    def max_log_prob(text):
        split_points = (
            end for end in range(1, len(text) + 1) if text[:end] in log_probs
        )
        candidates = (
            log_probs[text[:end]] + max_log_prob(text[end:]) for end in split_points
        )
        return max(candidates, default=-math.inf) if text else 0.0

    heldout_words = {
        word
        for words in query_filtered_words(data_dir, "heldout_lines")
        for word in words
    }
    expected = {
        word: max_log_prob(word)
        for word in heldout_words - set(counts)
        if max_log_prob(word) > -math.inf
    }
    rows = heldout.split_joined_words(spark, data_dir).collect()
    assert len(rows) == len(expected) > 0
    for row in rows:
        segments = row.pieces.split(" ")
        assert "".join(segments) == row.word
        assert row.log_p == pytest.approx(expected[row.word])
        assert row.log_p == pytest.approx(
            sum(log_probs[segment] for segment in segments)
        )


def test_very_long_word_is_segmented_without_truncation(spark):
    vocabulary = create_literal_table(
        spark, [("א", 2), ("אאא", 1), ("ב" * 300, 1)], "word string, cnt bigint"
    )
    word = "א" * 19_701 + "ב" * 300
    (row,) = split_unknown_words(
        create_literal_table(spark, [(word,)], "word string"), vocabulary
    ).collect()
    assert (row.word, row.pieces) == (word, "אאא " * 6567 + "ב" * 300)
    assert row.log_p == pytest.approx(6568 * math.log(1 / 4))
