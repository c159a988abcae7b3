"""Tests for substring deduplication against a reference that indexes every window."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gramloom.llm import queries
from gramloom.llm.arrays import WordSpans
from gramloom.llm.recompression import find_anchored_segments
from gramloom.llm.substrings import remove_repeated_passages
from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    reference_deduplicate_substrings,
    reference_split_words,
    generate_words,
    count_rows_by,
)


def get_anchored_spans(texts, window):
    words = WordSpans.between_spaces(pa.array(texts, pa.string()))
    return find_anchored_segments(words.hashes(), words.bounds(), window)


def build_corpus():
    passage = generate_words(1, 120)
    long_doc = generate_words(2, 30_000)
    word_lists = [
        generate_words(3, 40) + passage + generate_words(4, 40),
        passage[:50],
        passage[:49] + generate_words(5, 60),
        generate_words(6, 10)
        + passage[10:65]
        + ["EDIT"]
        + passage[66:]
        + generate_words(7, 5),
        [word.upper() for word in passage],
        generate_words(8, 60) * 2,
        ["a"] * 70,
        ["b"] + ["a"] * 200 + ["c"],
        ["a", "b", "c"] * 30,
        ["c", "a", "b"] * 17 + ["z"],
        long_doc,
        long_doc[:9000] + generate_words(9, 7) + long_doc[9000:],
        *[generate_words(seed % 3, 300, vocabulary=2)[seed:] for seed in range(9)],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)]
    shared_text = " ".join(generate_words(10, 80))
    duplicates = [
        (70, shared_text),
        (70, shared_text),
        (70, f"{shared_text} more"),
        (None, shared_text),
        (3, rows[3][1]),
    ]
    return [
        *rows,
        (60, "\n\t ".join(passage)),
        *duplicates,
        *support.EDGE_CASE_DOCUMENTS,
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", max_size=80) | st.text("abcdef", max_size=80)),
    st.integers(1, 24),
)
def test_identical_windows_share_anchor_regardless_of_position(base_texts, window):
    texts = [*base_texts, *(f"fe{text[3:]}a" for text in base_texts)]
    anchors, window_count = {}, 0
    for batch in (texts, *([text] for text in texts)):
        for text_index, start, count, anchor, _ in zip(
            *get_anchored_spans([*map(" ".join, batch)], window)
        ):
            for pos in range(start, start + count):
                assert (
                    anchors.setdefault(batch[text_index][pos : pos + window], anchor)
                    == anchor
                )
                window_count += 1
    assert window_count == 2 * sum(max(0, len(text) - window + 1) for text in texts)


def test_anchored_segment_covers_many_windows():
    assert (
        len(get_anchored_spans([" ".join(generate_words(0, 20_000))], 50).name)
        < 20_000 / 15
    )
    assert len(get_anchored_spans(["over and " * 10_000], 50).name) == math.ceil(
        19_951 / 128
    )


@pytest.mark.parametrize("window", [50, 3])
def test_remove_repeated_passages_matches_reference(spark, request, window):
    if window == 3:
        request.getfixturevalue("as_if_large")
    rows = build_corpus()
    docs_df = support.add_conflicting_columns(
        create_documents_df(spark, rows), "removed", "n_words", "spans"
    )
    result = remove_repeated_passages(docs_df, window, keep_layout=False).collect()
    expected = [
        (
            doc_id,
            " ".join(kept_words),
            len(reference_split_words(text)),
            len(reference_split_words(text)) - len(kept_words),
        )
        for (doc_id, text), kept_words in zip(
            rows, reference_deduplicate_substrings(rows, window)
        )
    ]
    assert count_rows_by(result, "doc_id", "text", "n_words", "n_removed") == Counter(
        expected
    )
    support.assert_extra_columns_preserved(result)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a b c\n"), (2, "x\ty\n\na  b\nc \r\nz "), (3, "a b c"), (4, None)]
    result = (
        remove_repeated_passages(create_documents_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [" a b c\n", "x\ty\n\nz ", "", ""]
    assert [[tuple(span) for span in row.removed] for row in result] == [
        [],
        [(2, 5)],
        [(0, 3)],
        [],
    ]


def test_report_matches_reference_on_generated_documents(spark, small_dir):
    rows = support.read_stored_rows(small_dir, "documents", "doc_id", "text")
    digests = [
        hashlib.sha256(" ".join(words).encode()).hexdigest()
        for words in reference_deduplicate_substrings(rows, 50)
    ]
    report = queries.repeated_passage_report(spark, small_dir).collect()
    assert {r.doc_id: r.kept_sha256 for r in report} == {
        r[0]: d for r, d in zip(rows, digests)
    }
    assert any(0 < row.n_removed < row.n_words for row in report)
