"""Tests for dropping common lines, checked against a pure-Python reference implementation."""

from __future__ import annotations

from collections import Counter

from gramloom.llm.lines import drop_common_lines, build_keep_bitmaps
from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    reference_deduplicate_lines,
    count_rows_by,
)
from tests.support import measure_shuffle_rows


def build_corpus():
    long_text = "\n".join(
        "Menu" if i % 997 in (0, 63, 64) else f"line {i}" for i in range(20_000)
    )
    return [
        (1, "Menu\nfirst\n\ntwice\ntwice\ntwice"),
        (2, " \x0bMENU\t\r\nÉté\n\n"),
        (3, "menu"),
        (4, "\nété\nmenu\u00a0\nÉTé"),
        (5, "Été\npair\nMenu"),
        (5, "Été\npair\nMenu"),
        (6, "pair\n "),
        (6, "other text\nmenu"),
        (7, long_text),
        (None, "x\nmenu\ny"),
        *support.EDGE_CASE_DOCUMENTS,
    ]


def test_drops_common_lines_from_all_documents(spark, as_if_large):
    rows = build_corpus()
    docs = support.add_conflicting_columns(
        create_documents_df(spark, rows), "n_lines", "n_dropped", "keep"
    )
    result = drop_common_lines(docs, min_documents=3).collect()
    expected = []
    for (doc_id, text), kept_lines in zip(rows, reference_deduplicate_lines(rows, 3)):
        line_count = (text or "").count("\n") + 1
        expected.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                line_count,
                line_count - len(kept_lines),
            )
        )
    assert count_rows_by(result, "doc_id", "text", "n_lines", "n_dropped") == Counter(
        expected
    )
    assert (4, "\nété\nmenu\u00a0", 4, 1) in expected
    support.assert_extra_columns_preserved(result)


def test_keep_first_retains_first_occurrence(spark):
    docs = create_documents_df(spark, [(2, "a\nb"), (1, "c\nA\na"), (3, "b\nd")])
    result = drop_common_lines(docs, min_documents=2, keep_first=True)
    assert {row.doc_id: row.text for row in result.collect()} == {
        1: "c\nA",
        2: "b",
        3: "d",
    }


def test_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    long_text = "\n".join("same" if i in (130, 1000) else str(i) for i in range(5000))
    bitmaps = build_keep_bitmaps(
        create_documents_df(spark, [(1, long_text), (2, "same"), (3, "own")]),
        min_documents=2,
    )
    actual = {row.doc: [tuple(word) for word in row.keep] for row in bitmaps.collect()}
    assert actual == {1: [(2, ~(1 << 2)), (12, ~(1 << 40))], 2: [(0, ~1)]}


def test_shuffles_only_documents_with_dropped_lines(spark, either_size):
    rows = [(i, f"line {i}" + "\nmenu" * (i % 10 == 0)) for i in range(1000)]
    result = drop_common_lines(create_documents_df(spark, rows))
    assert 100 <= max(measure_shuffle_rows(result), default=0) < 200
    expected = Counter((i, f"line {i}", int(i % 10 == 0)) for i in range(1000))
    assert count_rows_by(result.collect(), "doc_id", "text", "n_dropped") == expected


def test_preserves_all_rows_when_no_line_is_common(spark, either_size):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "c"), (2, None)]
    result = drop_common_lines(create_documents_df(spark, rows)).collect()
    assert count_rows_by(result, "doc_id", "text", "n_dropped") == Counter(
        (*row, 0) for row in rows
    )
