"""Tests for how closed phrase mining scales with input size."""

from __future__ import annotations

from gramloom.operators.phrases import find_closed_phrases
from gramloom.sources import sizing
from gramloom.sources.scratch import materialize
from tests.support import stored_tables, collect_sorted_rows, create_words_df


def test_task_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 8 << 10)

    def measure_max_task_rows(num_phrases):
        texts = [" ".join(f"p{i}w{j}" for j in range(8)) for i in range(num_phrases)]
        words_df = materialize(create_words_df(spark, *(texts * 5)))
        with stored_tables(spark) as row_counts:
            assert set(collect_sorted_rows(find_closed_phrases(words_df))) == {
                (text, 8, 5) for text in texts
            }
        return max(map(max, row_counts))

    original_conf = spark.conf.getAll
    assert measure_max_task_rows(1600) < 2 * measure_max_task_rows(400)
    assert spark.conf.getAll == original_conf
