"""Tests for table updates with duplicate, out-of-order and interrupted batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from gramloom import WordRule
from gramloom.jobs import updates
from gramloom.operators.counts import ngram_counts, with_ngram_text
from gramloom.plans.inputs import Inputs
from gramloom.plans.upkeep import UPSERT_NGRAM_RECORDS_SQL
from gramloom.sources import files, layouts
from gramloom.sources.store import Store, Table
from gramloom.sources.tables import create_literal_table
from gramloom.streaming.replay import split_by_arrival
from tests.support import (
    assert_same_rows,
    create_lines_df,
    run_duckdb_query,
    collect_sorted_rows,
    create_words_df,
    write_lines,
)

WORD_RULE = WordRule()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), max_parts=2)


def assert_counts(store, *lines):
    expected = ngram_counts(create_words_df(store.spark, *lines))
    assert collect_sorted_rows(store.read(updates.COUNTS)) == collect_sorted_rows(
        expected
    )


def test_add_text_is_idempotent_after_compaction(spark, store):
    lines = ["a b c", "a b", "c", "b c d"]
    for index, line in enumerate(lines):
        assert updates.add_text(
            store, f"text-{index}", create_lines_df(spark, line), WORD_RULE
        )
    assert not updates.add_text(
        store, "text-0", create_lines_df(spark, lines[0]), WORD_RULE
    )
    assert_counts(store, *lines)
    assert (
        len(
            {path.rsplit("/", 1)[0] for path in store.read(updates.COUNTS).inputFiles()}
        )
        == 2
    )
    assert len(store.superseded_folders(updates.COUNTS)) == 3
    assert store.last_batch() == "text-3"
    assert not store.has_batch("3")


def test_compaction_does_not_rewrite_large_part(spark, store):
    table = Table("numbers", "id bigint", order="id")
    store.commit("large", add={table: spark.range(50_000)})
    large_part_files = set(store.read(table).inputFiles())
    for index in range(5):
        store.commit(f"small-{index}", add={table: spark.range(1)})
    assert large_part_files < set(store.read(table).inputFiles())
    assert store.read(table).count() == 50_005
    assert Store(spark, store.root).last_batch() == "small-4"


def test_retention_expires_only_parts_from_current_writer(spark, store):
    table = Table("numbers", "id bigint")
    store.commit("inherited", replace={table: spark.range(9)})
    reopened_store = Store(spark, store.root, kept_batches=1)
    for num_rows in range(4):
        reopened_store.commit(f"own-{num_rows}", replace={table: spark.range(num_rows)})
    assert len(reopened_store.superseded_folders(table)) == 2
    row_counts = [
        reopened_store.read(table, batch).count()
        for batch in ("inherited", "own-2", None)
    ]
    assert row_counts == [9, 2, 3]


def test_retracting_uncounted_lines_raises_and_leaves_store_unchanged(spark, store):
    corpus = create_literal_table(
        spark, [(1, "a b"), (1, "a")], "book_id bigint, line string"
    )
    updates.add_text(store, "part", corpus.where("line = 'a'"), WORD_RULE)
    with pytest.raises(ValueError, match="not all counted"):
        updates.retract_books(store, corpus, corpus, WORD_RULE)
    with pytest.raises(ValueError, match="once_per_id"):
        updates.add_text(store, "other", corpus, WORD_RULE, once_per_id=True)
    assert_counts(store, "a")
    assert store.read(updates.RETRACTED_BOOKS).isEmpty()


def test_interrupted_merge_leaves_previous_version_readable(spark, store, monkeypatch):
    def fail_on_manifest(session, folder, *args, original_publish=files.publish_note):
        if folder.endswith("manifests"):
            raise RuntimeError("stopped")
        original_publish(session, folder, *args)

    updates.add_text(store, "first", create_lines_df(spark, "a b"), WORD_RULE)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(files, "publish_note", fail_on_manifest)
        updates.add_text(store, "second", create_lines_df(spark, "a c"), WORD_RULE)
    assert_counts(store, "a b")
    assert store.commit("between")
    assert updates.add_text(store, "second", create_lines_df(spark, "a c"), WORD_RULE)
    assert_counts(store, "a b", "a c")


def test_rejects_legacy_manifest_format(store, tmp_path):
    write_lines(tmp_path / "store" / "manifests" / "0000000001-first.json", "{}")
    with pytest.raises(ValueError, match="0.1"):
        store.read(updates.COUNTS)


def test_rejects_unknown_and_invalid_batch_names(store):
    with pytest.raises(KeyError):
        store.read(updates.COUNTS, as_of="never")
    with pytest.raises(ValueError):
        store.commit("../*")


def test_retraction_deletes_zero_count_ngrams_and_is_idempotent_per_book(spark, store):
    rows = [(1, "a b c"), (2, "a b d"), (3, "a e"), (None, "a")]
    corpus = create_literal_table(spark, rows, "book_id bigint, line string")
    updates.add_text(store, "corpus", corpus, WORD_RULE)
    assert updates.retract_books(store, corpus, corpus.where("book_id = 2"), WORD_RULE)
    assert_counts(store, "a b c", "a e", "a")
    assert "d" not in {
        row.ngram for row in with_ngram_text(store.read(updates.COUNTS)).collect()
    }
    assert not updates.retract_books(
        store, corpus, corpus.where("book_id = 2"), WORD_RULE
    )
    assert updates.retract_books(store, corpus, corpus.where("book_id >= 2"), WORD_RULE)
    assert_counts(store, "a b c", "a")
    updates.add_text(
        store, "late", corpus.where("book_id IS DISTINCT FROM 1"), WORD_RULE
    )
    assert_counts(store, "a b c", "a", "a")


def test_upsert_is_independent_of_batching_and_order(spark, tmp_path, odd_dir):
    records = Inputs(spark, odd_dir).table("ngram_records")
    hashed_batches = [
        records.where(pmod(F.hash("line"), lit(3)) == k) for k in range(3)
    ]
    expected = run_duckdb_query(odd_dir, UPSERT_NGRAM_RECORDS_SQL)
    for name, batches in {
        "backwards": split_by_arrival(records)[::-1],
        "mixed": hashed_batches,
    }.items():
        store = Store(spark, str(tmp_path / name))
        for index, batch in enumerate(batches):
            updates.upsert_records(store, f"batch-{index}", batch)
        assert not updates.upsert_records(store, "batch-0", batches[0])
        quarantined = store.read(updates.MALFORMED_RECORDS)
        assert collect_sorted_rows(quarantined) == collect_sorted_rows(
            layouts.RECORDS.malformed(records)
        )
        updates.upsert_records(store, "redelivered", batches[-1])
        assert_same_rows(store.read(updates.RECORDS).toArrow(), expected)
