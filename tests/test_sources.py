"""Tests for readers, writers and scratch storage."""

from __future__ import annotations

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gramloom.operators.model import cast_probability_to_float, score_counts
from gramloom.operators.statistics import compute_trigram_stats
from gramloom.plans.inputs import Inputs
from gramloom.sources import corpus, layouts, scratch, sizing, tables, tsv
from gramloom.sources.tables import create_literal_table
from tests.support import list_part_files, collect_sorted_rows


def test_sequencefiles_use_long_keys_and_round_trip_values(spark, tmp_path):
    # A short value after a long one detects stale bytes in the reader's reused buffer.
    values = ["אב גד " * 500, "x", "", "two\nlines\r", "🙂\ttab"]
    records = create_literal_table(
        spark, enumerate(values), "record_key int, line string"
    ).coalesce(1)
    corpus.write_sequencefiles(records, str(tmp_path / "out"))
    header = list_part_files(tmp_path / "out")[0].read_bytes()[:80]
    assert b"io.LongWritable" in header and b"io.Text" in header
    actual = corpus.read_sequencefile_corpus(spark, str(tmp_path / "out"))
    assert [row.line for row in actual.collect()] == values


def test_reads_compressed_corpora(spark, tmp_path):
    pair_rdd = spark.sparkContext.parallelize([(2**40, "אב גד")], 1)
    pair_rdd.saveAsSequenceFile(
        str(tmp_path / "seq"), "org.apache.hadoop.io.compress.DefaultCodec"
    )
    (tmp_path / "text.gz").write_bytes(gzip.compress("אב\r\nגד\rדה\n".encode()))
    assert collect_sorted_rows(
        corpus.read_sequencefile_corpus(spark, str(tmp_path / "seq"))
    ) == [("אב גד",)]
    lines = corpus.read_text_corpus(spark, str(tmp_path / "text.gz"))
    assert collect_sorted_rows(lines) == [("אב",), ("גד",), ("דה",)]


def test_tsv_round_trip_is_lossless(spark, tmp_path, small_dir):
    counts = scratch.materialize_by_order(Inputs(spark, small_dir).corpus_counts())
    cases = [
        (counts, layouts.COUNTS, tsv.read_ngram_counts),
        (compute_trigram_stats(counts), layouts.STATS, tsv.read_trigram_stats),
        (
            cast_probability_to_float(score_counts(counts)),
            layouts.MODEL,
            tsv.read_model,
        ),
    ]
    for df, layout, reader in cases:
        tsv.write_tsv(df, str(tmp_path / layout.name), layout)
        assert collect_sorted_rows(
            reader(spark, str(tmp_path / layout.name))
        ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    ("name", "layout"),
    [
        ("count_lines", layouts.COUNTS),
        ("stat_lines", layouts.STATS),
        ("model_lines", layouts.MODEL),
        ("ngram_records", layouts.RECORDS),
    ],
)
def test_parsed_and_malformed_counts_sum_to_input_count(spark, odd_dir, name, layout):
    lines = Inputs(spark, odd_dir).table(name)
    parsed_count = layout.parse(lines).count()
    malformed_count = layout.malformed(lines).count()
    assert (
        parsed_count
        and malformed_count
        and parsed_count + malformed_count == lines.count()
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_path = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_path.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert outer_df.count() == 3


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_sort_for_write_caps_partitions_at_max_ordered_files(
    spark, many_files, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_ORDERED_FILES", 2)
    partitions = (
        tables.sort_for_write(spark.range(99, -1, -1), "id").rdd.glom().collect()
    )
    assert len(partitions) == 2
    assert [row.id for partition in partitions for row in partition] == list(range(100))


def test_materialize_is_noop_for_file_scan(spark):
    scan = scratch.materialize(spark.range(3)).where("id > 0")
    assert scratch.materialize(scan) is scan


def test_fits_broadcast_trusts_only_file_scan_sizes(spark):
    scan = scratch.materialize(spark.range(3))
    assert sizing.fits_broadcast(scan)
    assert not sizing.fits_broadcast(scan.selectExpr("explode(sequence(1, 100000000))"))


def test_rebalance_scan_repartitions_single_row_group(spark, medium_dir):
    scan = Inputs(spark, medium_dir).table("documents")
    min_partitions = min(2, spark.sparkContext.defaultParallelism)
    assert sizing.rebalance_scan(scan).rdd.getNumPartitions() >= min_partitions
