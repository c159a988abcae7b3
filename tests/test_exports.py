"""Test the files that plans export alongside their results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from gramloom.operators.model import cast_probability_to_float
from gramloom.plans.catalog import PLANS
from gramloom.plans.inputs import OUTPUT_SETTING, Inputs
from gramloom.sources import layouts, tsv
from tests.support import list_part_files, settings, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, odd_dir, many_files):
    with settings(spark, {OUTPUT_SETTING: str(tmp_path)}):
        yield lambda name: PLANS[name](spark, odd_dir)


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("top_suggestions", "suggestions"),
        ("prefix_completion_index", "completions"),
        ("encode_compact_model", "coded"),
    ],
)
def test_lookup_tables_are_sorted_by_key_across_part_files(run, tmp_path, name, folder):
    result_df = run(name)
    parts = [
        pq.read_table(path).to_pylist() for path in list_part_files(tmp_path / folder)
    ]
    assert len(parts) > 1
    assert [tuple(row.values()) for part in parts for row in part] == sorted(
        collect_sorted_rows(result_df)
    )


def test_pruned_model_is_exported_in_model_tsv_format(spark, run, tmp_path):
    expected = collect_sorted_rows(cast_probability_to_float(run("prune_model")))
    assert (
        expected
        and collect_sorted_rows(tsv.read_model(spark, str(tmp_path / "pruned")))
        == expected
    )


def test_weighted_model_quarantines_malformed_records(spark, run, tmp_path, odd_dir):
    run("frequency_weighted_model")
    malformed = collect_sorted_rows(
        layouts.RECORDS.malformed(Inputs(spark, odd_dir).table("ngram_records"))
    )
    assert (
        malformed
        and collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine")))
        == malformed
    )
