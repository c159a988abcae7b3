"""Tests for the corpus pipeline, validating each stage's output against its own input."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from gramloom.llm.queries import read_table
from gramloom.sources.tables import save_table
from tests.llm import support


def create_data_dir(folder, small_dir, documents) -> str:
    pq.write_table(documents, folder / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/benchmark.parquet"), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_produces_expected_output(spark, small_dir, tmp_path):
    source = pq.read_table(f"{small_dir}/documents.parquet")
    edge_cases = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in support.EDGE_CASE_DOCUMENTS[:3]
    ]
    table = pa.concat_tables(
        [source, source[:2], pa.Table.from_pylist(edge_cases, source.schema)]
    )
    data_dir = create_data_dir(tmp_path, small_dir, table)
    docs_df = read_table(spark, data_dir, "documents")
    docs_df = support.add_conflicting_columns(
        docs_df, "score", "n_lines", "leaks", "others", "length"
    )
    columns, results = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = save_table(stage(spark, docs_df, data_dir), str(tmp_path / name))
        results.append(docs_df.collect())
    lang_filtered, line_deduped, doc_deduped, decontaminated = (
        [(r.doc_id, r.text) for r in rows] for rows in results[:4]
    )

    assert min(lang_filtered)[0] == 0 and len(lang_filtered) >= 0.98 * len(source)
    expected_lines = support.reference_deduplicate_lines(lang_filtered, 10)
    assert sorted(line_deduped) == sorted(
        (r[0], "\n".join(lines)) for r, lines in zip(lang_filtered, expected_lines)
    )
    assert sorted(line_deduped) != sorted(lang_filtered)
    assert all(row.n_chars == len(row.text) for row in results[1])
    component_ids = {
        component_id
        for _, _, component_id in support.reference_simhash_groups(line_deduped)
    }
    assert sorted(doc_deduped) == sorted(
        {row for row in line_deduped if row[0] in component_ids}
    )
    benchmark_items = [
        text.lower()
        for (text,) in support.read_stored_rows(data_dir, "benchmark", "text")
    ]
    assert set(decontaminated) == {
        r
        for r in doc_deduped
        if not any(item in r[1].lower() for item in benchmark_items)
    }
    assert len(decontaminated) < len(doc_deduped) < len(line_deduped)
    support.assert_extra_columns_preserved(results[3])
    assert sorted(row.doc_id for row in results[4] if row.piece == 0) == sorted(
        dict(decontaminated)
    )


@pytest.mark.parametrize("count, label", [(12, "lang"), (5, "cast(null as string)")])
def test_language_filter_keeps_clean_documents_with_few_or_no_labels(
    spark, small_dir, count, label
):
    docs_df = read_table(spark, small_dir, "documents").where(f"doc_id < {count}")
    labelled_df = docs_df.withColumn("lang", expr(label))
    assert (
        corpus_pipeline.keep_known_languages(spark, labelled_df, small_dir).count()
        == count
    )


def test_empty_input_produces_no_sequences(spark, small_dir, tmp_path):
    data_dir = create_data_dir(
        tmp_path, small_dir, pq.read_table(f"{small_dir}/documents.parquet")[:0]
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_resume_skips_completed_stages(spark, small_dir, tmp_path, monkeypatch):
    def run_pipeline(first_filter, second_filter, **options):
        stages = [
            ("first", lambda _, df, __: df.where(first_filter)),
            ("second", lambda _, df, __: df.where(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result_df = corpus_pipeline.run(spark, small_dir, str(tmp_path), **options)
        return sorted(row.doc_id for row in result_df.collect())

    assert run_pipeline("doc_id < 4", "doc_id = 0") == [0]
    (tmp_path / "second" / "_SUCCESS").unlink()
    with pytest.raises(FileExistsError):
        run_pipeline("false", "false")
    assert run_pipeline("false", "doc_id > 1", resume=True) == [2, 3]
    assert run_pipeline("false", "false", resume=True) == [2, 3]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "first",
        "second",
        "second.retry-1",
    ]
