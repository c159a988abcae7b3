"""Test the file-based batch jobs. All malformed lines in this module are synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from gramloom import ANY_CHARACTER, HEBREW, WordRule
from gramloom.jobs import build, loads, stages
from gramloom.operators.counts import COUNT_SCHEMA
from gramloom.plans import builds
from gramloom.plans.inputs import Inputs
from gramloom.sources import corpus, layouts, tsv
from gramloom.sources.tables import create_literal_table
from tests.support import (
    read_folder_lines,
    create_model_df,
    list_part_files,
    settings,
    snapshot_folder,
    collect_sorted_rows,
    write_lines,
)

# A toy corpus and the expected output lines of each stage.
TOY_CORPUS = ["w1 w2 w3 w1 w2 w3", "w2 w2", "w1 w1 w3", "w1", "w3"]
TOY_STAGES = {
    "counts": [
        "\t13",
        "w1\t5",
        "w1 w1\t1",
        "w1 w1 w3\t1",
        "w1 w2\t2",
        "w1 w2 w3\t2",
        "w1 w3\t1",
        "w2\t4",
        "w2 w2\t1",
        "w2 w3\t2",
        "w2 w3 w1\t1",
        "w3\t4",
        "w3 w1\t1",
        "w3 w1 w2\t1",
    ],
    "numerators": [
        "w1 w1 w3\t4 1 1 0 0 0",
        "w1 w2 w3\t4 2 2 0 0 0",
        "w2 w3 w1\t5 1 1 0 0 0",
        "w3 w1 w2\t4 2 1 0 0 0",
    ],
    "denominators": [
        "w1 w1 w3\t0 0 0 13 5 1",
        "w1 w2 w3\t0 0 0 13 4 2",
        "w2 w3 w1\t0 0 0 13 4 2",
        "w3 w1 w2\t0 0 0 13 5 1",
    ],
    "probabilities": [
        "w1 w1 w3\t0.71779764",
        "w1 w2 w3\t0.8186083",
        "w2 w3 w1\t0.42573166",
        "w3 w1 w2\t0.7661509",
    ],
}
TOY_PREDICTIONS = TOY_STAGES["probabilities"]
TOY_HALVES = TOY_STAGES["numerators"] + TOY_STAGES["denominators"]

FOLDER_JOBS = [
    (stages.attach_numerators, TOY_STAGES["counts"]),
    (stages.attach_denominators, TOY_STAGES["counts"]),
    (stages.compute_probabilities, TOY_HALVES),
    (stages.arrange_predictions, TOY_PREDICTIONS),
    (loads.load_counts, TOY_STAGES["counts"]),
    (loads.merge_count_shards, TOY_STAGES["counts"]),
    (loads.load_statistics, TOY_HALVES),
    (loads.load_model, TOY_PREDICTIONS),
]


@pytest.fixture
def toy_text(tmp_path):
    return write_lines(tmp_path / "toy.txt", *TOY_CORPUS)


@pytest.fixture
def toy_counts(tmp_path):
    return write_lines(tmp_path / "counts.txt", *TOY_STAGES["counts"])


def failing(*args, **kwargs):
    raise RuntimeError("stage failed")


def test_full_build_writes_every_stage(spark, tmp_path):
    records_df = create_literal_table(
        spark, enumerate(TOY_CORPUS), "record_key bigint, line string"
    )
    corpus.write_sequencefiles(records_df, str(tmp_path / "in"))
    predictions_path = build.build_knowledge_base(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), ANY_CHARACTER, stop_words=()
    )
    for stage, lines in TOY_STAGES.items():
        assert sorted(read_folder_lines(tmp_path / "out" / stage)) == lines
    assert read_folder_lines(predictions_path) == TOY_PREDICTIONS


def test_running_stages_individually_matches_full_build(spark, tmp_path, toy_text):
    paths = {name: str(tmp_path / name) for name in [*TOY_STAGES, "predictions"]}
    stages.count_ngrams(
        spark, toy_text, paths["counts"], WordRule(ANY_CHARACTER), "text"
    )
    stages.attach_numerators(spark, paths["counts"], paths["numerators"], tsv.STRICT)
    stages.attach_denominators(
        spark, paths["counts"], paths["denominators"], tsv.STRICT
    )
    stats_paths = [paths["numerators"], paths["denominators"]]
    stages.compute_probabilities(spark, stats_paths, paths["probabilities"], tsv.STRICT)
    stages.arrange_predictions(
        spark, paths["probabilities"], paths["predictions"], tsv.STRICT
    )
    for stage, lines in TOY_STAGES.items():
        assert sorted(read_folder_lines(paths[stage])) == lines
    assert read_folder_lines(paths["predictions"]) == TOY_PREDICTIONS


def test_record_is_counted_once_regardless_of_frequency_field(spark, tmp_path):
    record = (2**40, "עץ גן\t1990\t7\t5\t3")
    records_df = create_literal_table(spark, [record], "record_key bigint, line string")
    corpus.write_sequencefiles(records_df, str(tmp_path / "in"))
    stages.count_ngrams(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), WordRule(HEBREW)
    )
    assert sorted(read_folder_lines(tmp_path / "out")) == [
        "\t2",
        "גן\t1",
        "עץ\t1",
        "עץ גן\t1",
    ]


def test_predictions_are_sorted_across_part_files(
    spark, tmp_path, small_dir, many_files
):
    input_path = Inputs(spark, small_dir).as_text_files("corpus_lines")
    output = tmp_path / "out"
    build.build_knowledge_base(
        spark, input_path, str(output), HEBREW, (), "text", keep_stages=False
    )
    assert sorted(path.name for path in output.iterdir()) == ["counts", "predictions"]
    assert len(list_part_files(output / "predictions")) > 1
    rows = [line.split() for line in read_folder_lines(output / "predictions")]
    assert rows == sorted(
        rows, key=lambda row: (row[0], row[1], -float(row[3]), row[2])
    )


def test_stage_failure_aborts_build_and_allows_resume(
    spark, tmp_path, toy_text, monkeypatch
):
    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stage failed"
    ):
        patch.setattr(stages, "write_half", failing)
        build.build_knowledge_base(
            spark, toy_text, str(output), ANY_CHARACTER, (), "text"
        )
    assert [path.name for path in output.iterdir()] == ["counts"]
    predictions_path = build.resume_build(spark, str(output / "counts"), str(output))
    assert read_folder_lines(predictions_path) == TOY_PREDICTIONS


def test_resume_keeps_completed_stages_and_ignores_partial_output(
    spark, tmp_path, toy_counts, monkeypatch
):
    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stage failed"
    ):
        patch.setattr(build.statistics, "denominators", failing)
        build.resume_build(spark, toy_counts, str(output))
    write_lines(output / "denominators" / "part-0.txt", "w1 w2 w3\t0 0 0 999 999 999")
    write_lines(output / "predictions" / "part-0.txt", "left over line\t0.5")
    snapshot_before = snapshot_folder(output)

    predictions_path = build.resume_build(spark, toy_counts, str(output))
    assert Path(predictions_path).name == "predictions.retry-1"
    assert read_folder_lines(predictions_path) == TOY_PREDICTIONS
    snapshot_after = snapshot_folder(output)
    assert snapshot_before.items() <= snapshot_after.items()

    assert build.resume_build(spark, toy_counts, str(output)) == predictions_path
    assert snapshot_folder(output) == snapshot_after


@pytest.mark.parametrize(
    "job", [job for job, _ in FOLDER_JOBS] + [build.build_knowledge_base]
)
def test_job_rejects_existing_output_folder(spark, tmp_path, toy_counts, job):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        job(spark, toy_counts, str(tmp_path / "out"))
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["counts.txt", "out"]


def test_count_ngrams_rejects_existing_output_folder(spark, tmp_path, toy_text):
    with pytest.raises(FileExistsError):
        stages.count_ngrams(spark, toy_text, str(tmp_path), WordRule(), "text")


@pytest.mark.parametrize(("job", "lines"), FOLDER_JOBS)
def test_malformed_lines_are_quarantined_or_fail_in_strict_mode(
    spark, tmp_path, job, lines
):
    source = write_lines(tmp_path / "in.txt", *lines, "no tab here", "a b c\tNaN")
    output = str(tmp_path / "out")
    with pytest.raises(tsv.MalformedLineError, match="in.txt"):
        job(spark, source, output, tsv.STRICT)
    assert [path.name for path in tmp_path.iterdir()] == ["in.txt"]

    job(spark, source, output)
    quarantined = spark.read.parquet(f"{output}.quarantine").collect()
    assert sorted(row.line for row in quarantined) == ["a b c\tNaN", "no tab here"]
    assert all(row.file_name.endswith("in.txt") for row in quarantined)


def test_zero_denominator_trigrams_go_to_unscored_output(spark, tmp_path):
    source = write_lines(tmp_path / "in.txt", *TOY_HALVES, "a b c\t3 2 1 0 0 0")
    stages.compute_probabilities(spark, source, str(tmp_path / "out"))
    assert sorted(read_folder_lines(tmp_path / "out")) == TOY_PREDICTIONS
    assert read_folder_lines(tmp_path / "out.unscored") == ["a b c\t3 2 1 0 0 0"]


def test_max_digits_allows_totals_over_twelve_digits(spark, tmp_path):
    source = write_lines(
        tmp_path / "in.txt", "\t20000000000000", "b\t3", "a b\t2", "a b c\t1"
    )
    stages.attach_denominators(
        spark, source, str(tmp_path / "out"), tsv.BadLinePolicy(max_digits=15)
    )
    assert read_folder_lines(tmp_path / "out") == ["a b c\t0 0 0 20000000000000 3 2"]


def write_custom_counts(spark, folder, total: int) -> str:
    rows = [(0, None, None, None, total), (3, "a", "b", "c", 1)]
    rows += [(1, word, None, None, 3) for word in "bc"] + [
        (2, *bigram, None, 2) for bigram in ("ab", "bc")
    ]
    tsv.write_tsv(
        create_literal_table(spark, rows, COUNT_SCHEMA), str(folder), layouts.COUNTS
    )
    return str(folder)


@pytest.mark.parametrize("total", [20_000_000_000_000, 2**63 - 1])
def test_large_library_written_counts_pass_through_every_stage(spark, tmp_path, total):
    counts_path = write_custom_counts(spark, tmp_path / "counts", total)
    stats_paths = [str(tmp_path / "numerators"), str(tmp_path / "denominators")]
    stages.attach_numerators(spark, counts_path, stats_paths[0])
    stages.attach_denominators(spark, counts_path, stats_paths[1])
    assert read_folder_lines(stats_paths[1]) == [f"a b c\t0 0 0 {total} 3 2"]
    assert (
        loads.load_statistics(spark, stats_paths, str(tmp_path / "table")).first().c0
        == total
    )
    stages.compute_probabilities(spark, stats_paths, str(tmp_path / "scored"))
    (line,) = read_folder_lines(tmp_path / "scored")
    assert read_folder_lines(
        build.resume_build(spark, counts_path, str(tmp_path / "resumed"))
    ) == [line]


def test_digit_limit_applies_to_external_counts_but_not_merged_sums(spark, tmp_path):
    large_shard = write_lines(
        tmp_path / "large.txt", "x\t600000000000", "x\t600000000000"
    )
    later_shard = write_lines(tmp_path / "later.txt", "x\t5", "x\t1200000000000")
    loads.merge_count_shards(spark, large_shard, str(tmp_path / "first"))
    loads.merge_count_shards(
        spark, [str(tmp_path / "first"), later_shard], str(tmp_path / "second")
    )
    assert read_folder_lines(tmp_path / "second") == ["x\t1200000000005"]
    (quarantined,) = spark.read.parquet(str(tmp_path / "second.quarantine")).collect()
    assert quarantined.file_name.endswith("later.txt")


def test_corrupt_library_written_file_fails_job(spark, tmp_path):
    source = write_lines(tmp_path / f"{tsv.OWN_FILE_PREFIX}-0.txt", "x\t5", "cut off")
    with pytest.raises(Exception, match="damaged count file"):
        loads.merge_count_shards(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_retried_stage_writes_rejected_lines_once_per_attempt(
    spark, tmp_path, monkeypatch
):
    source = write_lines(tmp_path / "in.txt", *TOY_HALVES, "a b c\t3 2 1 0 0 0", "junk")
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stage failed"
    ):
        patch.setattr(stages, "trigram_probability", failing)
        stages.compute_probabilities(spark, source, output)
    stages.compute_probabilities(spark, source, output)
    assert sorted(read_folder_lines(output)) == TOY_PREDICTIONS
    for retry_suffix in ("", ".retry-1"):
        assert spark.read.parquet(f"{output}.quarantine{retry_suffix}").count() == 1
        assert read_folder_lines(f"{output}.unscored{retry_suffix}") == [
            "a b c\t3 2 1 0 0 0"
        ]


def test_build_requires_stop_words_or_explicit_opt_out(spark, tmp_path, toy_text):
    with pytest.raises(ValueError, match="stop list"):
        build.build_knowledge_base(
            spark, toy_text, str(tmp_path / "out"), input_format="text"
        )


@pytest.mark.parametrize(
    "plan",
    [
        builds.build_knowledge_base,
        builds.build_knowledge_base_from_text,
        builds.resume_build_from_counts,
        builds.arrange_predictions,
    ],
)
def test_full_model_is_range_partitioned_once(
    spark, odd_dir, as_if_large, monkeypatch, plan
):
    rows_by_shuffle = {}

    def record_shuffles(df):
        physical_plan = df._jdf.queryExecution().executedPlan().toString()
        for shuffle in re.findall(r"Exchange rangepartitioning\(.*?\)", physical_plan):
            rows_by_shuffle[shuffle] = df.count()

    def spy_on_write(write):
        def wrapper(writer, *args, **options):
            record_shuffles(writer._df)
            return write(writer, *args, **options)

        return wrapper

    for sink in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, sink, spy_on_write(getattr(DataFrameWriter, sink))
        )
    record_shuffles(result_df := plan(spark, odd_dir))
    # Only the rows of hot (skewed) contexts may be range-partitioned before the full shuffle.
    *hot_row_counts, full_row_count = sorted(rows_by_shuffle.values())
    assert (
        len(hot_row_counts) <= 1
        and sum(hot_row_counts) < full_row_count == result_df.count()
    )


def test_hot_context_spans_multiple_sorted_files(
    spark, tmp_path, as_if_large, many_files
):
    model = {f"a b w{n:03}": (300 - n) / 512 for n in range(300)} | {
        "a a z": 0.5,
        "z z z": 0.5,
    }
    text_path = str(tmp_path / "text")
    table_path = str(tmp_path / "table")
    stages.write_predictions(create_model_df(spark, model), text_path, table_path)
    assert sum("a b " in path.read_text() for path in list_part_files(text_path)) > 1
    assert [line.split("\t")[0] for line in read_folder_lines(text_path)] == sorted(
        model
    )
    ranks = [row.place for row in sorted(spark.read.parquet(table_path).collect())]
    assert ranks == [1, *range(1, 301), 1]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_rows = sorted(tsv.read_numbered_scores(spark, text_path).collect())
    assert [(row[0], " ".join(row[1:4])) for row in numbered_rows] == list(
        enumerate(sorted(model), 1)
    )


def test_shard_merge_is_independent_of_order_and_grouping(spark, tmp_path):
    shards = {"a": ["\t2", "x\t2"], "b": ["\t1", "x\t1", "x\t1"], "c": ["y\t4"]}
    for name, lines in shards.items():
        write_lines(tmp_path / name / "part-0", *lines)
    a, b, c, ab, incremental, single_pass = (
        str(tmp_path / name) for name in "a b c ab ab_c abc".split()
    )
    merged_df = loads.merge_count_shards(spark, [c, b, a], single_pass)
    loads.merge_count_shards(spark, [a, b], ab)
    loads.merge_count_shards(spark, [ab, c], incremental)
    for output in (single_pass, incremental):
        assert sorted(read_folder_lines(output)) == ["\t3", "x\t4", "y\t4"]
    assert {row.w1: row.shards for row in merged_df.collect()} == {
        None: 2,
        "x": 2,
        "y": 1,
    }


def test_loaded_counts_are_partitioned_by_ngram_order(spark, tmp_path, toy_counts):
    loads.load_counts(spark, toy_counts, str(tmp_path / "out"))
    unigrams_df = spark.read.parquet(str(tmp_path / "out" / "n=1"))
    assert collect_sorted_rows(unigrams_df.select("w1", "cnt")) == [
        ("w1", 5),
        ("w2", 4),
        ("w3", 4),
    ]


def test_per_group_models_are_partitioned_by_language(spark, tmp_path):
    lines_df = create_literal_table(
        spark, [("en", "a b c"), ("fr", "d e f")], "lang string, line string"
    )
    build.build_model_per_group(lines_df, str(tmp_path / "out"), WordRule(), "lang")
    french_df = spark.read.parquet(str(tmp_path / "out" / "lang=fr"))
    assert collect_sorted_rows(french_df.drop("p")) == [("d", "e", "f")]


def test_model_table_is_sorted_across_part_files(
    spark, tmp_path, small_dir, many_files
):
    inputs = Inputs(spark, small_dir)
    build.build_model_table(
        inputs.table("corpus_lines"), str(tmp_path / "out"), inputs.rule
    )
    parts = [
        spark.read.parquet(str(path)).collect()
        for path in list_part_files(tmp_path / "out")
    ]
    keys = [(row.w1, row.w2, row.place) for part in parts for row in part]
    assert len(parts) > 1
    assert keys == sorted(keys)
