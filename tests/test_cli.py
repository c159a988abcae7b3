"""Test the command-line interface."""

from __future__ import annotations

import pytest

from gramloom import cli
from gramloom.plans.catalog import PLANS
from gramloom.sources.store import Store
from gramloom.sources.tables import SCHEMAS, create_literal_table
from gramloom.streaming.requests import HOURLY_HITS
from tests.odd_tables import START_TIME
from tests.support import read_folder_lines, collect_sorted_rows, write_lines


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


def test_build_matches_count_then_resume(run, tmp_path):
    text_path = write_lines(
        tmp_path / "text.txt", "the cat sat on the mat", "A cat sat down"
    )
    stop_words_path = write_lines(tmp_path / "stop.txt", "the", "on")
    options = [
        "--input",
        text_path,
        "--format",
        "text",
        "--alphabet",
        "a-z",
        "--stop-words",
        stop_words_path,
    ]
    run("build", *options, "--output", tmp_path / "whole")
    run("count", *options, "--output", tmp_path / "counts")
    run(
        "resume",
        "--input",
        tmp_path / "counts",
        "--output",
        tmp_path / "resumed",
        "--strict",
    )
    lines = read_folder_lines(tmp_path / "whole" / "predictions")
    assert [line.split("\t")[0] for line in lines] == ["cat sat down", "cat sat mat"]
    assert read_folder_lines(tmp_path / "resumed" / "predictions") == lines


@pytest.mark.parametrize("command", ["build", "count", "backoff-models"])
def test_command_requires_stop_words_or_explicit_opt_out(
    run, tmp_path, capsys, command
):
    with pytest.raises(SystemExit):
        run(command, "--input", tmp_path, "--output", tmp_path / "out")
    assert "--no-stop-words is required" in capsys.readouterr().err


def test_merge_models_applies_given_weights(spark, run, tmp_path):
    lines_df = create_literal_table(
        spark, [("x", "a"), ("y", "b")], "genre string, line string"
    )
    lines_df.write.parquet(str(tmp_path / "in"))
    tokenizer_args = ["--alphabet", "letters", "--no-stop-words"]
    run(
        "backoff-models",
        "--input",
        tmp_path / "in",
        "--output",
        tmp_path / "models",
        *tokenizer_args,
    )
    weight_args = ["--weights", "x=1", "y=9"]
    run(
        "merge-models",
        "--models",
        tmp_path / "models",
        "--output",
        tmp_path / "arpa",
        *weight_args,
    )
    assert "-1.0\ta" in read_folder_lines(tmp_path / "arpa")


def test_strict_mode_fails_on_malformed_line(run, tmp_path):
    model_path = write_lines(tmp_path / "model.txt", "not a model line")
    with pytest.raises(SystemExit, match="malformed model line"):
        run("arrange", "--input", model_path, "--output", tmp_path / "out", "--strict")


def test_stream_hit_rate_scores_requests_against_model_files(spark, run, tmp_path):
    # The request is synthetic test data.
    rows = [(1, 1, START_TIME, START_TIME, "so the cat", "s", "sat")]
    create_literal_table(spark, rows, SCHEMAS["prediction_requests"]).write.parquet(
        str(tmp_path / "in")
    )
    model_path = write_lines(tmp_path / "model.txt", "the cat sat\t0.5")
    path_args = [
        "--inbox",
        tmp_path / "in",
        "--model",
        model_path,
        "--output",
        tmp_path / "out",
    ]
    run("stream-hit-rate", *path_args, "--alphabet", "letters", "--no-stop-words")
    hourly_hits_df = Store(spark, str(tmp_path / "out" / "tables")).read(HOURLY_HITS)
    assert collect_sorted_rows(hourly_hits_df.drop("hour_start")) == [(1, 1, 1)]


def test_run_writes_plan_exports_alongside_result(spark, run, tmp_path, odd_dir):
    run("run", "encode_compact_model", "--data", odd_dir, "--output", tmp_path / "out")
    result_df, encoded_df, dictionary_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("result", "coded", "dictionary")
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(encoded_df)
    words_by_id = {row.word_id: row.word for row in dictionary_df.collect()}
    decoded = {
        tuple(words_by_id[word_id] for word_id in row[:3])
        for row in encoded_df.collect()
    }
    assert decoded == {row[:3] for row in PLANS["read_model"](spark, odd_dir).collect()}


def test_plans_command_lists_every_plan(run, capsys):
    run("plans")
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(PLANS)
