"""Tests for streaming jobs under restarts, crashes, late data and different batch sizes.

All requests are synthetic test data.
"""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gramloom import WordRule
from gramloom.jobs.updates import retract_books
from gramloom.operators import suggestions
from gramloom.plans import streams
from gramloom.plans.inputs import Inputs
from gramloom.sources.tables import SCHEMAS, create_literal_table
from gramloom.streaming import requests, sessions
from gramloom.streaming.corpus import CountStream, ModelRefreshStream
from gramloom.streaming.replay import replay
from tests.odd_tables import START_TIME
from tests.support import (
    assert_same_rows,
    create_model_df,
    run_duckdb_query,
    collect_sorted_rows,
)

WORD_RULE = WordRule()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the input directory and processes pending files."""

    def append_and_process(job, rows):
        input_dir = str(tmp_path / "inbox")
        create_literal_table(spark, rows, job.schema).write.mode("append").parquet(
            input_dir
        )
        job.catch_up(input_dir)

    return append_and_process


def make_request(request_id, user_id, minute, word, late_by=0):
    event_time = START_TIME + timedelta(minutes=minute)
    return (
        request_id,
        user_id,
        event_time,
        event_time + timedelta(minutes=late_by),
        "",
        "",
        word,
    )


def crash_on_commit(patch, job, after_writing=False):
    original_commit = job.store.commit

    def failing_commit(batch, **changes):
        if after_writing:
            original_commit(batch, **changes)
        raise RuntimeError("crash")

    patch.setattr(job.store, "commit", failing_commit)


@pytest.mark.parametrize("after_writing", [False, True])
def test_lines_are_counted_exactly_once_after_crash(
    spark, tmp_path, deliver, monkeypatch, after_writing
):
    def make_lines(*line_ids):
        return [(line_id, None, 1, "a", START_TIME) for line_id in line_ids]

    job = CountStream(spark, str(tmp_path / "job"), WORD_RULE)
    deliver(job, make_lines(1, 1, 2))
    assert {row.cnt for row in job.result().collect()} == {2}
    crash_on_commit(monkeypatch, job, after_writing=after_writing)
    with pytest.raises(StreamingQueryException, match="crash"):
        deliver(job, make_lines(2, 3))

    restarted_job = CountStream(spark, str(tmp_path / "job"), WORD_RULE)
    deliver(restarted_job, make_lines(1, 3, 4))
    assert {row.cnt for row in restarted_job.result().collect()} == {4}


def test_resuming_without_checkpoint_raises(spark, tmp_path, deliver):
    deliver(
        CountStream(spark, str(tmp_path / "job"), WORD_RULE),
        [(1, None, 1, "a", START_TIME)],
    )
    shutil.copytree(tmp_path / "job" / "tables", tmp_path / "copy" / "tables")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        CountStream(spark, str(tmp_path / "copy"), WORD_RULE).catch_up(
            str(tmp_path / "inbox")
        )


def test_running_query_processes_new_files(spark, tmp_path):
    job = CountStream(spark, str(tmp_path / "job"), WORD_RULE)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(str(input_dir), interval="100 milliseconds")
    try:
        for line_id in (1, 2):
            lines = create_literal_table(
                spark, [(line_id, None, 1, "a", START_TIME)], job.schema
            )
            lines.write.mode("append").parquet(str(input_dir))
            # The first call may return based on a file listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert {row.cnt for row in job.result().collect()} == {line_id}
    finally:
        query.stop()


def test_readers_see_previous_model_until_refresh_commits(
    spark, tmp_path, deliver, monkeypatch
):
    job = ModelRefreshStream(spark, str(tmp_path / "job"), WORD_RULE)
    deliver(job, [(1, "f", "a b c", START_TIME), (2, "f", "x y z", START_TIME)])
    published = collect_sorted_rows(job.result())
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        crash_on_commit(patch, job)
        deliver(job, [(3, "f", "a b d", START_TIME), (4, "f", "a b d", START_TIME)])
    assert collect_sorted_rows(job.result()) == published

    job.catch_up(str(tmp_path / "inbox"))
    refreshed = collect_sorted_rows(job.result())
    assert [row[:3] for row in refreshed] == [("a", "b", "d"), ("x", "y", "z")]
    assert refreshed[1][3] < published[1][3]


def test_new_word_is_confirmed_once_on_third_distinct_user(
    spark, tmp_path, deliver, monkeypatch
):
    known_words = create_literal_table(spark, [("old",)], SCHEMAS["stop_words"])
    job = requests.NewWordStream(spark, str(tmp_path / "job"), WORD_RULE, known_words)

    def get_confirmed_words():
        return [row.word for row in job.store.read(requests.CONFIRMED_WORDS).collect()]

    known_word_requests = [
        make_request(10 + user_id, user_id, 0, "old") for user_id in range(3)
    ]
    deliver(
        job,
        [
            *known_word_requests,
            make_request(1, 1, 0, "new"),
            make_request(2, 1, 1, "new"),
            make_request(3, 2, 2, "new"),
        ],
    )
    assert get_confirmed_words() == []
    deliver(job, [make_request(4, 3, 3, "new")])
    assert get_confirmed_words() == ["new"]
    with monkeypatch.context() as patch:
        original_scan = job.store._scan
        scanned_tables = set()
        patch.setattr(
            job.store,
            "_scan",
            lambda *args: scanned_tables.add(args[0]) or original_scan(*args),
        )
        deliver(job, [make_request(5, 4, 4, "new"), make_request(4, 3, 3, "new")])
    assert scanned_tables == {
        requests.UNCONFIRMED_OBSERVATIONS,
        requests.CONFIRMED_WORDS,
    }
    assert job.store.read_unmerged(requests.UNCONFIRMED_OBSERVATIONS).count() == 2
    assert get_confirmed_words() == ["new"]
    (row,) = job.result().collect()
    assert (row.users, row.confirmed_at - row.first_at) == (4, timedelta(minutes=3))


def test_late_request_merges_sessions_regardless_of_age(spark, tmp_path, deliver):
    job = sessions.SessionStream(spark, str(tmp_path / "job"), WORD_RULE)

    def get_session_stats():
        return collect_sorted_rows(
            job.result().select("user_id", "requests", "words", "cache_hits")
        )

    deliver(
        job,
        [
            make_request(1, 1, 0, "a"),
            make_request(2, 1, 10, "a"),
            make_request(3, 2, 1440, None),
        ],
    )
    assert get_session_stats() == [(1, 1, 1, 0), (1, 1, 1, 0), (2, 1, 0, 0)]
    deliver(job, [make_request(4, 1, 5, "b", late_by=1440)])
    assert get_session_stats() == [(1, 3, 3, 1), (2, 1, 0, 0)]
    deliver(job, [make_request(5, 3, 9000, "c")])
    assert get_session_stats() == [(1, 3, 3, 1), (2, 1, 0, 0), (3, 1, 1, 0)]
    assert job.store.read_unmerged(sessions.SESSIONS).where("user_id = 2").count() == 1
    late_requests = [
        make_request(6, 1, 15, "b"),
        make_request(1, 1, 0, "a"),
        make_request(7, 1, 21, "b"),
    ]
    deliver(job, late_requests)
    assert get_session_stats() == [
        (1, 1, 1, 0),
        (1, 4, 4, 2),
        (2, 1, 0, 0),
        (3, 1, 1, 0),
    ]


@pytest.mark.parametrize("kind", ["trending", "hit_rate"])
def test_requests_arriving_days_late_are_counted_exactly_once(
    spark, tmp_path, deliver, kind
):
    if kind == "trending":
        job = requests.TrendingStream(spark, str(tmp_path / "job"), WORD_RULE)
        count_expr = "cnt / 4"
    else:
        model = create_model_df(spark, {"a b c": 0.5})
        job = requests.HitRateStream(spark, str(tmp_path / "job"), WORD_RULE, model)
        count_expr = "requests"
    for batch in ([(1, 0)], [(2, 4320)], [(3, 4400)], [(1, 0), (4, 1), (4, 1)]):
        deliver(
            job,
            [make_request(request_id, 1, minute, "a") for request_id, minute in batch],
        )
    assert job.result().selectExpr(f"sum({count_expr})").first()[0] == 4


@pytest.mark.parametrize("pushed_keys", [0, 100])
def test_context_lookup_does_not_shuffle_model(
    spark, as_if_large, monkeypatch, pushed_keys
):
    monkeypatch.setattr(suggestions, "MAX_PUSHED_KEYS", pushed_keys)
    model = create_model_df(
        spark, {f"a b{n % 9 * (n % 2)} w{n}": 0.5 for n in range(60)}
    )
    contexts = create_literal_table(
        spark, [("a", "b0"), ("a", "b3"), (None, "a")], "w1 string, w2 string"
    )
    actual = suggestions.ContextPartitionedModel(model).for_contexts(contexts)
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == (not pushed_keys)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        model.where("w2 IN ('b0', 'b3')")
    )


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    job = CountStream(spark, str(tmp_path / "job"), WORD_RULE)
    input_dir = str(tmp_path / "inbox")
    for line_id in range(3):
        lines = create_literal_table(
            spark, [(line_id, None, 1, "a", START_TIME)], job.schema
        )
        lines.coalesce(1).write.mode("append").parquet(input_dir)
    job.start(input_dir, batch_bytes=1).awaitTermination()
    assert job.store.last_batch() == "micro-batch-2"


def test_retracting_book_with_duplicate_line_matches_recount(spark, tmp_path, deliver):
    job = CountStream(spark, str(tmp_path / "job"), WORD_RULE)
    deliver(job, [(1, 7, 1, "a b", START_TIME), (2, 8, 1, "a", START_TIME)])
    deliver(job, [(1, 7, 1, "a b", START_TIME)])
    input_df = spark.read.parquet(str(tmp_path / "inbox"))
    assert retract_books(job.store, input_df, input_df.where("book_id = 7"), WORD_RULE)
    assert collect_sorted_rows(job.result()) == [
        (0, None, None, None, 1),
        (1, "a", None, None, 1),
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (requests.TrendingStream, streams.STREAM_TRENDING_WORDS_SQL),
        (sessions.SessionStream, streams.STREAM_SESSION_CACHE_HITS_SQL),
    ],
    ids=["trending", "sessions"],
)
def test_result_is_independent_of_batch_size(
    spark, tmp_path, medium_dir, job, statement
):
    inputs = Inputs(spark, medium_dir)
    stream = job(spark, str(tmp_path / "job"), inputs.rule)
    result = replay(
        stream, inputs.table("prediction_requests"), str(tmp_path / "inbox"), 7
    )
    assert_same_rows(result.toArrow(), run_duckdb_query(medium_dir, statement))
