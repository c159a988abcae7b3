"""Plans that run each streaming job by replaying an input table in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.operators.counts import with_ngram_text
from gramloom.operators.vocabulary import model_words
from gramloom.plans import sql_parts as sql
from gramloom.plans.inputs import Inputs, output_path
from gramloom.sources import layouts
from gramloom.sources.scratch import scratch_path
from gramloom.streaming.corpus import CountStream, ModelRefreshStream
from gramloom.streaming.replay import replay
from gramloom.streaming.requests import HitRateStream, NewWordStream, TrendingStream
from gramloom.streaming.sessions import SessionStream

_TIMELY = "epoch_us(arrived_at) - epoch_us(typed_at) BETWEEN 0 AND 86400000000"

_TIMELY_WORDS = f"""
SELECT DISTINCT request_id, user_id, typed_at,
    if({sql.is_word("next_word")}, next_word, NULL) AS word
FROM prediction_requests, ({sql.STOP_LIST}) WHERE {_TIMELY}"""


def stream_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count n-grams over the streamed corpus, deduplicating redelivered lines."""
    inputs = Inputs(spark, data_dir)
    job = CountStream(spark, output_path(spark, "counts"), inputs.rule)
    return with_ngram_text(
        replay(job, inputs.table("corpus_lines"), scratch_path(spark, "inbox"))
    )


STREAM_NGRAM_COUNTS_SQL = f"""
SELECT n, {sql.NGRAM} AS ngram, cnt
FROM ({sql.counts(sql.words("SELECT DISTINCT line_id, line FROM corpus_lines"))})"""


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the n-gram records and return the latest published top prediction per context."""
    inputs = Inputs(spark, data_dir)
    job = ModelRefreshStream(spark, output_path(spark, "model"), inputs.rule)
    return replay(job, inputs.table("ngram_records"), scratch_path(spark, "inbox"))


STREAM_MODEL_REFRESH_SQL = f"""
SELECT w1, w2, w3, p FROM ({sql.scored(sql.statistics(sql.RAW_RECORD_COUNTS))})
QUALIFY {sql.CANDIDATE_RANK} = 1"""


def stream_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed requests, requests with suggestions and suggestion hits per hour."""
    inputs = Inputs(spark, data_dir)
    job = HitRateStream(spark, output_path(spark, "hits"), inputs.rule, inputs.model())
    return replay(
        job, inputs.table("prediction_requests"), scratch_path(spark, "inbox")
    )


STREAM_HIT_RATE_SQL = f"""
SELECT to_timestamp(floor(epoch(typed_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
    count(*) FILTER (len(suggestions) > 0) AS answered,
    count(*) FILTER (list_contains(suggestions, next_word)) AS hits
FROM ({sql.ANSWERED_REQUESTS}) WHERE {_TIMELY} GROUP BY 1"""


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently entered words in each one-day sliding window of requests."""
    inputs = Inputs(spark, data_dir)
    job = TrendingStream(spark, output_path(spark, "trending"), inputs.rule)
    return replay(
        job, inputs.table("prediction_requests"), scratch_path(spark, "inbox")
    )


STREAM_TRENDING_WORDS_SQL = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word)::INT AS place, word, cnt
FROM (
    SELECT to_timestamp((floor(epoch(typed_at) / 21600) - back) * 21600) AS window_start,
        word, count(*) AS cnt
    FROM ({_TIMELY_WORDS}), range(4) offsets(back) WHERE word IS NOT NULL GROUP BY 1, 2)
QUALIFY place <= 10"""


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary words entered by at least three distinct users."""
    inputs = Inputs(spark, data_dir)
    known_words = model_words(layouts.MODEL.parse(inputs.text("model_lines")))
    job = NewWordStream(
        spark, output_path(spark, "new_words"), inputs.rule, known_words
    )
    return replay(
        job, inputs.table("prediction_requests"), scratch_path(spark, "inbox")
    )


STREAM_NEW_WORDS_SQL = f"""
SELECT word, count(*) AS users, min(seen_at) AS first_at,
    list(seen_at ORDER BY seen_at)[3] AS confirmed_at
FROM (
    SELECT next_word AS word, user_id, min(arrived_at) AS seen_at
    FROM prediction_requests, ({sql.STOP_LIST})
    WHERE user_id IS NOT NULL AND {sql.is_word("next_word")}
        AND next_word NOT IN (SELECT unnest([w1, w2, w3]) FROM ({sql.MODEL_ROWS}))
    GROUP BY 1, 2)
GROUP BY word HAVING users >= 3"""


def stream_session_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the streamed requests and count repeated words (cache hits) per session."""
    inputs = Inputs(spark, data_dir)
    job = SessionStream(spark, output_path(spark, "sessions"), inputs.rule)
    return replay(
        job, inputs.table("prediction_requests"), scratch_path(spark, "inbox")
    )


STREAM_SESSION_CACHE_HITS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(epoch_us(typed_at) - epoch_us(lag(typed_at) OVER (
        PARTITION BY user_id ORDER BY typed_at)) > 300000000, true)::INT AS opens
    FROM ({_TIMELY_WORDS}) WHERE user_id IS NOT NULL)
SELECT user_id, min(typed_at) AS started_at, max(typed_at) AS ended_at, count(*) AS requests,
    count(word) AS words, words - count(DISTINCT word) AS cache_hits
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY typed_at) AS session FROM marked)
GROUP BY user_id, session"""
