"""Model serving plans: lookup tables, request suggestions and phrase generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gramloom.functions.ngrams import CONTEXT
from gramloom.operators import generation, suggestions
from gramloom.operators.counts import count_order
from gramloom.plans import sql_parts as sql
from gramloom.plans.inputs import Inputs, output_path
from gramloom.sources import layouts
from gramloom.sources.tables import write_sorted


def top_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table of the five most probable next words for each context."""
    top_candidates = suggestions.get_top_candidates(
        Inputs(spark, data_dir).model(), k=5
    )
    return write_sorted(
        top_candidates, output_path(spark, "suggestions"), *CONTEXT, "place"
    )


TOP_SUGGESTIONS_SQL = f"""
SELECT w1, w2, {sql.CANDIDATE_RANK} AS place, w3, p, count(*) OVER (PARTITION BY w1, w2) AS candidates
FROM ({sql.STORED_MODEL}) QUALIFY place <= 5"""


def prefix_completion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table of the top three completions per previous word and typed prefix."""
    index = suggestions.build_completion_index(
        count_order(Inputs(spark, data_dir).corpus_words(), 2)
    )
    return write_sorted(
        index, output_path(spark, "completions"), "previous", "stem", "place"
    )


PREFIX_COMPLETION_INDEX_SQL = f"""
SELECT w1 AS previous, w2[:typed] AS stem,
    row_number() OVER (PARTITION BY w1, w2[:typed] ORDER BY cnt DESC, w2)::INT AS place,
    w2 AS word, cnt
FROM ({sql.CORPUS_COUNTS}), range(1, 4) lengths(typed)
WHERE n = 2 AND typed < length(w2) QUALIFY place <= 3"""


def context_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability mass and entropy of each context."""
    return suggestions.compute_context_uncertainty(Inputs(spark, data_dir).model())


CONTEXT_ENTROPY_SQL = f"""
SELECT w1, w2, count(*) AS candidates, sum(p) AS mass, max(q) AS best_share,
    sum(-q * log2(q)) AS entropy
FROM (SELECT *, p::DOUBLE / sum(p) OVER (PARTITION BY w1, w2) AS q FROM ({sql.STORED_MODEL}))
GROUP BY w1, w2"""


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three suggestions for each request in the keyboard log."""
    inputs = Inputs(spark, data_dir)
    responses = suggestions.suggest(inputs.requests(), inputs.model())
    w2 = when(col("w1").isNotNull(), col("w2")).alias("w2")
    return responses.select("request_id", "w1", w2, "suggestions")


ANSWER_REQUESTS_SQL = f"""
SELECT request_id, w1, if(w1 IS NULL, NULL, w2) AS w2, suggestions FROM ({sql.ANSWERED_REQUESTS})"""


def backoff_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest one word per request, backing off from stored trigrams to bigrams and unigrams."""
    inputs = Inputs(spark, data_dir)
    return suggestions.suggest_with_backoff(inputs.requests(), inputs.counts())


BACKOFF_SUGGESTIONS_SQL = f"""
WITH requests AS MATERIALIZED ({sql.REQUESTS}), counted AS MATERIALIZED ({sql.STORED_COUNTS}),
best_words AS (
    SELECT prefix, w1 AS word, cnt FROM (SELECT DISTINCT prefix FROM requests)
    JOIN counted ON n = 1 AND starts_with(w1, prefix)
    QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, w1) = 1),
matches AS (
    SELECT request_id, prefix, word AS suggestion, 1 AS n, cnt
    FROM requests JOIN best_words USING (prefix)
    UNION ALL
    SELECT request_id, prefix, c.w2, n, cnt FROM requests r JOIN counted c ON n = 2 AND c.w1 = r.w2
    UNION ALL
    SELECT request_id, prefix, w3, n, cnt FROM requests JOIN counted USING (w1, w2) WHERE n = 3),
best AS (
    FROM matches WHERE starts_with(suggestion, prefix)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY n DESC, cnt DESC, suggestion) = 1)
SELECT request_id, suggestion, n, cnt FROM requests LEFT JOIN best USING (request_id)"""


def personal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the shared model with each user's typing history, using equal weights."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.requests("user_id", "next_word")
    return suggestions.personalize(requests, inputs.model(), inputs.rule)


PERSONAL_MODEL_SQL = f"""
SELECT user_id, w1, w2, w3, cnt,
    0.5e0 * cnt / sum(cnt) OVER (PARTITION BY user_id, w1, w2)
        + 0.5e0 * coalesce(p, 0) AS personal_p
FROM (
    SELECT user_id, w1, w2, words[1] AS w3, count(*) AS cnt
    FROM ({sql.words(sql.REQUESTS, "next_word")})
    WHERE user_id IS NOT NULL AND w1 IS NOT NULL AND len(words) = 1 GROUP BY ALL)
LEFT JOIN ({sql.STORED_MODEL}) USING (w1, w2, w3)"""


def greedy_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate up to ten words after each context using greedy decoding."""
    # Lower-probability duplicates of a trigram never rank first, so deduplication is unnecessary.
    model = layouts.MODEL.parse(Inputs(spark, data_dir).text("model_lines"))
    return generation.greedy_search(model, length=10)


GREEDY_CONTINUATION_SQL = f"""
WITH RECURSIVE best AS MATERIALIZED (FROM ({sql.STORED_MODEL}) QUALIFY {sql.CANDIDATE_RANK} = 1),
paths(w1, w2, continuation, words, log_p, v1, v2) AS (
    SELECT w1, w2, w3, 1, ln(p::DOUBLE), w2, w3 FROM best
    UNION ALL
    SELECT paths.w1, paths.w2, continuation || ' ' || w3, words + 1, log_p + ln(p::DOUBLE), v2, w3
    FROM paths JOIN best ON best.w1 = v1 AND best.w2 = v2 WHERE words < 10)
SELECT w1, w2, continuation, words, log_p FROM paths
QUALIFY words = max(words) OVER (PARTITION BY w1, w2)"""


def beam_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate up to three four-word completions for each context using beam search."""
    return generation.beam_search(Inputs(spark, data_dir).model(), length=4, width=3)


BEAM_SEARCH_PHRASES_SQL = f"""
WITH RECURSIVE model AS MATERIALIZED ({sql.STORED_MODEL}),
beams(w1, w2, place, phrase, score, words, v1, v2) AS (
    SELECT DISTINCT w1, w2, 1, NULL::VARCHAR, 1::DOUBLE, 0, w1, w2 FROM model
    UNION ALL
    SELECT beams.w1, beams.w2,
        row_number() OVER (
            PARTITION BY beams.w1, beams.w2
            ORDER BY score * p DESC, concat_ws(' ', phrase, w3))::INT AS position,
        concat_ws(' ', phrase, w3), score * p, words + 1, v2, w3
    FROM beams JOIN model ON model.w1 = v1 AND model.w2 = v2
    WHERE words < 4 QUALIFY position <= 3)
SELECT w1, w2, place, phrase, score FROM beams WHERE words = 4"""


def sample_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten words after each context, weighting each word by its probability."""
    return generation.sample_paths(Inputs(spark, data_dir).model(), length=10)
