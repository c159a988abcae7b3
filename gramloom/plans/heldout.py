"""Plans that apply the corpus counts and the stored model to held-out text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.operators import evaluation, keypad, restoration
from gramloom.operators.counts import count_order, ngram_counts, word_counts
from gramloom.plans import sql_parts as sql
from gramloom.plans.inputs import Inputs


def score_heldout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each held-out line's log probability and perplexity under the corpus model."""
    inputs = Inputs(spark, data_dir)
    heldout = inputs.heldout_words()
    return evaluation.score_lines(
        heldout, ngram_counts(inputs.corpus_words(), needed_for=heldout)
    )


SCORE_HELDOUT_LINES_SQL = f"""
SELECT heldout_id, (count(*) FILTER (n1 > 0))::INT AS scored,
    (count(*) FILTER (n1 = 0))::INT AS skipped,
    sum(ln(if(n1 > 0, p, NULL))) AS log_p, exp(-log_p / scored) AS perplexity
FROM heldout_lines LEFT JOIN ({sql.scored(sql.HELDOUT_STATISTICS)}) USING (heldout_id)
GROUP BY heldout_id"""


def cross_genre_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the perplexity of each genre's model on each genre's held-out text."""
    inputs = Inputs(spark, data_dir)
    heldout = inputs.heldout_words()
    counts = ngram_counts(inputs.genre_words(), ["model_genre"], needed_for=heldout)
    return evaluation.genre_perplexities(heldout, counts)


_GENRE_TRIALS = f"""
SELECT part, genre AS text_genre, w1, w2, w3
FROM ({sql.trigrams(sql.HELDOUT_WORDS)}), (SELECT DISTINCT genre AS part FROM books)"""

CROSS_GENRE_PERPLEXITY_SQL = f"""
SELECT part AS model_genre, text_genre, count(*) AS scored, exp(-avg(ln(p))) AS perplexity
FROM ({sql.scored(sql.statistics(sql.GENRE_COUNTS, _GENRE_TRIALS))})
WHERE n1 > 0 AND text_genre IS NOT NULL GROUP BY part, text_genre"""


def heldout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many held-out unigrams, bigrams and trigrams occur in the corpus."""
    inputs = Inputs(spark, data_dir)
    return evaluation.coverage(inputs.heldout_words(), inputs.corpus_words())


HELDOUT_COVERAGE_SQL = f"""
SELECT n, coalesce(sum(cnt), 0)::BIGINT AS occurrences,
    coalesce(sum(cnt) FILTER (seen), 0)::BIGINT AS seen_occurrences,
    count(cnt) AS types, count(seen) AS seen_types,
    seen_occurrences / nullif(occurrences, 0) AS hit_rate
FROM (VALUES (1), (2), (3)) orders(n)
LEFT JOIN (SELECT n, {sql.NGRAM} AS ngram, cnt FROM ({sql.counts(sql.HELDOUT_WORDS)})) USING (n)
LEFT JOIN (SELECT {sql.NGRAM} AS ngram, true AS seen FROM ({sql.CORPUS_COUNTS})) USING (ngram)
GROUP BY n"""


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's top-1 and top-3 hits and mean reciprocal rank per genre."""
    inputs = Inputs(spark, data_dir)
    return evaluation.accuracy_by_genre(inputs.heldout_words(), inputs.model())


PREDICTION_ACCURACY_SQL = f"""
WITH model AS MATERIALIZED (SELECT *, {sql.CANDIDATE_RANK} AS place FROM ({sql.STORED_MODEL}))
SELECT coalesce(genre, 'unknown') AS genre, count(*) AS trials, count(known) AS covered,
    count(*) FILTER (place = 1) AS top1, count(*) FILTER (place <= 3) AS top3,
    avg(coalesce(1 / place, 0)) AS mrr
FROM ({sql.trigrams(sql.HELDOUT_WORDS)})
LEFT JOIN (SELECT DISTINCT w1, w2, true AS known FROM model) USING (w1, w2)
LEFT JOIN model USING (w1, w2, w3) GROUP BY 1"""


def keystroke_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keystrokes saved per user when the top three suggestions refresh on each letter."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_keystroke_savings(
        inputs.requests("user_id", "next_word"), inputs.model()
    )


KEYSTROKE_SAVINGS_SQL = f"""
WITH model AS MATERIALIZED ({sql.STORED_MODEL}),
entries AS MATERIALIZED (
    SELECT user_id, w1, w2, next_word AS w3 FROM ({sql.REQUESTS})
    WHERE user_id IS NOT NULL AND next_word IS NOT NULL),
stages AS (
    SELECT *, unnest(range(length(w3) + 1)) AS typed
    FROM model SEMI JOIN entries USING (w1, w2, w3)),
savings AS (
    SELECT w1, w2, w3, length(w3) - min(typed) AS saving FROM stages s
    WHERE 3 > (
        SELECT count(*) FROM model rival
        WHERE rival.w1 = s.w1 AND rival.w2 = s.w2 AND starts_with(rival.w3, left(s.w3, typed))
            AND (rival.p > s.p OR (rival.p = s.p AND rival.w3 < s.w3)))
    GROUP BY w1, w2, w3)
SELECT user_id, count(*) AS requests, sum(length(w3))::BIGINT AS letters,
    sum(coalesce(saving, 0))::BIGINT AS saved
FROM entries LEFT JOIN savings USING (w1, w2, w3) GROUP BY user_id"""


def fill_missing_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out word from its two neighbours, e.g. to restore illegible scans."""
    inputs = Inputs(spark, data_dir)
    counts = count_order(inputs.corpus_words(), 3)
    return restoration.predict_middle_words(
        inputs.heldout_words().drop("genre"), counts
    )


FILL_MISSING_WORD_SQL = f"""
SELECT heldout_id, pos + 1 AS pos, w2 AS word, guess, coalesce(cnt, 0) AS cnt
FROM ({sql.trigrams(sql.HELDOUT_WORDS)}) LEFT JOIN (
    SELECT w1, w2 AS guess, w3, cnt FROM ({sql.CORPUS_COUNTS}) WHERE n = 3
    QUALIFY row_number() OVER (PARTITION BY w1, w3 ORDER BY cnt DESC, w2) = 1) USING (w1, w3)"""


def correct_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct out-of-vocabulary held-out words to the best in-context match at edit distance 1."""
    inputs = Inputs(spark, data_dir)
    counts = inputs.corpus_counts(orders=[1, 2])
    return restoration.correct_unknown_words(
        inputs.heldout_words().drop("genre"), counts
    )


def _transliterate_to_ascii(word: str) -> str:
    # DuckDB measures edit distance in bytes, so map each Hebrew letter to a single byte.
    return f"translate({word}, 'אבגדהוזחטיךכלםמןנסעףפץצקרשת', 'abcdefghijklmnopqrstuvwxyzA')"


CORRECT_SPELLING_SQL = f"""
WITH counted AS MATERIALIZED ({sql.CORPUS_COUNTS}),
known AS MATERIALIZED (
    SELECT w1 AS spelling, {_transliterate_to_ascii("w1")} AS letters, cnt FROM counted WHERE n = 1),
pairs AS (SELECT w1, w2, cnt FROM counted WHERE n = 2),
unknown AS MATERIALIZED (
    FROM (
        SELECT heldout_id, pos, lag(w1) OVER (PARTITION BY heldout_id ORDER BY pos) AS word_before,
            w1 AS word, w2 AS word_after
        FROM ({sql.windows(sql.HELDOUT_WORDS)}))
    WHERE word NOT IN (SELECT spelling FROM known)),
near AS (
    SELECT word, spelling, cnt
    FROM (SELECT DISTINCT word, {_transliterate_to_ascii("word")} AS typed FROM unknown), known
    WHERE levenshtein(typed, letters) = 1)
SELECT heldout_id, pos, word, count(spelling)::INT AS candidates,
    first(spelling ORDER BY coalesce(a, 0) + coalesce(b, 0) DESC, cnt DESC, spelling) AS correction
FROM unknown LEFT JOIN near USING (word)
LEFT JOIN pairs x(word_before, spelling, a) USING (word_before, spelling)
LEFT JOIN pairs y(spelling, word_after, b) USING (spelling, word_after)
GROUP BY heldout_id, pos, word"""


def split_joined_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each out-of-vocabulary held-out word into its most likely corpus word sequence."""
    inputs = Inputs(spark, data_dir)
    vocabulary = word_counts(inputs.corpus_words())
    return restoration.split_unknown_words(
        word_counts(inputs.heldout_words()), vocabulary
    )


def decode_keypad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each held-out line from eight-key keypad input and report the words recovered."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.heldout_words()
    counts = inputs.corpus_counts()
    return keypad.evaluate_keypad_decoding(lines, counts, keypad.HEBREW_KEYS)
