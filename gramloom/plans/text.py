"""Text analysis plans for the corpus and 3-gram dataset: tokens, n-grams, phrases and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gramloom.functions.text import HEBREW
from gramloom.operators import counts, history, profile, words
from gramloom.operators.phrases import find_closed_phrases
from gramloom.operators.vocabulary import rank_vocabulary
from gramloom.plans import sql_parts as sql
from gramloom.plans.inputs import Inputs


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unfiltered corpus token with its line ID and position."""
    lines = Inputs(spark, data_dir).text("corpus_lines").select("line_id", "line")
    return counts.unigrams(words.tokenize(lines)).withColumnRenamed("w1", "token")


TOKENIZE_LINES_SQL = f"""
SELECT line_id, generate_subscripts(tokens, 1)::INT AS pos, unnest(tokens) AS token
FROM (SELECT line_id, {sql.tokens("line")} AS tokens FROM corpus_lines)"""


def filter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alphabet and stop word filters to each line, counting the tokens each drops."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.text("corpus_lines").select("line_id", "line")
    return words.filter_with_drop_counts(lines, inputs.rule)


FILTER_WORDS_SQL = f"""
SELECT line_id, words,
    len(list_filter(tokens, lambda t: regexp_matches(t, '[^א-ת]')))::INT AS foreign_tokens,
    (len(tokens) - len(words) - foreign_tokens)::INT AS stop_tokens
FROM (SELECT *, {sql.tokens("line")} AS tokens FROM ({sql.CORPUS_WORDS}))"""


def ngram_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 1- to 3-gram with its line ID and position, to trace counts to their source."""
    occurrences = counts.explode_ngrams(
        Inputs(spark, data_dir).corpus_words().select("line_id", "words")
    )
    return counts.with_ngram_text(occurrences).select("line_id", "n", "pos", "ngram")


NGRAM_OCCURRENCES_SQL = f"""
SELECT line_id, n, pos, {sql.NGRAM} AS ngram
FROM ({sql.occurrences(sql.CORPUS_WORDS)}) WHERE n > 0"""


def corpus_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-book row and word counts with the corpus total, to show which books dominate."""
    return profile.compute_book_totals(Inputs(spark, data_dir).corpus_words())


CORPUS_WORD_TOTALS_SQL = f"""
WITH lines AS ({sql.CORPUS_WORDS})
SELECT book_id, count(*) AS line_rows, sum(len(lines.words))::BIGINT AS words,
    len(list_distinct(flatten(list(lines.words)))) AS distinct_words,
    (SELECT sum(len(words)) FROM lines)::BIGINT AS c0
FROM lines WHERE book_id IS NOT NULL GROUP BY book_id"""


def rejected_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw record tokens rejected by the alphabet and stop word filters, to tune both."""
    inputs = Inputs(spark, data_dir)
    return profile.summarize_rejected_tokens(inputs.text("ngram_records"), inputs.rule)


REJECTED_TOKEN_REPORT_SQL = f"""
SELECT token,
    CASE WHEN NOT regexp_matches(token, '[א-ת]') THEN 'no_letters'
        WHEN regexp_matches(token, '[^א-ת]') THEN 'mixed' ELSE 'stop_word' END AS reason,
    count(*) AS occurrences, count(DISTINCT record) AS records
FROM (
    SELECT record, unnest({sql.tokens("line")}) AS token
    FROM (SELECT row_number() OVER () AS record, line FROM ngram_records)), ({sql.STOP_LIST})
WHERE NOT {sql.is_word("token")} GROUP BY token"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 150 stop word candidates in the corpus, flagging those already listed."""
    inputs = Inputs(spark, data_dir)
    return profile.propose_stop_words(inputs.text("corpus_lines"), inputs.rule)


STOP_WORD_CANDIDATES_SQL = f"""
SELECT word, row_number() OVER (ORDER BY book_count DESC, cnt DESC, word)::INT AS place,
    book_count, cnt, list_contains(stop_list, word) AS listed
FROM (
    SELECT word, count(DISTINCT book_id) AS book_count, count(*) AS cnt
    FROM (SELECT book_id, unnest({sql.tokens("line")}) AS word FROM corpus_lines)
    WHERE regexp_full_match(word, '[א-ת]+') GROUP BY word), ({sql.STOP_LIST})
QUALIFY place <= 150"""


def normalized_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count n-grams after normalization, so words with vowel points or punctuation are retained."""
    inputs = Inputs(spark, data_dir)
    rule = words.WordRule(HEBREW, inputs.table("stop_words"), normalize=True)
    normalized_words = words.extract_words(inputs.text("corpus_lines"), rule)
    return counts.with_ngram_text(
        counts.ngram_counts(normalized_words, orders=[1, 2, 3])
    )


_NORMALIZED_LINES = r"""
SELECT array_to_string(list_transform(
    regexp_split_to_array(bare, '[ \t\n\r\f]+'),
    lambda piece: regexp_replace(piece, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')), ' ') AS line
FROM (
    SELECT regexp_replace(line, '[\x{05BE}\x{00A0}]', ' ', 'g') AS opened,
        regexp_replace(opened, '[\x{0591}-\x{05C7}]', '', 'g') AS bare
    FROM corpus_lines)"""

NORMALIZED_NGRAM_COUNTS_SQL = f"""
SELECT n, {sql.NGRAM} AS ngram, cnt FROM ({sql.counts(sql.words(_NORMALIZED_LINES))}) WHERE n > 0"""


def vocabulary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the corpus vocabulary by frequency and compute cumulative token coverage."""
    return rank_vocabulary(Inputs(spark, data_dir).corpus_words())


VOCABULARY_TABLE_SQL = f"""
SELECT w1 AS word, row_number() OVER ranking AS word_id, cnt,
    sum(cnt) OVER ranking / sum(cnt) OVER () AS coverage
FROM ({sql.CORPUS_COUNTS}) WHERE n = 1 WINDOW ranking AS (ORDER BY cnt DESC, w1)"""


def five_gram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 1- to 5-grams with line boundary markers, pruning singletons of order 3 and above."""
    marked_counts = counts.marked_ngram_counts(
        Inputs(spark, data_dir).corpus_words(), order=5
    )
    return marked_counts.where((col("n") < 3) | (col("cnt") > 1))


FIVE_GRAM_COUNTS_SQL = f"""
SELECT n, ngram, count(*) AS cnt
FROM (
    SELECT n::INT AS n, unnest(list_transform(
        range(1, len(items) - n + 2), lambda i: array_to_string(items[i:i + n - 1], ' '))) AS ngram
    FROM (SELECT ['<s>'] || words || ['</s>'] AS items FROM ({sql.CORPUS_WORDS}) WHERE words <> []),
        range(1, 6) orders(n))
GROUP BY n, ngram HAVING n < 3 OR cnt > 1"""


def frequent_long_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed phrases of 4 to 12 words occurring in at least five lines, for completion."""
    return find_closed_phrases(Inputs(spark, data_dir).corpus_words())


FREQUENT_LONG_PHRASES_SQL = f"""
WITH frequent AS MATERIALIZED (
    SELECT phrase, n, count(DISTINCT line_id) AS support
    FROM (
        SELECT line_id, n::INT AS n, unnest(list_transform(
            range(1, len(words) - n + 2),
            lambda i: array_to_string(words[i:i + n - 1], ' '))) AS phrase
        FROM ({sql.CORPUS_WORDS}), range(4, 13) orders(n))
    GROUP BY phrase, n HAVING support >= 5)
FROM frequent inner_phrase WHERE NOT EXISTS (
    FROM frequent longer
    WHERE longer.support = inner_phrase.support AND longer.n > inner_phrase.n
        AND contains(' ' || longer.phrase || ' ', ' ' || inner_phrase.phrase || ' '))"""


def model_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily growth of the vocabulary and count tables, for capacity planning."""
    return profile.compute_growth_curve(Inputs(spark, data_dir).corpus_words())


MODEL_GROWTH_CURVE_SQL = f"""
WITH daily AS ({sql.counts(sql.CORPUS_WORDS, part="make_timestamp(epoch_us(arrived_at))::DATE")}),
flagged AS (
    SELECT part AS arrival_date, n, cnt, part = min(part) OVER (PARTITION BY n, w1, w2, w3) AS debut
    FROM daily),
grid AS (
    SELECT DISTINCT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date, n
    FROM corpus_lines, (VALUES (1), (2), (3)) orders(n))
SELECT *, (sum(new_types) OVER (PARTITION BY n ORDER BY arrival_date))::BIGINT AS total_types
FROM (
    SELECT arrival_date, n, coalesce(sum(cnt), 0)::BIGINT AS occurrences,
        count(*) FILTER (debut) AS new_types
    FROM grid LEFT JOIN flagged USING (arrival_date, n) GROUP BY arrival_date, n)"""


def collocations_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations in each decade of the 3-gram dataset, scored by normalized PMI."""
    return history.find_collocations(Inputs(spark, data_dir).record_words())


COLLOCATIONS_BY_DECADE_SQL = f"""
WITH pairs AS (
    SELECT pub_year // 10 * 10 AS decade, w1, w2, sum(occurrences)::BIGINT AS weight
    FROM ({sql.windows(sql.RECORD_WORDS)}) WHERE w2 IS NOT NULL GROUP BY ALL),
margins AS (
    SELECT *, (sum(weight) OVER (PARTITION BY decade, w1))::DOUBLE AS a,
        (sum(weight) OVER (PARTITION BY decade, w2))::DOUBLE AS b,
        (sum(weight) OVER (PARTITION BY decade))::DOUBLE AS m
    FROM pairs)
SELECT decade, w1, w2, weight, if(weight = m, 1, ln(weight * m / (a * b)) / -ln(weight / m)) AS npmi
FROM margins WHERE weight >= 20 AND npmi >= 0.3"""


def ngram_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trigram's smoothed relative frequency by year, to identify outdated phrases."""
    return history.compute_yearly_shares(Inputs(spark, data_dir).record_words())


NGRAM_TIMELINE_SQL = f"""
WITH yearly AS (
    SELECT array_to_string(words, ' ') AS ngram, pub_year, sum(occurrences)::BIGINT AS occurrences
    FROM ({sql.RECORD_WORDS}) WHERE len(words) = 3 GROUP BY 1, 2),
shares AS (
    SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY pub_year) AS share FROM yearly)
SELECT *, sum(share) OVER (
    PARTITION BY ngram ORDER BY pub_year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) / 7 AS smoothed
FROM shares"""
