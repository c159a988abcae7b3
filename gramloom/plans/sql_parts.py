"""Building blocks for the DuckDB reference queries that define each plan's expected output.

Functions take and return complete queries unless documented as expressions. They favour simplicity
over performance and share no logic with the Spark code, so the comparison is an independent check.
"""

from __future__ import annotations

from gramloom.plans.inputs import DOCUMENT_STOP_WORDS

_WORD = r"[^\x00-\x20]+"
_COUNT = "[1-9][0-9]{0,11}"
_NUMBER = r"[0-9]+(\.[0-9]+)?(E-?[0-9]+)?"

COUNT_LINE = rf"({_WORD}( {_WORD}){{0,2}})?\t{_COUNT}"
STOP_LIST = "SELECT coalesce(list(word), []) AS stop_list FROM stop_words WHERE word IS NOT NULL"
NGRAM = "concat_ws(' ', w1, w2, w3)"
CANDIDATE_RANK = "row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, w3)::INT"


def tokens(text: str) -> str:
    """Return an expression that splits ``text`` into a list of tokens."""
    return rf"""list_filter(
        list_transform(
            regexp_split_to_array(coalesce({text}, ''), '[ \t\n\r\f]+'),
            lambda piece: regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
        lambda token: token <> '')"""


def is_word(token: str) -> str:
    """Return an expression that is true when ``token`` is all Hebrew and not a stop word.

    The enclosing query must also select from `STOP_LIST`.
    """
    return f"(regexp_full_match({token}, '[א-ת]+') AND NOT list_contains(stop_list, {token}))"


def words(query: str, text_col: str = "line") -> str:
    """Add a ``words`` column containing the filtered tokens of ``text_col``."""
    return f"""
    SELECT source.*, list_filter({tokens(text_col)}, lambda w: {is_word("w")}) AS words
    FROM ({query}) source, ({STOP_LIST})"""


def windows(query: str) -> str:
    """Explode ``words`` into one row per word ``w1`` at ``pos``, with the next two or null."""
    return f"""
    SELECT * EXCLUDE (words), generate_subscripts(words, 1)::INT AS pos,
        unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3
    FROM ({query})"""


def trigrams(query: str) -> str:
    """Explode ``words`` into one row per trigram occurrence."""
    return f"FROM ({windows(query)}) WHERE w3 IS NOT NULL"


def occurrences(query: str) -> str:
    """Explode ``words`` into one row per n-gram occurrence, for orders 0 to 3."""
    return f"""
    SELECT * REPLACE (
        if(n > 0, w1, NULL) AS w1, if(n > 1, w2, NULL) AS w2, if(n > 2, w3, NULL) AS w3)
    FROM ({windows(query)}), (VALUES (0), (1), (2), (3)) orders(n)
    WHERE n < 2 OR (n = 2 AND w2 IS NOT NULL) OR w3 IS NOT NULL"""


def counts(query: str, part: str = "0", weight: str = "1") -> str:
    """Count the n-grams in the query's ``words`` column, grouped by the expression ``part``."""
    return f"""
    SELECT {part} AS part, n, w1, w2, w3, sum({weight})::BIGINT AS cnt
    FROM ({occurrences(query)}) GROUP BY ALL"""


def statistics(counts_query: str, trigrams_query: str | None = None) -> str:
    """Join the six counts to each trigram, filling missing counts with 0.

    Trigrams come from ``trigrams_query`` if given, otherwise from ``counts_query``.
    """
    return f"""
    WITH counted AS MATERIALIZED ({counts_query}),
    totals AS (SELECT part, cnt FROM counted WHERE n = 0),
    singles AS (SELECT part, w1, cnt FROM counted WHERE n = 1),
    pairs AS (SELECT part, w1, w2, cnt FROM counted WHERE n = 2),
    triples AS (SELECT part, w1, w2, w3, cnt FROM counted WHERE n = 3)
    SELECT trials.*, coalesce(COLUMNS('^[nc][0-3]$'), 0)
    FROM ({trigrams_query or "SELECT part, w1, w2, w3 FROM triples"}) trials
    LEFT JOIN singles a(part, w3, n1) USING (part, w3)
    LEFT JOIN pairs b(part, w2, w3, n2) USING (part, w2, w3)
    LEFT JOIN triples c(part, w1, w2, w3, n3) USING (part, w1, w2, w3)
    LEFT JOIN totals d(part, c0) USING (part)
    LEFT JOIN singles e(part, w2, c1) USING (part, w2)
    LEFT JOIN pairs f(part, w1, w2, c2) USING (part, w1, w2)"""


def scored(stats_query: str) -> str:
    """Add the interpolation weights, weighted terms and probability ``p`` to the statistics."""
    return f"""
    SELECT *,
        (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2,
        (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3,
        k3 * n3 / nullif(c2, 0) AS trigram_term,
        (1 - k3) * k2 * n2 / nullif(c1, 0) AS bigram_term,
        (1 - k3) * (1 - k2) * n1 / nullif(c0, 0) AS unigram_term,
        coalesce(trigram_term, 0) + coalesce(bigram_term, 0) + coalesce(unigram_term, 0) AS p
    FROM ({stats_query})"""


def ranked_model(model_query: str) -> str:
    """Cast ``p`` to float and add each candidate's rank within its context as ``place``."""
    return f"SELECT *, {CANDIDATE_RANK} AS place FROM (SELECT w1, w2, w3, p::FLOAT AS p FROM ({model_query}))"


CORPUS_WORDS = words("FROM corpus_lines")
HELDOUT_WORDS = words("FROM heldout_lines")
CORPUS_COUNTS = counts(CORPUS_WORDS)
CORPUS_MODEL = scored(statistics(CORPUS_COUNTS))
GENRE_COUNTS = counts(
    words("FROM corpus_lines JOIN books USING (book_id)"), part="genre"
)
HELDOUT_STATISTICS = statistics(
    CORPUS_COUNTS, f"SELECT 0 AS part, * {trigrams(HELDOUT_WORDS)}"
)
RAW_RECORD_COUNTS = counts(words("FROM ngram_records"))

DOCUMENT_WORDS = rf"""
SELECT lang, list_filter(
    {tokens("line")},
    lambda w: regexp_full_match(w, '\p{{L}}+') AND w NOT IN {DOCUMENT_STOP_WORDS}) AS words
FROM (SELECT lang, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents)"""

COUNT_ROWS = f"""
SELECT shard_id, len(w)::INT AS n, w[1] AS w1, w[2] AS w2, w[3] AS w3, cnt
FROM (
    SELECT shard_id, regexp_extract_all(split_part(line, chr(9), 1), '[^ ]+') AS w,
        try_cast(split_part(line, chr(9), 2) AS BIGINT) AS cnt
    FROM count_lines WHERE regexp_full_match(line, '{COUNT_LINE}'))"""

STORED_COUNTS = f"""
SELECT 0 AS part, n, w1, w2, w3, sum(cnt)::BIGINT AS cnt FROM ({COUNT_ROWS}) GROUP BY ALL"""

STAT_ROWS = rf"""
SELECT folder, f[1] AS w1, f[2] AS w2, f[3] AS w3,
    x[1]::BIGINT AS n1, x[2]::BIGINT AS n2, x[3]::BIGINT AS n3,
    x[4]::BIGINT AS c0, x[5]::BIGINT AS c1, x[6]::BIGINT AS c2
FROM (
    SELECT folder, regexp_split_to_array(line, '[ \t]') AS f, try_cast(f[4:] AS DOUBLE[]) AS x
    FROM stat_lines
    WHERE regexp_full_match(line, '{_WORD} {_WORD} {_WORD}\t{_NUMBER}( {_NUMBER}){{5}}'))
WHERE len(list_filter(x, lambda v: v = floor(v) AND v < 1e12)) = 6"""

STORED_STATS = f"""
SELECT w1, w2, w3, sum(COLUMNS('^[nc][0-3]$'))::BIGINT FROM ({STAT_ROWS}) GROUP BY w1, w2, w3"""

MODEL_ROWS = rf"""
SELECT f[1] AS w1, f[2] AS w2, f[3] AS w3, try_cast(f[4] AS FLOAT) AS p
FROM (
    SELECT regexp_split_to_array(line, '[ \t]') AS f
    FROM model_lines WHERE regexp_full_match(line, '{_WORD} {_WORD} {_WORD}\t{_NUMBER}'))
WHERE p > 0 AND p <= 1"""

STORED_MODEL = f"SELECT w1, w2, w3, max(p) AS p FROM ({MODEL_ROWS}) GROUP BY ALL"

RECORD_ROWS = rf"""
SELECT record_key, line, f[1] AS ngram, try_cast(f[2] AS INT) AS pub_year,
    try_cast(f[3] AS BIGINT) AS occurrences, try_cast(f[4] AS BIGINT) AS pages,
    try_cast(f[5] AS BIGINT) AS volumes, arrived_at
FROM (SELECT *, string_split(line, chr(9)) AS f FROM ngram_records)
WHERE regexp_full_match(line, '[^\t\r\n]+\t[0-9]{{4}}(\t{_COUNT}){{3}}')"""

RECORD_WORDS = words(RECORD_ROWS, "ngram")

REQUESTS = f"""
SELECT * EXCLUDE (words), words[-2] AS w1, words[-1] AS w2, coalesce(typed_prefix, '') AS prefix
FROM ({words("SELECT DISTINCT * FROM prediction_requests", "left_text")})"""

ANSWERED_REQUESTS = f"""
WITH requests AS MATERIALIZED ({REQUESTS}),
answers AS (
    SELECT request_id, list(w3 ORDER BY p DESC, w3)[:3] AS suggestions
    FROM requests JOIN ({STORED_MODEL}) USING (w1, w2)
    WHERE starts_with(w3, prefix) GROUP BY request_id)
SELECT requests.*, coalesce(suggestions, []) AS suggestions
FROM requests LEFT JOIN answers USING (request_id)"""
