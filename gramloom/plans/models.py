"""Plans for alternative model estimators, pruning and compression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gramloom.functions.ngrams import TRIGRAM
from gramloom.functions.text import HEBREW
from gramloom.jobs import merging
from gramloom.jobs.build import build_model_per_group
from gramloom.operators import backoff, estimators, vocabulary
from gramloom.operators.counts import marked_ngram_counts, ngram_counts, with_ngram_text
from gramloom.operators.evaluation import backoff_perplexities, with_genre
from gramloom.operators.model import prune_by_gain, trigram_probability
from gramloom.operators.pruning import entropy_prune
from gramloom.operators.statistics import compute_trigram_stats
from gramloom.plans import sql_parts as sql
from gramloom.plans.inputs import DOCUMENT_RULE, Inputs, output_path
from gramloom.sources import layouts
from gramloom.sources.arpa import read_arpa, write_arpa
from gramloom.sources.corpus import split_document_lines
from gramloom.sources.scratch import materialize, materialize_by_order
from gramloom.sources.tables import save_table, write_sorted
from gramloom.sources.tsv import BadLinePolicy, write_tsv

# Maximum fraction of bigrams and trigrams retained by entropy pruning.
PRUNING_BUDGET = 0.25


def trigram_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six counts for each corpus trigram, for testing other smoothing formulas."""
    return compute_trigram_stats(Inputs(spark, data_dir).corpus_counts())


TRIGRAM_STATISTICS_SQL = (
    f"SELECT * EXCLUDE (part) FROM ({sql.statistics(sql.CORPUS_COUNTS)})"
)


def frequency_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model from the 3-gram dataset, weighting each record by its ``occurrences``."""
    inputs = Inputs(spark, data_dir)
    quarantine = BadLinePolicy(output_path(spark, "quarantine"))
    quarantine.handle(
        layouts.RECORDS.malformed(inputs.table("ngram_records")), layouts.RECORDS
    )
    counts = ngram_counts(inputs.record_words(), weights={"cnt": col("occurrences")})
    scored = trigram_probability(compute_trigram_stats(counts))
    return scored.select(*TRIGRAM, col("n3").alias("weight"), "p")


FREQUENCY_WEIGHTED_MODEL_SQL = f"""
SELECT w1, w2, w3, n3 AS weight, p
FROM ({sql.scored(sql.statistics(sql.counts(sql.RECORD_WORDS, weight="occurrences")))})"""


def model_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate model for each document language in a single run."""
    lines = split_document_lines(Inputs(spark, data_dir).text("documents"))
    return build_model_per_group(
        lines, output_path(spark, "models"), DOCUMENT_RULE, "lang"
    )


MODEL_PER_LANGUAGE_SQL = f"""
SELECT part AS lang, w1, w2, w3, p
FROM ({sql.scored(sql.statistics(sql.counts(sql.DOCUMENT_WORDS, part="lang")))})
WHERE part IS NOT NULL"""


def closed_vocabulary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model with rare words mapped to ``<unk>``, so unseen words also get predictions."""
    counts = vocabulary.replace_rare_words(Inputs(spark, data_dir).corpus_counts())
    scored = trigram_probability(compute_trigram_stats(counts))
    return scored.select(*TRIGRAM, col("n3").alias("cnt"), "p")


_FOLDED_WORDS = f"""
SELECT list(word ORDER BY pos) AS words
FROM (
    SELECT line, pos, if(count(*) OVER (PARTITION BY w1) < 3, '<unk>', w1) AS word
    FROM ({sql.windows(f"SELECT row_number() OVER () AS line, words FROM ({sql.CORPUS_WORDS})")}))
GROUP BY line"""

CLOSED_VOCABULARY_MODEL_SQL = f"""
SELECT w1, w2, w3, n3 AS cnt, p FROM ({sql.scored(sql.statistics(sql.counts(_FOLDED_WORDS)))})"""


def kneser_ney_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every corpus trigram with interpolated Kneser-Ney smoothing."""
    return estimators.kneser_ney(Inputs(spark, data_dir).corpus_counts(orders=[2, 3]))


KNESER_NEY_MODEL_SQL = f"""
WITH counted AS MATERIALIZED ({sql.CORPUS_COUNTS}),
first_order AS (
    SELECT w2 AS w3, count(*) / sum(count(*)) OVER () AS p1 FROM counted WHERE n = 2 GROUP BY w2),
second_order AS (
    SELECT w2, w3, (a - 0.75e0 + 0.75e0 * count(*) OVER middle * p1) / sum(a) OVER middle AS p2
    FROM (SELECT w2, w3, count(*) AS a FROM counted WHERE n = 3 GROUP BY ALL)
    JOIN first_order USING (w3) WINDOW middle AS (PARTITION BY w2))
SELECT w1, w2, w3,
    (cnt - 0.75e0 + 0.75e0 * count(*) OVER context * p2) / sum(cnt) OVER context AS p,
    0.75e0 * count(*) OVER context / sum(cnt) OVER context AS backoff
FROM counted JOIN second_order USING (w2, w3) WINDOW context AS (PARTITION BY w1, w2)"""


def modified_kneser_ney_five_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 5-gram back-off model of the corpus with modified Kneser-Ney smoothing, in log10."""
    counts = marked_ngram_counts(Inputs(spark, data_dir).corpus_words(), order=5)
    return backoff.in_log10(backoff.modified_kneser_ney(counts, order=5))


def good_turing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts of counts, Good-Turing counts and unseen mass for the stored n-grams."""
    return estimators.good_turing(Inputs(spark, data_dir).counts())


GOOD_TURING_COUNTS_SQL = f"""
WITH tally AS (
    SELECT n, cnt AS r, count(*) AS types FROM ({sql.STORED_COUNTS}) WHERE n > 0 GROUP BY ALL)
SELECT t.*, (t.r + 1) * above.types / t.types AS adjusted,
    sum(if(t.r = 1, t.types, 0)) OVER same / sum(t.r * t.types) OVER same AS unseen_mass
FROM tally t LEFT JOIN tally above ON above.n = t.n AND above.r = t.r + 1
WINDOW same AS (PARTITION BY t.n)"""


def deleted_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a trigram seen r times using two-fold cross-validation."""
    return estimators.deleted_estimates(Inputs(spark, data_dir).corpus_words())


DELETED_ESTIMATION_SQL = f"""
WITH halves AS MATERIALIZED (
    FROM ({sql.counts(sql.CORPUS_WORDS, part="(line_id % 2 = 0)")}) WHERE n = 3)
SELECT own.cnt AS r, count(*) AS types, coalesce(sum(other.cnt), 0)::BIGINT AS held_out,
    held_out / (types * (SELECT sum(cnt) FROM halves) / 2) AS p
FROM halves own LEFT JOIN halves other
    ON other.part <> own.part AND (other.w1, other.w2, other.w3) = (own.w1, own.w2, own.w3)
GROUP BY own.cnt"""


def prune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune trigrams by log-likelihood gain over the bigram estimate and write the rest as TSV."""
    pruned = materialize(
        prune_by_gain(compute_trigram_stats(Inputs(spark, data_dir).corpus_counts()))
    )
    write_tsv(pruned, output_path(spark, "pruned"), layouts.MODEL)
    return pruned


PRUNE_MODEL_SQL = f"""
SELECT w1, w2, w3, n3 * (ln(n3 / c2) - ln(n2 / c1)) AS gain, p
FROM ({sql.CORPUS_MODEL}) WHERE n3 >= 2 AND gain >= 3"""


def encode_compact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored model for on-device use and write it, sorted by ID, with its dictionary."""
    model = materialize(Inputs(spark, data_dir).model())
    dictionary = save_table(
        vocabulary.build_model_dictionary(model), output_path(spark, "dictionary")
    )
    encoded = vocabulary.encode_model(model, dictionary)
    return write_sorted(encoded, output_path(spark, "coded"), *vocabulary.WORD_IDS)


ENCODE_COMPACT_MODEL_SQL = f"""
WITH model AS MATERIALIZED ({sql.STORED_MODEL}),
dictionary AS (
    SELECT word, row_number() OVER (ORDER BY word)
    FROM (SELECT DISTINCT unnest([w1, w2, w3]) AS word FROM model))
SELECT id1, id2, id3, least(255, floor(-10 * ln(p::DOUBLE)))::INT AS cost
FROM model JOIN dictionary a(w1, id1) USING (w1) JOIN dictionary b(w2, id2) USING (w2)
JOIN dictionary c(w3, id3) USING (w3)"""


def _witten_bell_model(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = Inputs(spark, data_dir).corpus_counts(orders=[1, 2, 3])
    return materialize_by_order(backoff.witten_bell(with_ngram_text(counts)))


def export_backoff_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Witten-Bell back-off model of the corpus in log10 and export it in ARPA format."""
    model = backoff.in_log10(_witten_bell_model(spark, data_dir))
    write_arpa(model, output_path(spark, "arpa"), order=3)
    return model


EXPORT_BACKOFF_MODEL_SQL = f"""
WITH counted AS MATERIALIZED ({sql.CORPUS_COUNTS}),
after_word AS (SELECT w1, sum(cnt) AS s, count(*) AS t FROM counted WHERE n = 2 GROUP BY ALL),
after_pair AS (SELECT w1, w2, sum(cnt) AS s, count(*) AS t FROM counted WHERE n = 3 GROUP BY ALL),
singles AS (SELECT w1, cnt / sum(cnt) OVER () AS p FROM counted WHERE n = 1),
pairs AS (
    SELECT w1, w2, (cnt + t * lower) / (s + t) AS p
    FROM counted JOIN after_word USING (w1) JOIN singles x(w2, lower) USING (w2) WHERE n = 2),
triples AS (
    SELECT w1, w2, w3, (cnt + t * lower) / (s + t) AS p
    FROM counted JOIN after_pair USING (w1, w2) JOIN pairs x(w2, w3, lower) USING (w2, w3))
SELECT 1 AS n, w1 AS ngram, log10(p) AS log_p, log10(t / (s + t)) AS log_backoff
FROM singles LEFT JOIN after_word USING (w1)
UNION ALL
SELECT 2, w1 || ' ' || w2, log10(p), log10(t / (s + t))
FROM pairs LEFT JOIN after_pair USING (w1, w2)
UNION ALL
SELECT 3, {sql.NGRAM}, log10(p), NULL FROM triples"""


def score_exported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model to ARPA, read it back and compute its held-out perplexity per genre."""
    path = output_path(spark, "arpa")
    write_arpa(backoff.in_log10(_witten_bell_model(spark, data_dir)), path, order=3)
    heldout = Inputs(spark, data_dir).heldout_words()
    return backoff_perplexities(heldout, read_arpa(spark, path), order=3)


SCORE_EXPORTED_MODEL_SQL = f"""
WITH model AS MATERIALIZED ({EXPORT_BACKOFF_MODEL_SQL}),
trials AS (
    SELECT genre, w1 AS word, lag(w1) OVER line AS last_word,
        lag(w1, 2) OVER line || ' ' || last_word AS last_pair
    FROM ({sql.windows(sql.HELDOUT_WORDS)}) WINDOW line AS (PARTITION BY heldout_id ORDER BY pos)),
scores AS (
    SELECT genre, coalesce(triple.log_p, coalesce(after_pair.log_backoff, 0)
        + coalesce(pair.log_p, coalesce(after_word.log_backoff, 0) + single.log_p)) AS score
    FROM trials
    LEFT JOIN model triple ON triple.ngram = last_pair || ' ' || word
    LEFT JOIN model pair ON pair.ngram = last_word || ' ' || word
    LEFT JOIN model single ON single.ngram = word
    LEFT JOIN model after_pair ON after_pair.ngram = last_pair
    LEFT JOIN model after_word ON after_word.ngram = last_word)
SELECT coalesce(genre, 'unknown') AS genre, count(score) AS scored, count(*) - scored AS skipped,
    pow(10, -avg(score)) AS perplexity
FROM scores GROUP BY 1"""


def entropy_prune_backoff_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the Witten-Bell model to 25% of its bigrams and trigrams, renormalized, in log10."""
    model = _witten_bell_model(spark, data_dir)
    max_ngrams = int(model.where(col("n") > 1).count() * PRUNING_BUDGET)
    return backoff.in_log10(entropy_prune(model, max_ngrams))


def merge_backoff_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored per-genre back-off models with equal weights and export the result as ARPA."""
    inputs = Inputs(spark, data_dir)
    model_dir = output_path(spark, "genre_models")
    lines = with_genre(inputs.text("corpus_lines"), inputs.table("books"))
    merging.build_backoff_models(
        lines, model_dir, "model_genre", HEBREW, inputs.table("stop_words")
    )
    return merging.merge_stored_models(spark, model_dir, output_path(spark, "arpa"))
