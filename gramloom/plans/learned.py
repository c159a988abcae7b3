"""Machine learning plans: mixture weights, word similarity, predictors and classifiers."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gramloom.functions.ngrams import CONTEXT
from gramloom.learning import genres, mixtures, next_word, ranker
from gramloom.learning.classes import cluster_words
from gramloom.learning.vectors import build_word_vectors
from gramloom.operators.counts import ngram_counts, trigrams
from gramloom.operators.similarity import find_similar_by_followers
from gramloom.plans import sql_parts as sql
from gramloom.plans.inputs import Inputs, output_path
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import save_table

# Train/test split: the ranker trains on requests before this timestamp and scores the rest.
RANKER_CUTOFF = datetime(2024, 3, 11, tzinfo=UTC)


def fit_interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unigram, bigram and trigram weights to held-out text with 20 EM iterations."""
    inputs = Inputs(spark, data_dir)
    heldout = inputs.heldout_words()
    counts = ngram_counts(inputs.corpus_words(), needed_for=heldout)
    return mixtures.fit_order_weights(heldout, counts)


FIT_INTERPOLATION_WEIGHTS_SQL = f"""
WITH RECURSIVE trials AS MATERIALIZED (
    SELECT n1 / c0 AS q1, if(c1 = 0, 0, n2 / c1) AS q2, if(c2 = 0, 0, n3 / c2) AS q3
    FROM ({sql.HELDOUT_STATISTICS}) WHERE n1 > 0),
fits(iteration, l1, l2, l3) AS (
    SELECT 0, 1 / 3, 1 / 3, 1 / 3
    UNION ALL
    SELECT iteration + 1, avg(l1 * q1 / m), avg(l2 * q2 / m), avg(l3 * q3 / m)
    FROM (SELECT *, l1 * q1 + l2 * q2 + l3 * q3 AS m FROM fits, trials WHERE iteration < 20)
    GROUP BY iteration)
SELECT iteration, l1, l2, l3, exp(-avg(ln(l1 * q1 + l2 * q2 + l3 * q3))) AS perplexity
FROM fits, trials WHERE iteration > 0 GROUP BY ALL"""


def fit_genre_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mixture weights over the per-genre bigram models for each genre of held-out text."""
    inputs = Inputs(spark, data_dir)
    heldout = inputs.heldout_words()
    words = inputs.genre_words()
    counts = ngram_counts(words, ["model_genre"], orders=[0, 1, 2], needed_for=heldout)
    return mixtures.fit_genre_weights(heldout, counts)


FIT_GENRE_MIXTURE_SQL = f"""
WITH RECURSIVE counted AS MATERIALIZED (FROM ({sql.GENRE_COUNTS}) WHERE part IS NOT NULL),
estimates AS (
    SELECT part AS model_genre, w1, pair.w2, pair.cnt / single.cnt AS q
    FROM counted pair JOIN counted single USING (part, w1) WHERE pair.n = 2 AND single.n = 1),
trials AS MATERIALIZED (
    SELECT genre AS text_genre, model_genre, heldout_id, pos, coalesce(q, 0) AS estimate
    FROM (
        FROM ({sql.windows(sql.HELDOUT_WORDS)}), (SELECT DISTINCT part AS model_genre FROM counted))
    LEFT JOIN estimates USING (model_genre, w1, w2) WHERE genre IS NOT NULL
    QUALIFY max(q) OVER (PARTITION BY heldout_id, pos) > 0),
fits(iteration, text_genre, model_genre, weight) AS (
    SELECT 0, text_genre, model_genre, 1 / count(*) OVER (PARTITION BY text_genre)
    FROM trials GROUP BY text_genre, model_genre
    UNION ALL
    SELECT iteration + 1, text_genre, model_genre, avg(share)
    FROM (
        SELECT *, weight * estimate
            / sum(weight * estimate) OVER (PARTITION BY heldout_id, pos) AS share
        FROM fits JOIN trials USING (text_genre, model_genre) WHERE iteration < 20)
    GROUP BY ALL)
SELECT text_genre, model_genre, weight FROM fits WHERE iteration = 20"""


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar word pairs by the Jaccard similarity of their next-word sets."""
    return find_similar_by_followers(Inputs(spark, data_dir).corpus_words())


SIMILAR_WORDS_SQL = f"""
WITH edges AS MATERIALIZED (
    SELECT w1, w2, count(*) OVER (PARTITION BY w1) AS size
    FROM ({sql.CORPUS_COUNTS}) WHERE n = 2 QUALIFY size >= 5)
SELECT a.w1 AS word_a, b.w1 AS word_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM edges a JOIN edges b ON a.w2 = b.w2 AND a.w1 < b.w1
GROUP BY a.w1, b.w1, a.size, b.size HAVING similarity >= 0.3e0"""


def learn_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save 64-dimensional embeddings for words that occur at least five times."""
    counts = Inputs(spark, data_dir).corpus_counts(orders=[1, 2])
    return save_table(build_word_vectors(counts), output_path(spark, "vectors"))


def learn_word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster words that occur at least five times into 64 classes and save the assignments."""
    counts = Inputs(spark, data_dir).corpus_counts(orders=[1, 2])
    return save_table(cluster_words(counts), output_path(spark, "classes"))


def learn_next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a vocabulary-sized next-word predictor and apply it to held-out contexts."""
    inputs = Inputs(spark, data_dir)
    predictor = next_word.train_predictor(inputs.corpus_counts())
    saved_predictor = save_table(predictor, output_path(spark, "predictor"))
    contexts = trigrams(inputs.heldout_words()).select(*CONTEXT).distinct()
    return next_word.predict_next_words(contexts, saved_predictor)


def learn_suggestion_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a ranker on earlier requests; return its top suggestion for each later one."""
    inputs = Inputs(spark, data_dir)
    path = output_path(spark, "ranker")
    requests = materialize(inputs.requests("arrived_at", "next_word"))
    model = materialize(inputs.model())
    is_train = col("arrived_at") < RANKER_CUTOFF
    ranker.train_ranker(requests.where(is_train), model).save(path)
    test_requests = requests.where(~is_train).drop("next_word")
    return ranker.rank_requests(test_requests, model, ranker.Ranker.load(spark, path))


def classify_book_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a genre model and make a leave-one-out prediction for each book with words."""
    inputs = Inputs(spark, data_dir)
    features = materialize(
        genres.build_book_features(inputs.corpus_words(), inputs.table("books"))
    )
    model = save_table(genres.train_genre_model(features), output_path(spark, "genres"))
    return genres.predict_genres(features, model)
