"""Naive Bayes genre classification of books from their word counts.

The model is a DataFrame of counts, so it scales with the vocabulary and a book's contribution can
be subtracted from it. Each labelled book is scored leave-one-out, against all other books.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, log1p, try_divide, when

from gramloom.operators.counts import word_counts
from gramloom.operators.ranking import first_per_group
from gramloom.operators.skew import lookup
from gramloom.sources.scratch import materialize

# Additive smoothing: SMOOTHING / corpus size is added to each word's rate in every genre.
SMOOTHING = 30.0

# Occurs exactly once per book, so its count in a genre gives that genre's prior.
_BIAS_FEATURE = ""


def build_book_features(words: DataFrame, books: DataFrame) -> DataFrame:
    """Return ``word, cnt`` rows with ``genre`` and total ``words`` per non-empty catalogued book."""
    counts = materialize(word_counts(words.dropna(subset="book_id"), ["book_id"]))
    book_sizes = counts.groupBy("book_id").agg(F.sum("cnt").alias("words"))
    book_metadata = materialize(
        books.select("book_id", "genre").join(book_sizes, "book_id")
    )
    bias_rows = book_metadata.withColumns({"word": lit(_BIAS_FEATURE), "cnt": lit(1)})
    return lookup(counts, book_metadata, ["book_id"]).unionByName(bias_rows)


def train_genre_model(features: DataFrame) -> DataFrame:
    """Count each ``word`` per genre and attach the genre and corpus word totals."""
    features = materialize(features)
    labelled = features.dropna(subset="genre").withColumnRenamed(
        "genre", "predicted_genre"
    )
    counts = labelled.groupBy("predicted_genre", "word").agg(
        F.sum("cnt").alias("genre_cnt")
    )
    totals = (
        _select_book_rows(labelled)
        .groupBy("predicted_genre")
        .agg(F.sum("words").alias("genre_words"))
    )
    totals = totals.withColumn(
        "corpus_words", _select_book_rows(features).agg(F.sum("words")).scalar()
    )
    return lookup(counts, materialize(totals), ["predicted_genre"])


def predict_genres(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return each book's ``predicted_genre``, or null if no other book is labelled.

    Books with a ``genre`` are assumed to be in the training data, so their own counts are
    subtracted from the model (leave-one-out).
    """
    features = materialize(features)
    books = _select_book_rows(features).select("book_id", "words")
    is_own_genre = col("genre").eqNullSafe(col("predicted_genre")).cast("int")
    leave_one_out_cnt = col("genre_cnt") - is_own_genre * col("cnt")
    rate = try_divide(
        leave_one_out_cnt, col("genre_words") - is_own_genre * col("words")
    )
    smoothing_rate = SMOOTHING / col("corpus_words")
    # Relative to the smoothing rate, a word unseen in a genre scores 0, so the model stays sparse.
    log_score = when(col("word") == _BIAS_FEATURE, log(leave_one_out_cnt)).otherwise(
        col("cnt") * log1p(rate / smoothing_rate)
    )
    scores = (
        lookup(features, model, ["word"])
        .where(leave_one_out_cnt > 0)
        .select("book_id", "predicted_genre", log_score.alias("evidence"))
        .groupBy("book_id", "predicted_genre")
        .agg(F.sum("evidence").alias("score"))
    )
    predictions = first_per_group(
        scores, ["book_id"], [desc("score"), "predicted_genre"]
    )
    return books.join(predictions.drop("score"), "book_id", "left")


def _select_book_rows(features: DataFrame) -> DataFrame:
    return features.where(col("word") == _BIAS_FEATURE)
