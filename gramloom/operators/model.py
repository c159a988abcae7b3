"""Scoring trigrams with the built-in interpolation formula, and ranking the predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, least, lit, log, when

from gramloom.functions import smoothing
from gramloom.functions.ngrams import CONTEXT, TRIGRAM
from gramloom.operators.counts import ngram_counts
from gramloom.operators.ranking import first_per_group, add_row_numbers
from gramloom.operators.statistics import compute_trigram_stats
from gramloom.operators.surroundings import compute_text_stats
from gramloom.operators.words import WordRule, extract_words
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import sort_for_write


def build_model(corpus: DataFrame, rule: WordRule) -> DataFrame:
    """Build a sorted trigram model from a corpus with a ``line`` column."""
    return order_predictions(score_counts(ngram_counts(extract_words(corpus, rule))))


def score_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute trigram probabilities from a count table, optionally per ``by`` group."""
    return trigram_probability(compute_trigram_stats(counts, by)).select(
        *by, *TRIGRAM, "p"
    )


def score_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like `score_counts`, but directly from ``words``, for when the counts are not reused."""
    return trigram_probability(compute_text_stats(words, by)).select(*by, *TRIGRAM, "p")


def add_interpolation_weights(stats: DataFrame) -> DataFrame:
    """Add ``k2`` and ``k3``, the weights of the bigram and trigram estimates."""
    return stats.withColumns(
        {
            "k2": smoothing.confidence_weight(col("n2")),
            "k3": smoothing.confidence_weight(col("n3")),
        }
    )


def explain_probability(stats: DataFrame) -> DataFrame:
    """Add the interpolation weights and the trigram, bigram and unigram terms."""
    return add_interpolation_weights(stats).withColumns(smoothing.terms())


def trigram_probability(stats: DataFrame) -> DataFrame:
    """Add ``p``. A term whose denominator is 0, as for an unseen context, contributes nothing."""
    trigram, bigram, unigram = (
        coalesce(term, lit(0.0)) for term in smoothing.terms().values()
    )
    p = trigram + bigram + unigram
    return add_interpolation_weights(stats).select(*stats.columns, p.alias("p"))


def has_positive_denominators() -> Column:
    """Return a condition that is true when all three denominators are positive."""
    return least("c0", "c1", "c2") > 0


def candidate_sort_order() -> list[Column]:
    """Return the sort order within a context: ``p`` descending, ties broken by code point."""
    return [desc("p"), asc("w3")]


def order_predictions(model: DataFrame) -> DataFrame:
    """Sort a model by context, then by descending ``p``. A large context spans several tasks."""
    # A global sort samples its input first, so materialize to avoid computing the model twice.
    return sort_for_write(materialize(model), *CONTEXT, *candidate_sort_order())


def with_candidate_rank(model: DataFrame) -> DataFrame:
    """Add ``place``, each candidate's rank in its context, and sort by context and rank."""
    ranked = add_row_numbers(model, CONTEXT, candidate_sort_order(), "place")
    return ranked.withColumn("place", col("place").cast("int"))


def get_best_next_words(model: DataFrame) -> DataFrame:
    """Return the most likely candidate for each context."""
    return first_per_group(model, CONTEXT, candidate_sort_order())


def cast_probability_to_float(model: DataFrame) -> DataFrame:
    """Convert a model to its storage schema, with ``p`` as a 32-bit float."""
    return model.select(*TRIGRAM, col("p").cast("float"))


def deduplicate_trigrams(model: DataFrame) -> DataFrame:
    """Deduplicate trigrams, keeping the highest ``p``.

    ``copies`` is the number of input rows, and ``conflicting`` is true if their ``p`` differs.
    """
    return model.groupBy(*TRIGRAM).agg(
        F.max("p").alias("p"),
        count("*").alias("copies"),
        (F.min("p") < F.max("p")).alias("conflicting"),
    )


def prune_by_gain(
    stats: DataFrame, min_count: int = 2, min_gain: float = 3.0
) -> DataFrame:
    """Return the trigrams that meet ``min_count`` and ``min_gain``, with ``gain`` and ``p``.

    The gain is the corpus log-likelihood that would be lost by replacing the trigram estimate with
    the bigram estimate (Seymore and Rosenfeld, 1996).
    """
    n3 = col("n3")
    gain = n3 * (log(n3 / col("c2")) - log(col("n2") / col("c1")))
    retained = stats.withColumn("gain", gain).where(
        (n3 >= min_count) & (col("gain") >= min_gain)
    )
    return trigram_probability(retained).select(*TRIGRAM, "gain", "p")


def compare_models(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare each context's top prediction in two models and report the change as ``status``."""
    old_best = get_best_next_words(old).select(*CONTEXT, col("w3").alias("old_best"))
    new_best = get_best_next_words(new).select(*CONTEXT, col("w3").alias("new_best"))
    status = (
        when(col("old_best").isNull(), "added")
        .when(col("new_best").isNull(), "dropped")
        .when(col("old_best") == col("new_best"), "same")
        .otherwise("changed")
    )
    return old_best.join(new_best, list(CONTEXT), "full").withColumn("status", status)
