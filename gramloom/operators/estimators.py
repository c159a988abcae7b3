"""Alternative probability estimators: Kneser-Ney, Good-Turing and deleted estimation.

Frequency-of-frequencies tables are small: ``N`` occurrences produce fewer than ``sqrt(2N)``
distinct counts ``r``. This bounds the size of the window partitions used in this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, pmod, stack, when

from gramloom.functions.ngrams import CONTEXT, TRIGRAM
from gramloom.operators.counts import ngram_counts, select_order
from gramloom.operators.skew import lookup_each
from gramloom.sources.scratch import materialize, materialize_by_order


def kneser_ney(counts: DataFrame, discount: float = 0.75) -> DataFrame:
    """Compute each observed trigram's interpolated Kneser-Ney ``p`` and its context's ``backoff``.

    The lower orders use continuation counts, the number of distinct words that precede an n-gram,
    instead of raw frequencies (Kneser and Ney, 1995).
    """
    counts = materialize_by_order(counts)
    bigrams = select_order(counts, 2)
    trigrams = select_order(counts, 3).drop("n")
    continuations = bigrams.groupBy(col("w2").alias("w3")).agg(
        count("*").alias("endings")
    )
    suffixes = materialize(trigrams.groupBy("w2", "w3").agg(count("*").alias("cnt")))

    context_aggs = [F.sum("cnt").alias("total"), count("*").alias("types")]
    discount_mass = discount * col("types")
    interpolated = (col("cnt") - discount + discount_mass * col("lower")) / col("total")

    histories = suffixes.groupBy("w2").agg(*context_aggs)
    bigram_probs = (
        lookup_each(suffixes, [(histories, ["w2"]), (continuations, ["w3"])])
        .withColumn("lower", col("endings") / bigrams.agg(count("*")).scalar())
        .select("w2", "w3", interpolated.alias("lower"))
    )
    contexts = trigrams.groupBy(*CONTEXT).agg(*context_aggs)
    return lookup_each(
        trigrams, [(bigram_probs, ["w2", "w3"]), (contexts, CONTEXT)]
    ).select(
        *TRIGRAM,
        interpolated.alias("p"),
        (discount_mass / col("total")).alias("backoff"),
    )


def good_turing(counts: DataFrame) -> DataFrame:
    """Compute ``types``, ``adjusted`` count and ``unseen_mass`` per order ``n`` and count ``r``."""
    r, types = col("r"), col("types")
    frequencies = (
        counts.where(col("n") > 0)
        .groupBy("n", col("cnt").alias("r"))
        .agg(count("*").alias("types"))
    )
    order_window = Window.partitionBy("n")
    r_window = order_window.orderBy("r")
    next_types = when(lead("r").over(r_window) == r + 1, lead("types").over(r_window))
    singletons = F.sum(when(r == 1, types).otherwise(0)).over(order_window)
    return frequencies.withColumns(
        {
            "adjusted": (r + 1.0) * next_types / types,
            "unseen_mass": singletons
            / F.sum(r.cast("double") * types).over(order_window),
        }
    )


def deleted_estimates(words: DataFrame) -> DataFrame:
    """Estimate the probability ``p`` of a trigram seen ``r`` times in half of the corpus.

    Rows are split into two folds by ``line_id`` parity, and each fold serves as held-out data for
    the other (Jelinek and Mercer, 1985).
    """
    parity = pmod("line_id", lit(2))
    fold_counts = ngram_counts(
        words, weights={"even": 1 - parity, "odd": parity}, orders=[3]
    )
    stacked = fold_counts.select(
        stack(lit(2), "even", "odd", "odd", "even").alias("r", "other")
    )
    frequencies = (
        stacked.where(col("r") > 0)
        .groupBy("r")
        .agg(count("*").alias("types"), F.sum("other").alias("held_out"))
    )
    fold_size = F.sum(col("r") * col("types")).over(Window.partitionBy()) / 2
    return frequencies.withColumn("p", col("held_out") / (col("types") * fold_size))
