"""Analyze language trends over time from records with ``words``, ``pub_year``, ``occurrences``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, log, pmod, try_divide

from gramloom.functions.ngrams import join_words
from gramloom.operators.counts import bigrams, padded_ngrams
from gramloom.operators.skew import lookup_each
from gramloom.sources.scratch import materialize


def find_collocations(
    records: DataFrame, min_weight: int = 20, min_npmi: float = 0.3
) -> DataFrame:
    """Find the bigrams with high normalised pointwise mutual information (NPMI) per ``decade``."""
    decade = col("pub_year") - pmod("pub_year", lit(10))
    counts = materialize(
        bigrams(records.select(decade.alias("decade"), "occurrences", "words"))
        .groupBy("decade", "w1", "w2")
        .agg(F.sum("occurrences").alias("weight"))
    )
    weight = col("weight").cast("double")
    group_keys = {
        "starting": ["decade", "w1"],
        "ending": ["decade", "w2"],
        "total": ["decade"],
    }
    marginals = [
        (counts.groupBy(*key).agg(F.sum(weight).alias(x)), key)
        for x, key in group_keys.items()
    ]
    pmi = log(weight * col("total") / (col("starting") * col("ending")))
    npmi = coalesce(try_divide(pmi, -log(weight / col("total"))), lit(1.0))
    return (
        lookup_each(counts.where(col("weight") >= min_weight), marginals)
        .select(*counts.columns, npmi.alias("npmi"))
        .where(col("npmi") >= min_npmi)
    )


def compute_yearly_shares(records: DataFrame, radius: int = 3) -> DataFrame:
    """Compute the yearly ``share`` of each text with exactly three words.

    ``smoothed`` is the centred moving average of ``share`` over ``radius`` years on each side.
    """
    prefixes = padded_ngrams(
        records.select("pub_year", "occurrences", "words"), 4
    ).where("pos = 1")
    yearly_counts = materialize(
        prefixes.where(col("w3").isNotNull() & col("w4").isNull())
        .groupBy(join_words("w1", "w2", "w3").alias("ngram"), "pub_year")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    # Years have four digits, which bounds both this broadcast and each n-gram's window partition.
    totals = yearly_counts.groupBy("pub_year").agg(F.sum("occurrences").alias("total"))
    rolling_window = (
        Window.partitionBy("ngram").orderBy("pub_year").rangeBetween(-radius, radius)
    )
    return (
        yearly_counts.join(broadcast(totals), "pub_year")
        .select(
            *yearly_counts.columns, (col("occurrences") / col("total")).alias("share")
        )
        .withColumn("smoothed", F.sum("share").over(rolling_window) / (2 * radius + 1))
    )
