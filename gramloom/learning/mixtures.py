"""Fitting the weights of mixed language models to held-out text by expectation-maximisation."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    log,
    sort_array,
    struct,
    transform,
)

from gramloom.functions.smoothing import safe_ratio
from gramloom.operators.counts import count_order, select_order, trigrams
from gramloom.operators.evaluation import add_heldout_stats
from gramloom.operators.ranking import add_row_numbers
from gramloom.operators.skew import lookup, match
from gramloom.sources.scratch import materialize, materialize_by_order
from gramloom.sources.tables import create_literal_table


class Mixture(NamedTuple):
    """Mixing weights, and the perplexity of the trials under them."""

    weights: list[float]
    perplexity: float


def iterate_mixture_em(
    trials: DataFrame, estimates: Sequence[Column]
) -> Iterator[Mixture]:
    """Yield the mixture: first with equal weights, then after each further iteration.

    ``trials`` has a weight ``cnt``, and ``estimates`` are a few components' probabilities of a
    trial, of which one at least must be positive. Each iteration is one aggregation over the
    stored trials. Without trials there is no mixture.
    """
    names = [f"q{index}" for index in range(len(estimates))]
    stored = materialize(trials.select(*estimates, "cnt").toDF(*names, "cnt"))
    weights = [1 / len(names)] * len(names)
    while True:
        shares = [col("weights")[index] * col(name) for index, name in enumerate(names)]
        mixed = sum(shares[1:], shares[0])
        terms = [log(mixed), *(share / mixed for share in shares)]
        # Generated as a row, the weights stay out of the compiled code, which is then reused.
        weighted = stored.withColumn("weights", explode(lit([weights])))
        means = [F.sum(col("cnt") * term) / F.sum("cnt") for term in terms]
        log_p, *updated = weighted.agg(*means).first()
        if log_p is None:
            return
        yield Mixture(weights, math.exp(-log_p))
        weights = updated


def fit_order_weights(
    heldout: DataFrame, counts: DataFrame, iterations: int = 20
) -> DataFrame:
    """The unigram, bigram and trigram weights ``l1, l2, l3`` and perplexity after each iteration.

    The trials are the held-out trigrams whose last word was counted.
    """
    # Most trigrams of a text occur once, so counting them first would cost more than it saves.
    stats = add_heldout_stats(trigrams(heldout.select("words")).drop("pos"), counts)
    trials = stats.where(col("n1") > 0).withColumn("cnt", lit(1))
    estimates = [safe_ratio("n1", "c0"), safe_ratio("n2", "c1"), safe_ratio("n3", "c2")]
    fits = islice(iterate_mixture_em(trials, estimates), 1, iterations + 1)
    rows = [
        (number, *fit.weights, fit.perplexity)
        for number, fit in enumerate(fits, start=1)
    ]
    schema = "iteration int, l1 double, l2 double, l3 double, perplexity double"
    return create_literal_table(heldout.sparkSession, rows, schema)


def fit_genre_weights(
    heldout: DataFrame, counts: DataFrame, iterations: int = 20
) -> DataFrame:
    """For each genre of held-out text, the ``weight`` of each ``model_genre``'s bigram model.

    ``counts`` holds the total, words and pairs of each ``model_genre``. The weights are a table
    and a trial lists only the models that have seen it, so there may be any number of genres.
    """
    counts = materialize_by_order(counts)
    texts = heldout.dropna(subset="genre").withColumnRenamed("genre", "text_genre")
    firsts = select_order(counts, 1).select(
        "model_genre", "w1", col("cnt").alias("first")
    )
    pairs = lookup(select_order(counts, 2), firsts, ["model_genre", "w1"])
    estimates = pairs.select(
        "model_genre", "w1", "w2", safe_ratio("cnt", "first").alias("q")
    )
    seen = materialize(
        count_order(texts, 2, ["text_genre"]).join(estimates, ["w1", "w2"])
    )

    both = ["text_genre", "model_genre"]
    slots = materialize(
        add_row_numbers(seen.select(*both).distinct(), both[:1], both[1:], "slot")
    )
    trials = materialize(
        lookup(seen, slots, both)
        .groupBy("text_genre", "w1", "w2", "cnt")
        .agg(
            collect_list(struct(col("slot").cast("int").alias("slot"), "q")).alias(
                "models"
            )
        )
        .drop("w1", "w2")
    )
    # Only the ratios within a text genre matter until the end, so equal masses are equal weights.
    masses = slots.withColumn("mass", lit(1.0))
    for _ in range(iterations):
        masses = _run_em_step(trials, masses)

    weight = col("mass") / F.sum("mass").over(Window.partitionBy("text_genre"))
    fitted = masses.select("text_genre", "slot", weight.alias("weight"))
    models = select_order(counts, 0).agg(collect_list("model_genre")).scalar()
    every = (
        slots.select("text_genre").distinct().withColumn("model_genre", explode(models))
    )
    known = match(slots, fitted, ["text_genre", "slot"]).drop("slot")
    return match(every, known, both, "left").fillna(0.0, "weight")


def _run_em_step(trials: DataFrame, masses: DataFrame) -> DataFrame:
    """Divide each trial among its models by mass times estimate, and sum that as their new mass."""
    in_order = sort_array(collect_list(struct("slot", "mass")))["mass"].alias("masses")
    by_genre = materialize(masses.groupBy("text_genre").agg(in_order))
    weighted = lookup(trials, by_genre, ["text_genre"])
    claims = transform(
        "models", lambda model: get("masses", model["slot"] - 1) * model["q"]
    )
    mixed = aggregate("claims", lit(0.0), lambda total, claim: total + claim)
    return (
        weighted.withColumn("claims", claims)
        .withColumn("unit", col("cnt") / mixed)
        .select("text_genre", "unit", inline(arrays_zip("models", "claims")))
        .groupBy("text_genre", "models.slot")
        .agg(F.sum(col("claims") * col("unit")).alias("mass"))
    )
