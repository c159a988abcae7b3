"""Relative-entropy pruning of a trigram back-off model (Stolcke, 1998)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    log,
    substring_index,
)

from gramloom.functions.ngrams import join_words
from gramloom.operators.backoff import history, suffix
from gramloom.operators.counts import select_order
from gramloom.operators.ranking import top_k_by_score
from gramloom.operators.skew import lookup, match, with_aggregates
from gramloom.sources.scratch import materialize, materialize_by_order

# Remaining mass below this is floating-point noise: the explicit probabilities already sum to 1.
_MIN_PROBABILITY_MASS = 1e-12


def entropy_prune(model: DataFrame, budget: int) -> DataFrame:
    """Keep all unigrams and the ``budget`` bigrams and trigrams with the highest removal cost.

    Retaining a trigram also retains its two bigrams, which decoders require, and they count towards
    the budget. Retained probabilities are unchanged; back-off weights are recomputed so that every
    history's probabilities sum to 1 again.
    """
    model = materialize_by_order(model)
    costs = materialize_by_order(compute_removal_costs(model))
    top_ngrams = top_k_by_score(
        _with_priority(costs), "priority", ["n", "ngram"], budget
    )
    retained = materialize(top_ngrams.drop("priority"))
    weight = _remaining_mass(F.sum("p")) / _remaining_mass(F.sum("lower"))
    weights = retained.groupBy(history().alias("ngram")).agg(weight.alias("backoff"))
    pruned = select_order(model, 1).drop("backoff").unionByName(retained.drop("lower"))
    return match(pruned, weights, ["ngram"], "left").select(*model.columns)


def compute_removal_costs(model: DataFrame) -> DataFrame:
    """Return each bigram and trigram with its suffix probability ``lower`` and removal ``cost``.

    The cost is the relative entropy between the model and the model without that n-gram.
    """
    model = materialize_by_order(model)
    lower_orders = model.where(col("n") < 3)
    head = substring_index("ngram", " ", 1).alias("head")
    higher_orders = model.where(col("n") > 1).select(
        "n", head, suffix().alias("suffix"), "p"
    )
    suffix_probs = lower_orders.select("ngram", "p").toDF("suffix", "lower")
    ngrams = lookup(higher_orders, suffix_probs, ["suffix"]).withColumn(
        "ngram", join_words("head", "suffix")
    )
    word = substring_index("ngram", " ", -1).alias("word")
    ngrams = materialize(
        ngrams.select("n", history().alias("history"), word, "p", "lower")
    )
    # Union each history's probability into its group as an extra row, instead of joining it.
    history_probs = materialize(_compute_history_probabilities(lower_orders))
    stats = with_aggregates(
        ngrams.unionByName(history_probs, allowMissingColumns=True),
        ["history"],
        {
            "mass": F.sum("p"),
            "lower_mass": F.sum("lower"),
            "history_p": F.max("reached"),
        },
    ).dropna(subset=["word", "history_p"])

    p, lower_p = col("p"), col("lower")
    remaining = _remaining_mass(col("mass"))
    lower_remaining = _remaining_mass(col("lower_mass"))
    new_backoff = (remaining + p) / (lower_remaining + lower_p)
    ngram_loss = p * log(p / (new_backoff * lower_p))
    backed_off_loss = remaining * log(remaining / lower_remaining / new_backoff)
    cost = col("history_p") * (ngram_loss + backed_off_loss)
    ngram = join_words("history", "word").alias("ngram")
    # Cast to single precision so that rounding differences from summation order do not break ties.
    return stats.select("n", ngram, "p", "lower", cost.cast("float").alias("cost"))


def _remaining_mass(mass: Column) -> Column:
    """Return a history's back-off mass, given the sum of its explicit probabilities."""
    return greatest(1 - mass, lit(_MIN_PROBABILITY_MASS))


def _compute_history_probabilities(lower_orders: DataFrame) -> DataFrame:
    unigrams = select_order(lower_orders, 1).select("ngram", "p")
    bigrams = select_order(lower_orders, 2).withColumn("first", history())
    joint_probs = lookup(bigrams, unigrams.toDF("first", "first_p"), ["first"]).select(
        "ngram", col("first_p") * col("p")
    )
    return unigrams.union(joint_probs).toDF("history", "reached")


def _with_priority(costs: DataFrame) -> DataFrame:
    """Set ``priority`` to the maximum cost of an n-gram and the trigrams that depend on it."""
    dependencies = select_order(costs, 3).select(
        explode(array(history(), suffix())).alias("ngram"), "cost"
    )
    max_trigram_costs = dependencies.groupBy("ngram").agg(F.max("cost").alias("needed"))
    priority = greatest("cost", "needed").alias("priority")
    bigrams = match(select_order(costs, 2), max_trigram_costs, ["ngram"], "left")
    higher_orders = costs.where(col("n") > 2).withColumnRenamed("cost", "priority")
    return materialize(
        bigrams.select("n", "ngram", "p", "lower", priority)
    ).unionByName(higher_orders)
