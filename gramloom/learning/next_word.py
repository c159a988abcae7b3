"""A next-word predictor with one row per word: a mixed-order Markov model (Saul and Pereira, 1997).

The model mixes two views of a context: bigrams from its last word (``near``) and skip-bigrams from
its first word (``far``). Each view keeps the top successors per word with discounted probabilities
and assigns the remaining mass to the unigram distribution. Each context word is looked up
independently, so the model also handles contexts that never occur in the corpus.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    transform_values,
    when,
)

from gramloom.functions.ngrams import CONTEXT
from gramloom.functions.smoothing import safe_ratio
from gramloom.learning.mixtures import iterate_mixture_em
from gramloom.operators.counts import select_order
from gramloom.operators.ranking import top_k_per_group
from gramloom.operators.skew import lookup, lookup_each
from gramloom.sources.scratch import materialize, materialize_by_order

DISCOUNT = 0.75

# Maps each view to the context column it conditions on.
_CONTEXT_VIEWS = {"near": "w2", "far": "w1"}


def train_predictor(
    counts: DataFrame, max_successors: int = 16, iterations: int = 8
) -> DataFrame:
    """Fit the model, returning each ``word``'s unigram probability ``base`` and one map per view.

    ``near`` and ``far`` hold the top ``max_successors`` words at offsets one and two, which keeps
    the model size linear in the vocabulary. Their probabilities include the fitted view weights.
    """
    counts = materialize_by_order(counts)
    total = select_order(counts, 0).select("cnt").scalar()
    unigram_probs = (
        select_order(counts, 1).select("w1", col("cnt") / total).toDF("w3", "base")
    )
    successors = materialize(_get_top_successors(counts, max_successors))
    weights = _fit_weights(
        select_order(counts, 3), unigram_probs, successors, iterations
    )

    def build_successor_map(view: str) -> Column:
        entry = struct((weights[view] * _discounted_probability()).alias("p"), "base")
        entries = collect_list(when(col("view") == view, struct("w3", entry)))
        return map_from_entries(entries).alias(view)

    successor_maps = (
        lookup(successors, unigram_probs, ["w3"])
        .groupBy("word")
        .agg(*map(build_successor_map, _CONTEXT_VIEWS))
    )
    return unigram_probs.toDF("word", "base").join(successor_maps, "word", "left")


def predict_next_words(contexts: DataFrame, predictor: DataFrame) -> DataFrame:
    """Return the most likely next word ``guess`` and its probability ``p`` for each ``w1, w2``."""
    predictor = materialize(predictor)

    def merge_entries(_: Column, near: Column, far: Column) -> Column:
        p = coalesce(near["p"], lit(0.0)) + coalesce(far["p"], lit(0.0))
        return struct(p.alias("p"), coalesce(near["base"], far["base"]).alias("base"))

    def score_candidate(word: Column, entry: Column) -> Column:
        return struct(
            (entry["p"] + col("rest") * entry["base"]).alias("p"), word.alias("guess")
        )

    lookup_tables = [
        (predictor.select("word", view).toDF(w, view), [w])
        for view, w in _CONTEXT_VIEWS.items()
    ]
    near, far = (coalesce(view, create_map()) for view in _CONTEXT_VIEWS)
    backoff_mass = aggregate(
        map_values("links"), lit(1.0), lambda acc, entry: acc - entry["p"]
    )
    # Outside the successor maps, only the most frequent word can have the highest probability.
    top_unigram = predictor.agg(
        F.max(struct("base", "word", lit(0.0).alias("p")))
    ).scalar()
    candidates = map_values(transform_values("links", score_candidate))
    best = greatest(
        array_max(candidates), score_candidate(top_unigram["word"], top_unigram)
    )
    return (
        lookup_each(contexts, lookup_tables, "left")
        .withColumn("links", map_zip_with(near, far, merge_entries))
        .withColumn("rest", backoff_mass)
        .withColumn("best", best)
        .select(*CONTEXT, "best.guess", least("best.p", lit(1.0)).alias("p"))
    )


def _discounted_probability(left_out: int = 0) -> Column:
    """Return a successor's discounted probability in its view, excluding ``left_out`` occurrences."""
    discounted_cnt = greatest(col("cnt") - left_out - DISCOUNT, lit(0.0))
    return safe_ratio(discounted_cnt, col("total") - left_out)


def _get_top_successors(counts: DataFrame, max_successors: int) -> DataFrame:
    """Return the most frequent ``w3`` per ``view`` and ``word``, with ``cnt`` and group ``total``."""
    near = select_order(counts, 2).select(lit("near"), "w1", "w2", "cnt")
    far = select_order(counts, 3).groupBy(lit("far"), "w1", "w3").agg(F.sum("cnt"))
    successors = materialize(near.union(far).toDF("view", "word", "w3", "cnt"))
    totals = successors.groupBy("view", "word").agg(F.sum("cnt").alias("total"))
    top_successors = top_k_per_group(
        successors, ["view", "word"], [desc("cnt"), "w3"], max_successors
    )
    return top_successors.drop("place").join(totals, ["view", "word"])


def _fit_weights(
    trigram_counts: DataFrame,
    unigram_probs: DataFrame,
    successors: DataFrame,
    iterations: int,
) -> dict[str, float]:
    """Fit the view weights with EM on leave-one-out probabilities of the trigram occurrences."""
    backoff_masses = materialize(
        successors.groupBy("view", "word").agg(
            (1 - F.sum(_discounted_probability())).alias("rest")
        )
    )
    lookup_tables = [(unigram_probs, ["w3"])]
    for view, context_col in _CONTEXT_VIEWS.items():
        leave_one_out_probs = successors.where(col("view") == view).select(
            "word", "w3", _discounted_probability(left_out=1)
        )
        view_backoff = backoff_masses.where(col("view") == view).drop("view")
        lookup_tables.append(
            (leave_one_out_probs.toDF(context_col, "w3", view), [context_col, "w3"])
        )
        lookup_tables.append(
            (view_backoff.toDF(context_col, f"{view}_rest"), [context_col])
        )
    samples = lookup_each(trigram_counts, lookup_tables, "left").fillna(0.0)
    component_probs = [
        col(view) + col(f"{view}_rest") * col("base") for view in _CONTEXT_VIEWS
    ]
    fit = next(
        islice(iterate_mixture_em(samples, component_probs), iterations, None), None
    )
    return dict(zip(_CONTEXT_VIEWS, fit.weights if fit else [1.0, 0.0]))
