"""Interpolating several back-off models into one that a decoder can load (Stolcke, 2002)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    map_values,
    size,
    sort_array,
    struct,
    transform_values,
    try_divide,
    when,
)

from gramloom.operators.backoff import history, suffix
from gramloom.operators.counts import select_order
from gramloom.operators.ranking import add_row_numbers
from gramloom.operators.skew import lookup, lookup_each, match
from gramloom.sources.scratch import materialize, materialize_by_order
from gramloom.sources.tables import create_literal_table


def mix_models(
    models: DataFrame, weights: Mapping[str, float] | None = None, order: int = 3
) -> DataFrame:
    """Interpolate the back-off models identified by the ``model`` column into a single model.

    The result contains the union of their n-grams. Each probability is the weighted mean across
    models, backing off in any model that lacks the n-gram. Back-off weights are recomputed so that
    each history's probabilities sum to 1; the weight is null for a history whose explicit n-grams
    cover either none or all of the vocabulary.

    ``weights`` are normalized to sum to 1 and are uniform by default. Models that are omitted or
    have weight 0 are excluded.
    """
    model_weights = _normalize_weights(
        select_order(models, 1).select("model").distinct(), weights
    )
    model_weights = materialize(add_row_numbers(model_weights, [], ["model"], "number"))
    entries = materialize_by_order(
        lookup(models, model_weights, ["model"])
        .groupBy("n", "ngram")
        .agg(
            _collect_by_model(col("share") * col("p")).alias("added"),
            _collect_by_model(col("backoff")).alias("backoffs"),
        )
    )
    # Track each model's contribution to an n-gram only if its vocabulary contains the last word.
    current_ngrams = select_order(entries, 1).withColumn("p", _sum_map_values("added"))
    vocab_size = current_ngrams.count()
    completed_orders = []
    for n in range(2, order + 1):
        next_ngrams = _compute_backoff_probabilities(entries, current_ngrams, n)
        next_ngrams = materialize(
            next_ngrams if n < order else next_ngrams.drop("added")
        )
        backoffs = _compute_backoff_weights(next_ngrams, vocab_size)
        completed_orders.append(
            match(current_ngrams.select("n", "ngram", "p"), backoffs, ["ngram"], "left")
        )
        current_ngrams = next_ngrams
    highest_order = current_ngrams.select(
        "n", "ngram", "p", lit(None).cast("double").alias("backoff")
    )
    return reduce(DataFrame.unionByName, [*completed_orders, highest_order]).select(
        *highest_order.columns
    )


def _normalize_weights(
    model_names: DataFrame, weights: Mapping[str, float] | None
) -> DataFrame:
    if weights is None:
        return model_names.withColumn("share", lit(1 / max(1, model_names.count())))
    if not weights or min(weights.values()) < 0 or not sum(weights.values()) > 0:
        raise ValueError("no weight may be negative, and one at least must be positive")
    total = sum(weights.values())
    rows = [(name, weight / total) for name, weight in weights.items() if weight]
    model_weights = create_literal_table(
        model_names.sparkSession, rows, "model string, share double"
    )
    if unknown := model_weights.join(model_names, "model", "anti").first():
        raise ValueError(f"there is no model named {unknown.model!r}")
    return model_weights


def _collect_by_model(value: Column) -> Column:
    entries = collect_list(
        when(value.isNotNull(), struct(col("number").cast("int"), value))
    )
    return map_from_entries(sort_array(entries))


def _sum_map_values(map_col: str) -> Column:
    return aggregate(map_values(map_col), lit(0.0), lambda total, value: total + value)


def _compute_backoff_probabilities(
    entries: DataFrame, lower_order: DataFrame, n: int
) -> DataFrame:
    """Compute the interpolated probability ``p`` of each n-gram of order ``n``.

    ``added`` holds the per-model contributions and ``lower`` the suffix probability. The suffix has
    a value for nearly every model, so it is joined last to avoid shuffling that map again.
    """
    ngrams = select_order(entries, n).drop("backoffs")
    histories = select_order(entries, n - 1).where(size("backoffs") > 0)
    lookup_tables = [
        (
            histories.select("ngram", "backoffs").toDF("history", "backoffs"),
            ["history"],
        ),
        (lower_order.select("ngram", "added").toDF("suffix", "lowers"), ["suffix"]),
    ]
    keyed = ngrams.withColumns({"history": history(), "suffix": suffix()})

    def compute_contribution(model: Column, lower: Column) -> Column:
        return coalesce(col("added")[model], col("backoffs")[model] * lower, lower)

    return (
        lookup_each(keyed, lookup_tables, "left")
        .where(col("lowers").isNotNull())
        .withColumn("added", transform_values("lowers", compute_contribution))
        .select(
            "n",
            "ngram",
            "added",
            _sum_map_values("added").alias("p"),
            _sum_map_values("lowers").alias("lower"),
        )
    )


def _compute_backoff_weights(ngrams: DataFrame, vocab_size: int) -> DataFrame:
    def remaining_mass(col_name: str) -> Column:
        return 1 - F.sum(col_name)

    weight = when(
        count("*") < vocab_size,
        try_divide(remaining_mass("p"), remaining_mass("lower")),
    )
    return ngrams.groupBy(history().alias("ngram")).agg(weight.alias("backoff"))
