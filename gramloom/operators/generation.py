"""Generate text for every context of a model in parallel by iteratively joining paths to it.

A path starts at ``w1, w2``, and ``v1, v2`` are its last two words. Many paths converge on the same
frequent contexts, so each step limits join fan-out to a few candidates per path.
``model`` must have one row per trigram.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from gramloom.functions.ngrams import CONTEXT, TRIGRAM, join_words
from gramloom.operators.model import get_best_next_words, candidate_sort_order
from gramloom.operators.ranking import add_running_totals, top_k_per_group
from gramloom.operators.skew import lookup, lookup_each, lookup_in_buckets
from gramloom.sources.scratch import materialize, materialize_by_key

_END = ("v1", "v2")

# A context's integer sampling weights sum to at most about 2**52, so a double holds them exactly.
_TICKET_BITS = 52


def greedy_search(model: DataFrame, length: int = 10) -> DataFrame:
    """Return each context's greedy ``continuation`` of up to ``length`` words and its ``log_p``.

    A greedy path continues with the greedy path of its last two words, so a self-join doubles the
    path length and the number of joins is logarithmic in ``length``.
    """
    one_step_paths = materialize(
        get_best_next_words(model).select(
            *CONTEXT,
            col("w3").alias("continuation"),
            lit(1).alias("words"),
            log("p").alias("log_p"),
            col("w2").alias("v1"),
            col("w3").alias("v2"),
        )
    )
    paths = one_step_paths
    for bit in f"{length:b}"[1:]:
        half_paths = materialize(paths)
        paths = _extend_paths(half_paths, half_paths)
        if bit == "1":
            paths = _extend_paths(paths, one_step_paths)
    return paths.drop(*_END)


def beam_search(model: DataFrame, length: int = 4, width: int = 3) -> DataFrame:
    """Find each context's top ``width`` phrases of exactly ``length`` words using beam search.

    A path's extensions rank in the same order as their next words, so only a context's top
    ``width`` candidates can enter a beam, and pruning the rest does not affect the result.
    """
    candidates = materialize(
        top_k_per_group(model, CONTEXT, candidate_sort_order(), width)
    )
    transitions = candidates.select(*TRIGRAM, "p").toDF(*_END, "word", "p")
    beams = candidates.select(
        *CONTEXT,
        "place",
        col("w3").alias("phrase"),
        col("p").cast("double").alias("score"),
        col("w2").alias("v1"),
        col("w3").alias("v2"),
    )
    for _ in range(length - 1):
        extended = lookup(beams, transitions, _END).select(
            *CONTEXT,
            join_words("phrase", "word").alias("phrase"),
            (col("score") * col("p")).alias("score"),
            col("v2").alias("v1"),
            col("word").alias("v2"),
        )
        beams = top_k_per_group(extended, CONTEXT, [desc("score"), "phrase"], width)
    return beams.select(*CONTEXT, "place", "phrase", "score")


def sample_paths(model: DataFrame, length: int = 10, seed: int = 0) -> DataFrame:
    """Sample a random ``continuation`` for each context, drawing words in proportion to ``p``.

    Each draw is a hash of the seed, the starting context and the step, so the result is
    deterministic regardless of partitioning or task retries. The sampling tables are built once,
    and finished paths are excluded from later steps.
    """
    contexts, buckets = _build_sampling_tables(materialize(model))
    paths = contexts.select(
        *CONTEXT,
        lit(None).cast("string").alias("continuation"),
        lit(0).alias("words"),
        col("w1").alias("v1"),
        col("w2").alias("v2"),
        "lottery",
    )
    is_active = col("lottery").isNotNull()
    finished_paths = []
    for step in range(length):
        draw = floor(_seeded_uniform(seed, step) * col("lottery.tickets"))
        sampled = paths.withColumn("ticket", draw).withColumn(
            "cell", _sampling_bucket("ticket")
        )
        extended = materialize(
            lookup_in_buckets(sampled, buckets, [*_END, "cell"])
            .where(col("ticket").between(col("first"), col("last")))
            .select(
                *CONTEXT,
                join_words("continuation", "word").alias("continuation"),
                (col("words") + 1).alias("words"),
                col("v2").alias("v1"),
                col("word").alias("v2"),
                col("next_lottery").alias("lottery"),
            )
        )
        finished_paths.append(extended.where(~is_active))
        paths = extended.where(is_active)
    return reduce(DataFrame.unionByName, finished_paths, paths).drop(*_END, "lottery")


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Append to each path the extension that starts at its last two words, if one exists."""
    suffix = struct("continuation", "words", "log_p", *_END)
    joined = lookup(
        paths, extensions.select(*CONTEXT, suffix).toDF(*_END, "rest"), _END, "left"
    )
    return joined.select(
        *CONTEXT,
        join_words("continuation", "rest.continuation").alias("continuation"),
        (col("words") + coalesce("rest.words", lit(0))).alias("words"),
        (col("log_p") + coalesce("rest.log_p", lit(0.0))).alias("log_p"),
        *[coalesce(f"rest.{name}", name).alias(name) for name in _END],
    )


def _build_sampling_tables(model: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build per-context sampling parameters (``lottery``) and a bucketed inverse CDF table.

    Each word gets an integer weight (``tickets``) proportional to its ``p``; integers keep the
    cumulative ranges free of gaps and overlaps. A context's total range is split into as many
    equal-width buckets (``cell``) as it has words, and a word is listed in every bucket that its
    range overlaps. This at most doubles the model's row count, and a draw joins to two candidates
    on average, however many the context has.
    """
    context_stats = model.groupBy(*CONTEXT).agg(
        F.max("p").alias("peak"), count("*").alias("size")
    )
    scaled_p = col("p") / col("peak") / col("size")
    weights = materialize(
        lookup(model, context_stats, CONTEXT).select(
            *TRIGRAM, ceil(scaled_p * 2**_TICKET_BITS).alias("tickets")
        )
    )
    sampling_params = struct(
        F.sum("tickets").alias("tickets"),
        expr("sum(tickets) div count(*) + 1").alias("per_cell"),
    )
    contexts = materialize(
        weights.groupBy(*CONTEXT).agg(sampling_params.alias("lottery"))
    )
    cumulative_weights = add_running_totals(
        weights, CONTEXT, ["w3"], {"end": col("tickets")}
    )
    lookups = [
        (contexts, CONTEXT),
        (contexts.toDF("w2", "w3", "next_lottery"), ["w2", "w3"]),
    ]
    buckets = (
        lookup_each(cumulative_weights, lookups, "left")
        .withColumns({"first": col("end") - col("tickets"), "last": col("end") - 1})
        .withColumn(
            "cell",
            explode(sequence(_sampling_bucket("first"), _sampling_bucket("last"))),
        )
        .withColumnsRenamed({"w1": "v1", "w2": "v2", "w3": "word"})
        .select(*_END, "cell", "first", "last", "word", "next_lottery")
    )
    return contexts, materialize_by_key(buckets, [*_END, "cell"])


def _sampling_bucket(offset_col: str) -> Column:
    return expr(f"{offset_col} div lottery.per_cell")


def _seeded_uniform(seed: int, step: int) -> Column:
    """Return a uniform value in [0, 1) determined by the seed, step and starting context."""
    hash_value = xxhash64(lit(seed), lit(step), *CONTEXT)
    return shiftrightunsigned(hash_value, 64 - _TICKET_BITS) / 2**_TICKET_BITS
