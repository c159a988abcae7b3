"""Model serving: build lookup tables and generate suggestions for keyboard requests.

A popular context has many candidates and many requests, so the two are never joined on context
alone. Candidates are keyed by the requested prefixes and reduced to the top k, and each request
is then joined on an exact key. ``model`` always has one row per trigram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from gramloom.functions.ngrams import CONTEXT, TRIGRAM, join_words
from gramloom.operators.model import candidate_sort_order
from gramloom.operators.ranking import first_per_group, top_k_per_group
from gramloom.operators.skew import (
    detect_hot_keys,
    lookup,
    lookup_each,
    with_salt_bucket_count,
)
from gramloom.operators.words import WordRule, extract_words
from gramloom.sources.scratch import materialize, materialize_by_key

QUESTION = (*CONTEXT, "prefix")

# Up to this many keys are pushed down as a scan filter, which lets the scan skip files and pages.
MAX_PUSHED_KEYS = 2000


class ContextPartitionedModel:
    """A model partitioned once by context, so that each batch reads only the contexts it needs.

    The partition key, ``shelf``, identifies a context or one salt bucket of a hot context.
    """

    def __init__(self, model: DataFrame) -> None:
        model = materialize(model)
        self._hot = detect_hot_keys(model, CONTEXT)
        self._rows = materialize_by_key(self._shelved(model, F.hash("w3")), ["shelf"])

    def for_contexts(self, requests: DataFrame) -> DataFrame:
        """Return the candidates for the prepared requests' contexts without shuffling the model."""
        all_salts = explode(sequence(lit(1), col("_shares")))
        contexts = self._shelved(
            requests.select(*CONTEXT).dropna().distinct(), all_salts
        )
        partition_keys = materialize(contexts.select("shelf"))
        if (
            len(collected_keys := partition_keys.take(MAX_PUSHED_KEYS + 1))
            > MAX_PUSHED_KEYS
        ):
            return self._rows.join(partition_keys, "shelf", "semi").drop("shelf")
        predicate = (
            f"shelf IN ({', '.join(f'{key}L' for (key,) in collected_keys)})"
            if collected_keys
            else "false"
        )
        return self._rows.where(predicate).drop("shelf")

    def _shelved(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows.withColumn("shelf", xxhash64(*CONTEXT))
        salted = with_salt_bucket_count(rows, CONTEXT, self._hot).withColumn(
            "_number", salt
        )
        partition_key = xxhash64(*CONTEXT, pmod("_number", "_shares"))
        return salted.select(*rows.columns, partition_key.alias("shelf"))


def get_top_candidates(model: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most likely words for each context, with its number of ``candidates``."""
    model = materialize(model)
    candidate_counts = model.groupBy(*CONTEXT).agg(count("*").alias("candidates"))
    top_k = top_k_per_group(model, CONTEXT, candidate_sort_order(), k)
    return top_k.join(candidate_counts, list(CONTEXT)).select(
        *CONTEXT, "place", "w3", "p", "candidates"
    )


def compute_context_uncertainty(model: DataFrame) -> DataFrame:
    """Return each context's candidate count, probability mass, top share and entropy in bits."""
    p = col("p").cast("double")
    mass = F.sum(p)
    # Expanding the sum of -q log q, with q = p / mass, avoids a separate pass to compute the mass.
    entropy = greatest(log2(mass) - F.sum(p * log2(p)) / mass, lit(0.0))
    return model.groupBy(*CONTEXT).agg(
        count("*").alias("candidates"),
        mass.alias("mass"),
        (F.max(p) / mass).alias("best_share"),
        when(count("*") > 1, entropy).otherwise(0.0).alias("entropy"),
    )


def build_completion_index(
    bigram_counts: DataFrame, max_stem_length: int = 3, k: int = 3
) -> DataFrame:
    """Return the ``k`` most frequent completions per ``previous`` word and short ``stem``."""
    bigrams = bigram_counts.select(
        col("w1").alias("previous"), col("w2").alias("word"), "cnt"
    )
    stems = (
        bigrams.withColumn("typed", explode(sequence(lit(1), lit(max_stem_length))))
        .where(col("typed") < length("word"))
        .select(*bigrams.columns, left("word", "typed").alias("stem"))
    )
    top_k = top_k_per_group(stems, ["previous", "stem"], [desc("cnt"), "word"], k)
    return top_k.select("previous", "stem", "place", "word", "cnt")


def prepare_requests(requests: DataFrame, rule: WordRule) -> DataFrame:
    """Replace ``left_text`` with its last two words and ``typed_prefix`` with a non-null ``prefix``.

    Single-word text sets only ``w2``. A request has a context only when ``w1`` is also set.
    """
    request_cols = {
        "w1": try_element_at("words", lit(-2)),
        "w2": try_element_at("words", lit(-1)),
        "prefix": coalesce("typed_prefix", lit("")),
    }
    tokenized = extract_words(requests, rule, "left_text")
    return tokenized.withColumns(request_cols).drop("words", "typed_prefix")


def explode_prefixes(
    candidates: DataFrame,
    queries: DataFrame,
    context: Sequence[str] = CONTEXT,
    word: str = "w3",
) -> DataFrame:
    """Explode each candidate into one ``prefix`` row per prefix length queried in its context."""
    lengths = queries.groupBy(*context).agg(
        collect_set(length("prefix")).alias("_lengths")
    )
    return (
        lookup(candidates, lengths, context)
        .select(*candidates.columns, explode("_lengths").alias("_typed"))
        .where(col("_typed") <= length(word))
        .select(*candidates.columns, left(word, "_typed").alias("prefix"))
    )


def suggest(requests: DataFrame, model: DataFrame, k: int = 3) -> DataFrame:
    """Add ``suggestions`` to prepared requests: up to ``k`` words, most likely first.

    A request without a context or a match gets an empty list.
    """
    requests = materialize(requests)
    top_k = top_k_per_group(
        explode_prefixes(model, requests), QUESTION, candidate_sort_order(), k
    )
    suggestion_lists = top_k.groupBy(*QUESTION).agg(
        array_sort(collect_list(struct("place", "w3")))["w3"].alias("suggestions")
    )
    suggestions = coalesce("suggestions", array().cast("array<string>")).alias(
        "suggestions"
    )
    return lookup(requests, suggestion_lists, QUESTION, "left").select(
        *requests.columns, suggestions
    )


def suggest_with_backoff(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Return a ``suggestion`` for each prepared request from the longest matching n-gram.

    ``n`` and ``cnt`` are that n-gram's order and count. All three are null if nothing matches.
    """
    n = col("n")
    histories = {
        "history1": lit(""),
        "history2": col("w2"),
        "history3": concat("w1", lit(" "), "w2"),
    }
    probes = (
        materialize(requests)
        .withColumns(histories)
        .select("request_id", "prefix", *histories)
    )
    queries = probes.select(explode(array(*histories)).alias("history"), "prefix")
    candidates = counts.where(n > 0).select(
        join_words(when(n > 1, col("w1")), when(n > 2, col("w2"))).alias("history"),
        coalesce("w3", "w2", "w1").alias("suggestion"),
        "n",
        "cnt",
    )
    prefixed = explode_prefixes(candidates, queries, ["history"], "suggestion")
    best = materialize(
        first_per_group(prefixed, ["history", "prefix"], [desc("cnt"), "suggestion"])
    )
    lookup_tables = [
        (
            best.where(n == order)
            .select("history", "prefix", struct("suggestion", "n", "cnt"))
            .toDF(name, "prefix", f"answer{order}"),
            [name, "prefix"],
        )
        for order, name in enumerate(histories, start=1)
    ]
    longest_match = coalesce("answer3", "answer2", "answer1").alias("answer")
    joined = lookup_each(probes, lookup_tables, "left").select(
        "request_id", longest_match
    )
    return joined.select("request_id", "answer.*")


def personalize(
    requests: DataFrame, model: DataFrame, rule: WordRule, user_weight: float = 0.5
) -> DataFrame:
    """Interpolate each user's trigram frequencies from prepared requests with the shared model."""
    tokenized = extract_words(
        requests.dropna(subset=["user_id", "w1"]), rule, "next_word"
    )
    user_counts = materialize(
        tokenized.where(size("words") == 1)
        .groupBy("user_id", *CONTEXT, get("words", 0).alias("w3"))
        .agg(count("*").alias("cnt"))
    )
    user_context_key = ["user_id", *CONTEXT]
    totals = user_counts.groupBy(*user_context_key).agg(F.sum("cnt").alias("total"))
    shared_p = coalesce(col("p").cast("double"), lit(0.0))
    personal_p = user_weight * col("cnt") / col("total") + (1 - user_weight) * shared_p
    joined = lookup_each(
        user_counts, [(totals, user_context_key), (model, TRIGRAM)], "left"
    )
    return joined.select(*user_counts.columns, personal_p.alias("personal_p"))
