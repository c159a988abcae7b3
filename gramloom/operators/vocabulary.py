"""Vocabulary ranking, rare-word replacement and dictionary encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    when,
)

from gramloom.functions.ngrams import TRIGRAM, UNKNOWN
from gramloom.operators.counts import merge_counts, select_order, word_counts
from gramloom.operators.ranking import add_row_numbers, add_running_totals
from gramloom.operators.skew import lookup_each
from gramloom.sources.scratch import materialize, materialize_by_order

WORD_IDS = ("id1", "id2", "id3")

# Costs are negative log probabilities quantized to 0.1 nat, and must fit in one byte.
COST_PER_NAT = 10
MAX_COST = 255


def rank_vocabulary(words: DataFrame) -> DataFrame:
    """Rank words by descending frequency; ``coverage`` is the cumulative fraction of tokens."""
    counts = materialize(word_counts(words))
    sum_exprs = {"word_id": lit(1), "covered": col("cnt")}
    coverage = col("covered") / counts.agg(F.sum("cnt")).scalar()
    return add_running_totals(counts, [], [desc("cnt"), "word"], sum_exprs).select(
        "word", "word_id", "cnt", coverage.alias("coverage")
    )


def replace_rare_words(counts: DataFrame, min_count: int = 3) -> DataFrame:
    """Replace words seen fewer than ``min_count`` times with ``<unk>`` and re-aggregate the counts.

    Replacing words in the distinct n-grams is equivalent to rewriting and recounting the text.
    """
    counts = materialize_by_order(counts)
    frequent = (
        select_order(counts, 1).where(col("cnt") >= min_count).select("w1", lit(True))
    )
    lookups = [(frequent.toDF(word, f"{word}_common"), [word]) for word in TRIGRAM]
    replacements = {
        word: when(col(f"{word}_common") | col(word).isNull(), col(word)).otherwise(
            UNKNOWN
        )
        for word in TRIGRAM
    }
    return merge_counts(lookup_each(counts, lookups, "left").withColumns(replacements))


def model_words(model: DataFrame) -> DataFrame:
    """Return each distinct ``word`` that appears at any position in the model's trigrams."""
    return model.select(explode(array(*TRIGRAM)).alias("word")).distinct()


def build_model_dictionary(model: DataFrame) -> DataFrame:
    """Assign each word in the model a 1-based ``word_id`` in code point order."""
    return add_row_numbers(model_words(model), [], ["word"], "word_id")


def encode_model(model: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace words with their dictionary IDs and quantize ``p`` to a one-byte ``cost``."""
    entries = materialize(dictionary.select("word", "word_id"))
    lookups = [
        (entries.toDF(word, id_col), [word]) for word, id_col in zip(TRIGRAM, WORD_IDS)
    ]
    cost = least(lit(MAX_COST), floor(-COST_PER_NAT * log("p"))).cast("int")
    return lookup_each(model, lookups).select(*WORD_IDS, cost.alias("cost"))
