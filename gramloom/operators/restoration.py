"""Text restoration from corpus counts: gap filling, spelling correction and word segmentation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    least,
    left,
    lit,
    log,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
    when,
)

from gramloom.operators.counts import select_order, trigrams, padded_ngrams
from gramloom.operators.lattices import solve_lattices
from gramloom.operators.ranking import first_per_group
from gramloom.operators.skew import lookup, lookup_each
from gramloom.sources.scratch import materialize, materialize_by_order

# Matches any single letter in a spelling pattern. A space is safe because words never contain one.
_WILDCARD = " "
_NO_NEIGHBOUR = ""

# String indexing is linear in the offset, so substrings are taken from fixed-size blocks of a word.
_BLOCK_LETTERS = 128


def predict_middle_words(words: DataFrame, trigram_counts: DataFrame) -> DataFrame:
    """Predict each interior ``word`` as ``guess``, the most frequent word between its neighbours."""
    context_cols = ["w1", "w3"]
    best = first_per_group(trigram_counts, context_cols, [desc("cnt"), "w2"])
    return lookup(
        trigrams(words), best.withColumnRenamed("w2", "guess"), context_cols, "left"
    ).select(
        *words.drop("words").columns,
        (col("pos") + 1).alias("pos"),
        col("w2").alias("word"),
        "guess",
        coalesce("cnt", lit(0)).alias("cnt"),
    )


def correct_unknown_words(words: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the best ``correction`` for each out-of-vocabulary ``word`` in the text.

    ``candidates`` is the number of known words at edit distance 1. They are ranked by their bigram
    counts with the neighbouring words, then by unigram count, then by code point.
    """
    counts = materialize_by_order(counts)
    known = select_order(counts, 1).select(col("w1").alias("word"), "cnt")
    unknown = materialize(
        lookup(_with_neighbours(words), known.select("word"), ["word"], "anti")
    )
    spelling_candidates = find_spelling_candidates(
        unknown.select("word").distinct(), known
    )

    context_cols = ["before", "word", "after"]
    context_candidates = lookup(
        unknown.select(*context_cols).distinct(), spelling_candidates, ["word"]
    )
    bigrams = select_order(counts, 2).select("w1", "w2", "cnt")
    bigram_lookups = [
        (bigrams.toDF("before", "correction", "left_fit"), ["before", "correction"]),
        (bigrams.toDF("correction", "after", "right_fit"), ["correction", "after"]),
    ]
    context_score = coalesce("left_fit", lit(0)) + coalesce("right_fit", lit(0))
    best_corrections = (
        lookup_each(context_candidates, bigram_lookups, "left")
        .groupBy(*context_cols)
        .agg(
            count("*").cast("int").alias("candidates"),
            F.min(struct(-context_score, -col("cnt"), "correction"))[
                "correction"
            ].alias("correction"),
        )
    )
    corrected = lookup(unknown, best_corrections, context_cols, "left").fillna(
        0, "candidates"
    )
    return corrected.select(
        *words.drop("words").columns, "pos", "word", "candidates", "correction"
    )


def find_spelling_candidates(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Pair each unknown ``word`` with every known word at edit distance 1, as ``correction``.

    The join key is a pattern with at most one wildcard. A pattern matches at most one known word
    per letter of the alphabet, which bounds the join fan-out. The two inputs must be disjoint.
    """
    word, offset = col("word"), col("at")
    prefix = left(word, offset)
    wildcard = lit(_WILDCARD)
    replaced = concat(prefix, wildcard, substr(word, offset + 2))
    inserted = concat(prefix, wildcard, substr(word, offset + 1))
    deleted = concat(prefix, substr(word, offset + 2))
    offsets = explode(sequence(lit(0), F.length(word)))

    unknown_patterns = (
        _filter_by_max_length(unknown, known)
        .withColumn("at", offsets)
        .select("word", explode(array(replaced, inserted, deleted)).alias("pattern"))
    )
    known_patterns = (
        _filter_by_max_length(known, unknown)
        .withColumn("at", offsets)
        .withColumn("pattern", when(offset < F.length(word), replaced).otherwise(word))
        .withColumnRenamed("word", "correction")
    )
    return (
        unknown_patterns.join(known_patterns, "pattern")
        .drop("pattern", "at")
        .distinct()
    )


def split_unknown_words(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Return the most likely segmentation of each distinct unknown ``word`` into known words.

    ``known`` has columns ``word, cnt``. A join finds each word's known substrings, and one Viterbi
    pass over them, ordered by end offset, finds the best path. The cost is linear in word length.
    """
    known = materialize(known)
    total = known.agg(F.sum("cnt")).scalar()
    scores = known.select(
        col("word").alias("piece"), log(col("cnt") / total).alias("score")
    )
    known_lengths = known.agg(collect_set(F.length("word"))).scalar()
    unknown = candidates.select("word").join(known, "word", "anti")
    digest = unhex(sha2("word", 224))
    block_start = col("base")
    offset = col("at")
    size = col("size")
    blocks = materialize(
        unknown.select("word", digest.alias("id"), F.length("word").alias("length"))
        .withColumn("base", explode(expr(f"sequence(0, length - 1, {_BLOCK_LETTERS})")))
        .withColumn(
            "word",
            substr("word", block_start + 1, _BLOCK_LETTERS + array_max(known_lengths)),
        )
    )
    max_offset = least(F.length("word") - size, lit(_BLOCK_LETTERS - 1))
    substrings = (
        blocks.withColumn("size", explode(known_lengths))
        .where(size <= F.length("word"))
        .withColumn("at", explode(sequence(lit(0), max_offset)))
        .withColumns(
            {
                "end": block_start + offset + size,
                "piece": substr("word", offset + 1, size),
            }
        )
        .select("id", "end", "length", "piece")
    )
    edges = lookup(substrings, scores, ["piece"]).select(*substrings.columns, "score")
    return solve_lattices(
        edges, _find_best_split, "word string, pieces string, log_p double"
    )


def _find_best_split(
    _: bytes, edges: Iterable[tuple]
) -> Iterator[tuple[str, str, float]]:
    """Yield the highest-scoring segmentation that covers the whole word, if one exists."""
    best = {0: (0.0, "")}
    for end, length, segment, score in edges:
        if predecessor := best.get(end - len(segment)):
            candidate = predecessor[0] + score, segment
            best[end] = max(best.get(end, candidate), candidate)
    if length in best:
        segments, end = [], length
        while end:
            segments.append(best[end][1])
            end -= len(segments[-1])
        yield "".join(reversed(segments)), " ".join(reversed(segments)), best[length][0]


def _filter_by_max_length(words: DataFrame, other_words: DataFrame) -> DataFrame:
    """Drop words that are too long to be within edit distance 1 of any of ``other_words``."""
    return words.where(
        F.length("word") <= other_words.agg(F.max(F.length("word")) + 1).scalar()
    )


def _with_neighbours(words: DataFrame) -> DataFrame:
    padded = words.withColumn("words", array_prepend("words", _NO_NEIGHBOUR))
    column_mapping = {"w1": "before", "w2": "word", "w3": "after"}
    contexts = padded_ngrams(padded, 3).withColumnsRenamed(column_mapping)
    return contexts.dropna(subset="word").fillna(_NO_NEIGHBOUR, "after")
