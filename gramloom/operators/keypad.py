"""Predictive text: decoding whole lines typed on a keypad with several letters per key.

Each window of one, two or three consecutive key sequences in a line is joined to the observed
n-grams with the same encoding. An unseen n-gram gets the score of its shorter suffix, so those rows
are sufficient for an exact search: the candidates of adjacent words are never cross-joined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    log,
    size,
    split,
    transform,
    translate,
    zip_with,
)

from gramloom.functions.ngrams import TRIGRAM, join_words
from gramloom.operators.counts import explode_ngrams
from gramloom.operators.lattices import solve_lattices
from gramloom.operators.model import trigram_probability
from gramloom.operators.skew import lookup, match
from gramloom.operators.statistics import (
    attach_counts,
    attach_total,
    select_counts_as,
    compute_trigram_stats,
)
from gramloom.sources.layouts import STATISTICS
from gramloom.sources.scratch import materialize, materialize_by_order

# The letters on each key of an eight-key Hebrew keyboard.
HEBREW_KEYS = ("אבג", "דהו", "זחט", "יךכל", "םמןנ", "סעףפ", "ץצק", "רשת")

UNKNOWN_WORD = "?"


class _Hypothesis(NamedTuple):
    """A partial decoding, with ``earlier`` as its backpointer.

    ``before`` is the second-to-last word, set only if the final bigram was observed.
    """

    score: float
    word: str | None
    before: str | None
    earlier: _Hypothesis | None


def evaluate_keypad_decoding(
    heldout: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Encode and decode each non-empty held-out line, and count its ``correct`` words."""
    lines = materialize(heldout.select("heldout_id", "words"))
    encoded = lines.withColumn(
        "words", transform("words", lambda word: encode_key_presses(word, keys))
    )
    word_matches = zip_with(
        "words", split("decoded", " "), lambda expected, actual: expected == actual
    )
    return match(decode_presses(encoded, counts, keys), lines, ["heldout_id"]).select(
        "heldout_id",
        size("words").alias("words"),
        "decoded",
        "log_p",
        size(array_remove(word_matches, False)).alias("correct"),
    )


def encode_key_presses(text: Column, keys: Sequence[str]) -> Column:
    """Encode text as key presses by replacing each letter with the first letter on its key."""
    return translate(text, "".join(keys), "".join(key[0] * len(key) for key in keys))


def decode_presses(
    encoded: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the most likely ``decoded`` text for each ``heldout_id``.

    ``words`` must be encoded with `encode_key_presses`. ``log_p`` is the sum of the decoded words'
    log probabilities. A key sequence that matches no known word decodes to `UNKNOWN_WORD`, which
    contributes 0 to the sum.
    """
    ngram_text = join_words(*TRIGRAM)
    input_ngrams = explode_ngrams(encoded).select(
        "heldout_id",
        (col("pos") + col("n")).alias("end"),
        "n",
        ngram_text.alias("presses"),
    )
    candidates = _score_ngrams(counts).withColumn(
        "presses", encode_key_presses(ngram_text, keys)
    )
    edges = (
        lookup(input_ngrams, candidates, ["presses"], "left")
        .where((col("n") == 1) | col("w3").isNotNull())
        .fillna({"w3": UNKNOWN_WORD, "score": 0.0})
        .select("heldout_id", "end", *TRIGRAM, "score")
    )
    return solve_lattices(
        edges, _viterbi_decode, "heldout_id bigint, decoded string, log_p double"
    )


def _score_ngrams(counts: DataFrame) -> DataFrame:
    """Score the last word (``w3``) of each n-gram, assuming no longer n-gram was observed."""
    counts = materialize_by_order(counts)
    bigrams = attach_counts(select_counts_as(counts, "n2"), counts, ["n1", "c1"])
    lower_order_stats = [
        attach_total(df, counts) for df in (select_counts_as(counts, "n1"), bigrams)
    ]
    stats = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        lower_order_stats,
        compute_trigram_stats(counts),
    )
    scored = trigram_probability(stats.fillna(0, list(STATISTICS)))
    return scored.select(*TRIGRAM, log("p").alias("score"))


def _viterbi_decode(
    line: int, edges: Iterable[tuple]
) -> Iterator[tuple[int, str, float]]:
    paths = [_Hypothesis(0.0, None, None, None)]
    for _, ngrams in groupby(edges, itemgetter(0)):
        paths = sorted(
            _extend_hypotheses(paths, ngrams), key=attrgetter("score"), reverse=True
        )
    path, words = paths[0], []
    while path.earlier:
        words.append(path.word)
        path = path.earlier
    yield line, " ".join(reversed(words)), paths[0].score


def _extend_hypotheses(
    paths: list[_Hypothesis], ngrams: Iterable[tuple]
) -> Iterator[_Hypothesis]:
    """Yield the best path ending in each observed bigram, and in each word via unigram back-off.

    ``paths`` must be sorted by descending score. An observed n-gram can score lower than an unseen
    one, so a path that matches a longer n-gram must use it and cannot back off to a shorter one.
    """
    unigrams = {}
    bigrams = defaultdict(dict)
    trigrams = defaultdict(dict)
    paths_by_last_word = defaultdict(dict)
    for _, first, second, word, score in ngrams:
        if second is None:
            unigrams[word] = score
        elif first is None:
            bigrams[word][second] = score
        else:
            trigrams[second, word][first] = score
    for path in paths:
        paths_by_last_word[path.word][path.before] = path
    for word, unigram_score in unigrams.items():
        if path := next(
            (path for path in paths if path.word not in bigrams[word]), None
        ):
            yield _Hypothesis(path.score + unigram_score, word, None, path)
        for second, bigram_score in bigrams[word].items():
            trigram_scores, predecessors = (
                trigrams[second, word],
                paths_by_last_word[second],
            )
            candidates = [
                (predecessors[first], score) for first, score in trigram_scores.items()
            ]
            backoff_paths = (
                path
                for path in predecessors.values()
                if path.before not in trigram_scores
            )
            if path := next(backoff_paths, None):
                candidates.append((path, bigram_score))
            path, score = max(
                candidates, key=lambda candidate: candidate[0].score + candidate[1]
            )
            yield _Hypothesis(path.score + score, word, second, path)
