"""Word classes from distributed exchange clustering (based on Uszkoreit and Brants, 2008).

The objective is to maximize the mutual information between the classes of adjacent words. Each
iteration reassigns words in parallel to their best class, assuming all other assignments stay
fixed. Too many simultaneous updates would overshoot, so only half of the words are eligible per
iteration, and the most frequent word of each class is never reassigned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from gramloom.learning.neighbours import (
    to_bidirectional_pairs,
    get_frequent_words,
    build_context_features,
)
from gramloom.operators.counts import select_order
from gramloom.operators.skew import lookup, lookup_each
from gramloom.sources.scratch import materialize, materialize_by_order


def cluster_words(
    counts: DataFrame,
    num_classes: int = 64,
    min_count: int = 5,
    num_iterations: int = 4,
) -> DataFrame:
    """Cluster frequent words from unigram and bigram counts, returning ``word, cnt, class_id``."""
    counts = materialize_by_order(counts)
    words = materialize(get_frequent_words(counts, min_count))
    word_ids = words.select("word", "word_id")
    indexed_bigrams = lookup_each(
        select_order(counts, 2),
        [(word_ids.toDF("w1", "id1"), ["w1"]), (word_ids.toDF("w2", "id2"), ["w2"])],
    )
    bigrams = materialize(indexed_bigrams.select("id1", "id2", "cnt"))

    initial_class = (col("word_id") % num_classes).cast("int")
    assignments = words.select("word_id", initial_class).toDF("word", "class_id")
    pair_counts = _count_class_pairs(bigrams, assignments, num_classes)
    candidates = [(mutual_information(pair_counts), assignments)]
    for iteration in range(num_iterations):
        assignments = materialize(
            _reassign_classes(bigrams, assignments, pair_counts, iteration)
        )
        pair_counts = _count_class_pairs(bigrams, assignments, num_classes)
        candidates.append((mutual_information(pair_counts), assignments))
    _, best_assignments = max(candidates, key=lambda candidate: candidate[0])
    return words.join(best_assignments.toDF("word_id", "class_id"), "word_id").drop(
        "word_id"
    )


def mutual_information(pair_counts: np.ndarray) -> float:
    """Compute the mutual information, in nats, of a contingency table's rows and columns."""
    joint = pair_counts / max(pair_counts.sum(), 1)
    independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    nonzero = joint > 0
    return float((joint[nonzero] * np.log(joint[nonzero] / independent[nonzero])).sum())


def _count_class_pairs(
    bigrams: DataFrame, assignments: DataFrame, num_classes: int
) -> np.ndarray:
    lookups = [
        (assignments.toDF("id1", "first"), ["id1"]),
        (assignments.toDF("id2", "second"), ["id2"]),
    ]
    class_bigrams = lookup_each(bigrams, lookups).groupBy("first", "second").sum("cnt")
    pair_counts = np.zeros((num_classes, num_classes))
    for first, second, cnt in class_bigrams.collect():
        pair_counts[first, second] = cnt
    return pair_counts


def _reassign_classes(
    bigrams: DataFrame, assignments: DataFrame, pair_counts: np.ndarray, iteration: int
) -> DataFrame:
    """Return the assignments after moving each eligible word to its best class."""
    num_classes = len(pair_counts)
    # Row f holds the per-class counts of feature f: next-word classes, then previous-word classes.
    feature_counts = np.vstack([pair_counts.T, pair_counts])
    marginals = np.vstack([pair_counts.sum(axis=1), pair_counts.sum(axis=0)])

    # Nested functions are pickled by value, so executors do not need this package installed.
    def xlogx_gain(
        class_counts: np.ndarray, word_counts: np.ndarray, current_class: int
    ) -> np.ndarray:
        """Return each class's gain in sum(x log x) from adding a word removed from its class."""
        baseline = class_counts.copy()
        baseline[:, current_class] -= word_counts
        old, new = (
            x * np.log(np.maximum(x, 1))
            for x in (baseline, baseline + word_counts[:, None])
        )
        return (new - old).sum(axis=0)

    def find_best_class(
        features: np.ndarray, counts: np.ndarray, current_class: int
    ) -> int:
        word_marginals = np.bincount(features // num_classes, counts, minlength=2)
        gains = xlogx_gain(
            feature_counts[features], counts, current_class
        ) - xlogx_gain(marginals, word_marginals, current_class)
        return int(gains.argmax())

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = ("features", "counts", "class_id")
            columns = [batch[name].to_numpy(zero_copy_only=False) for name in names]
            targets = pa.array(map(find_best_class, *columns), pa.int32())
            yield pa.record_batch({"word": batch["word"], "target": targets})

    is_eligible = (col("word") > num_classes) & (
        pmod(F.hash("word"), lit(2)) == iteration % 2
    )
    neighbours = to_bidirectional_pairs(bigrams, "id1", "id2").where(is_eligible)
    neighbour_classes = lookup(
        neighbours, assignments.toDF("neighbour", "bucket"), ["neighbour"]
    )
    word_features = build_context_features(
        neighbour_classes, col("bucket"), num_classes
    ).join(assignments, "word")
    updates = word_features.mapInArrow(assign_classes, "word bigint, target int")
    joined = assignments.join(updates, "word", "left")
    return joined.select("word", coalesce("target", "class_id").alias("class_id"))
