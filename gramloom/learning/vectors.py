"""Word vectors from Hellinger PCA (Lebret and Collobert, 2014).

A word's context vector is the square root of its distribution of left and right neighbours. Tasks
compute fixed-size partial Gram matrices, and each context vector is projected onto the leading
eigenvectors of their sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, pmod, xxhash64

from gramloom.learning.neighbours import to_bidirectional_pairs, build_context_features
from gramloom.operators.counts import select_order
from gramloom.operators.ranking import top_k_overall
from gramloom.sources.scratch import materialize, materialize_by_order

# The most frequent neighbours get one bucket each; the rest are hashed into the remaining buckets.
DEDICATED_BUCKETS = 192
BUCKETS = 256

# Left and right buckets, plus a bias feature so that words without neighbours still get a vector.
_NUM_FEATURES = 2 * BUCKETS + 1
_BIAS_VALUE = 0.1


def build_word_vectors(
    counts: DataFrame, dimensions: int = 64, min_count: int = 5
) -> DataFrame:
    """Return ``word, cnt, vector`` for frequent words, computed from unigram and bigram counts."""
    counts = materialize_by_order(counts)
    words = select_order(counts, 1).select(col("w1").alias("word"), "cnt")
    top_words = top_k_overall(words, [desc("cnt"), "word"], DEDICATED_BUCKETS)
    dedicated_buckets = top_words.select("word", col("place") - 1).toDF(
        "neighbour", "own"
    )
    hashed_bucket = DEDICATED_BUCKETS + pmod(
        xxhash64("neighbour"), lit(BUCKETS - DEDICATED_BUCKETS)
    )
    neighbours = to_bidirectional_pairs(select_order(counts, 2), "w1", "w2")
    bucketed = neighbours.join(broadcast(dedicated_buckets), "neighbour", "left")
    context_features = build_context_features(
        bucketed, coalesce("own", hashed_bucket), BUCKETS
    )
    word_features = materialize(
        words.where(col("cnt") >= min_count).join(context_features, "word", "left")
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def to_dense_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.zeros((batch.num_rows, _NUM_FEATURES))
        row_indices = batch["features"].value_parent_indices().to_numpy()
        col_indices, values = (
            batch[name].flatten().to_numpy() for name in ("features", "counts")
        )
        matrix[row_indices, col_indices] = values
        matrix = np.sqrt(matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1))
        matrix[:, -1] = _BIAS_VALUE
        return matrix

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = sum(
            (m.T @ m for m in map(to_dense_matrix, batches)),
            np.zeros((_NUM_FEATURES, _NUM_FEATURES)),
        )
        cells = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": cells, "value": gram.flat[cells]})

    partial_grams = word_features.select("features", "counts").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    basis = _top_eigenvectors(
        partial_grams.groupBy("cell").agg(F.sum("value").alias("value")), dimensions
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = (to_dense_matrix(batch) @ basis).astype(np.float32)
            vectors = pa.array(list(projected), pa.list_(pa.float32()))
            yield batch.select(["word", "cnt"]).append_column("vector", vectors)

    return word_features.mapInArrow(
        project, "word string, cnt bigint, vector array<float>"
    )


def _top_eigenvectors(cells: DataFrame, dimensions: int) -> np.ndarray:
    """Return the leading eigenvectors of a symmetric matrix, given its lower triangle."""
    cell_table = cells.toArrow()
    gram = np.zeros((_NUM_FEATURES, _NUM_FEATURES))
    gram.flat[cell_table["cell"].to_numpy()] = cell_table["value"].to_numpy()
    eigenvectors = np.linalg.eigh(gram, UPLO="L").eigenvectors[:, ::-1][:, :dimensions]
    # An eigenvector's sign is arbitrary, so normalize it to make runs reproducible.
    return eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(dimensions)]
    )
