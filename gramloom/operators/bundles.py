"""Count the n-grams that a corpus shares with another large text, using one compact shuffle.

Each map task pre-aggregates its word windows and emits them as bundles: sorted, compressed blocks
of rows for one hash bucket, far smaller than the individual rows. A task's output depends only on
its own input, so shuffle size scales with the combined size of the texts, not with their overlap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from gramloom.functions.ngrams import word_columns
from gramloom.sources.shipping import ship_library
from gramloom.sources.sizing import TASK_BYTES, source_bytes

# Number of words or windows that a task buffers before aggregating them.
BUNDLE_SIZE = 2_000_000
_DECOMPRESS_BATCH_SIZE = 16

# These bytes never appear in valid UTF-8, so the sentinels cannot collide with a word.
_NULL_WORD = b"\xfe"
_SEPARATOR = b"\xff"


def count_shared_ngrams(
    corpus: DataFrame, query: DataFrame, by: Sequence[str], orders: Sequence[int]
) -> DataFrame:
    """Sum the weights of the n-grams in ``corpus`` that also occur in ``query``.

    Both inputs need a ``words`` column. Every other column of ``corpus`` is treated as a weight
    unless it is listed in ``by``. The ``by`` columns must not have nested types.
    """
    spark = corpus.sparkSession
    ship_library(spark)
    weight_cols = corpus.drop(*by, "words").columns
    sum_schema = corpus.select(
        *[F.sum(name).alias(name) for name in weight_cols]
    ).schema
    upcast = corpus.withColumns(
        {f.name: col(f.name).cast(f.dataType) for f in sum_schema}
    )
    combined = upcast.withColumn("_asks", lit(False)).unionByName(
        query.select("words", lit(True).alias("_asks")), allowMissingColumns=True
    )
    buckets = max(
        4 * spark.sparkContext.defaultParallelism, source_bytes(combined) // TASK_BYTES
    )
    word_cols = word_columns(max(orders))
    map_schema = StructType().add("_bucket", "long").add("_asks", "boolean")
    out_schema = StructType()
    for field in combined.select(*by).schema:
        map_schema.add(field.name, field.dataType)
        out_schema.add(field.name, field.dataType)
    out_schema.add("n", "integer")
    for name in word_cols:
        map_schema.add(name, "binary")
        out_schema.add(name, "string")
    for field in sum_schema:
        map_schema.add(field.name, ArrayType(field.dataType))
        out_schema.add(field.name, field.dataType)

    schemas = map(to_arrow_schema, (map_schema, out_schema))
    job = _SharedNgramCounter(
        list(by), word_cols, weight_cols, list(orders), buckets, *schemas
    )

    # Wrap the method: Spark would count ``self`` as a parameter and pass in the grouping key.
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return job.count(batches)

    return (
        combined.mapInArrow(job.send, map_schema)
        .groupBy("_bucket")
        .applyInArrow(count, out_schema)
    )


@dataclass(frozen=True)
class _SharedNgramCounter:
    """Map-side and reduce-side logic for `count_shared_ngrams`."""

    by: list[str]
    names: list[str]
    sums: list[str]
    orders: list[int]
    buckets: int
    sent: pa.Schema
    result: pa.Schema

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer a partition's lines and yield them as pre-aggregated, compressed bundles."""
        buffer, size = [], 0
        for batch in batches:
            buffer.append(batch)
            size += batch.num_rows + len(batch["words"].values)
            if size >= BUNDLE_SIZE:
                yield from self._bundles(pa.Table.from_batches(buffer))
                buffer, size = [], 0
        if buffer:
            yield from self._bundles(pa.Table.from_batches(buffer))

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the corpus weights of the queried n-grams across all bundles in a bucket."""
        rows = self._received(batches)
        has_word = [pc.field(name) != _NULL_WORD for name in self.names]
        for n in self.orders:
            key, ngrams = self.names[:n], rows
            if n > 0:
                ngrams = ngrams.filter(has_word[n - 1])
            if n < min(2, len(self.names)):
                ngrams = ngrams.filter(~has_word[n])
            query = ngrams.filter(pc.field("_asks"))
            corpus = ngrams.filter(~pc.field("_asks"))
            if not query.num_rows or not corpus.num_rows:
                continue
            if key:
                corpus = corpus.join(
                    query.select(key), key, join_type="left semi", use_threads=False
                )
            sums = self._summed(corpus, key)
            columns = {name: pa.nulls(sums.num_rows) for name in self.names[n:]}
            columns |= dict(
                zip(sums.column_names, sums.columns), n=pa.repeat(n, sums.num_rows)
            )
            yield from pa.table(columns).select(self.result.names).cast(
                self.result
            ).to_batches()

    def _bundles(self, lines: pa.Table) -> list[pa.RecordBatch]:
        words = lines["words"].combine_chunks()
        encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        if not len(encoded):
            return []
        vocab = pa.concat_arrays([pa.array([_NULL_WORD]), encoded.dictionary])
        word_ids = encoded.indices.fill_null(-1).to_numpy() + 1
        line_indices = pc.list_parent_indices(words).to_numpy()
        windows = lines.drop_columns("words").take(line_indices)
        has_next_word = np.append(line_indices[1:] == line_indices[:-1], False)
        for name in self.names:
            windows = windows.append_column(name, pa.array(word_ids))
            word_ids = np.roll(word_ids, -1) * has_next_word

        # Windows are hash-partitioned by their first two words and supply the counts for n >= 2.
        # Unigrams and the total get separate rows, so a frequent word does not skew one bucket.
        windows = self._summed(windows, self.names).filter(pc.field("w1") > 0)
        parts = [
            self._summed(windows, self.names[:n]) for n in (0, 1) if n in self.orders
        ]
        parts += [
            windows.filter(pc.field(second_col) > 0) for second_col in self.names[1:2]
        ]
        rows = pa.concat_tables(parts, promote_options="default")
        columns = {name: rows[name].fill_null(0).to_numpy() for name in self.names}
        word_hashes = pd.util.hash_array(
            vocab.to_numpy(zero_copy_only=False), categorize=False
        )
        key_hashes = np.zeros(rows.num_rows, np.uint64)
        for name in self.names[:2]:
            key_hashes = pd.util.hash_array(key_hashes) ^ word_hashes[columns[name]]
        bucket_ids = (key_hashes % self.buckets).astype(np.int64)
        sort_order = np.lexsort([*reversed(columns.values()), bucket_ids])
        rows = pa.table(
            dict(zip(rows.column_names, rows.columns), **columns, _bucket=bucket_ids)
        )

        grouped = rows.take(sort_order).group_by(
            ["_bucket", "_asks", *self.by], use_threads=False
        )
        lists = grouped.aggregate(
            [(name, "list") for name in [*self.names, *self.sums]]
        )
        output = {name: lists[name] for name in ["_bucket", "_asks", *self.by]}
        output |= {
            name: _compress_word_lists(lists[f"{name}_list"], vocab)
            for name in self.names
        }
        output |= {name: lists[f"{name}_list"] for name in self.sums}
        return pa.table(output).cast(self.sent).to_batches()

    def _received(self, batches: Iterator[pa.RecordBatch]) -> pa.Table:
        """Decompress bundles into rows, aggregating periodically to limit memory on hot keys."""
        parts, size, merge_threshold = [], 0, BUNDLE_SIZE
        for batch in batches:
            for start in range(0, batch.num_rows, _DECOMPRESS_BATCH_SIZE):
                parts.append(self._opened(batch.slice(start, _DECOMPRESS_BATCH_SIZE)))
                size += parts[-1].num_rows
                if size > merge_threshold:
                    parts = [self._summed(pa.concat_tables(parts), self.names)]
                    size = parts[0].num_rows
                    merge_threshold = max(merge_threshold, 2 * size)
        return pa.concat_tables(parts)

    def _opened(self, bundles: pa.RecordBatch) -> pa.Table:
        bundle_indices = pc.list_parent_indices(bundles[self.sums[0]])
        columns = {
            name: bundles[name].take(bundle_indices) for name in ["_asks", *self.by]
        }
        columns |= {name: _decompress_word_lists(bundles[name]) for name in self.names}
        return pa.table(columns | {name: bundles[name].flatten() for name in self.sums})

    def _summed(self, rows: pa.Table, word_cols: Sequence[str]) -> pa.Table:
        key = ["_asks", *self.by, *word_cols]
        aggregations = [(name, "sum") for name in self.sums]
        aggregated = rows.group_by(key, use_threads=False).aggregate(aggregations)
        reordered = aggregated.select([*key, *[f"{name}_sum" for name in self.sums]])
        return reordered.rename_columns([*key, *self.sums])


def _compress_word_lists(id_lists: pa.ChunkedArray, vocab: pa.Array) -> pa.Array:
    """Decode each list of word IDs to delimited text and compress it with zstd."""
    word_ids = id_lists.combine_chunks()
    words = pa.ListArray.from_arrays(word_ids.offsets, vocab.take(word_ids.values))
    texts = pc.binary_join(words, _SEPARATOR)
    return pa.array(
        [pa.compress(text.as_buffer(), "zstd", asbytes=True) for text in texts]
    )


def _decompress_word_lists(blobs: pa.Array) -> pa.Array:
    """Decompress the word lists and flatten them into a single array, preserving order."""
    texts = [
        pa.input_stream(blob.as_buffer(), compression="zstd").read() for blob in blobs
    ]
    return pc.split_pattern(pa.array(texts, pa.binary()), _SEPARATOR).flatten()
