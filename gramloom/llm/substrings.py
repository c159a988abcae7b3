"""Exact substring deduplication: remove long passages that appear in an earlier document.

1. Each text is recompressed, and its windows are grouped into segments that share a high-level
   inner symbol, the anchor. This shuffles one row per segment instead of one per word.
2. If an anchor occurs in only one document, none of its windows are duplicates. If it occurs in
   several and the segment hash (``name``) is always the same, the whole segment is a duplicate.
3. Where the hashes differ, such as at the boundaries of a copied passage, the segments are expanded
   into individual windows, which are compared by their own hashes.

Two passages are considered equal if both their anchors and their hashes match (128 bits in total).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_type

from gramloom.llm.arrays import WordSpans, iter_chunk_slices, concat_ranges
from gramloom.llm.recompression import RollingHash, find_anchored_segments
from gramloom.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    lookup_join,
    document_key,
    alias_columns,
    materialize_and_clean_shuffle,
    text_or_empty,
)
from gramloom.operators.skew import lookup, match
from gramloom.sources.scratch import scratch_path, scratch_scope
from gramloom.sources.shipping import ship_library
from gramloom.sources.tables import save_table

_SEGMENT_SCHEMA = "doc bigint, variant bigint, start bigint, windows bigint, anchor bigint, name bigint"
_SEGMENT_COLUMNS = [field.split()[0] for field in _SEGMENT_SCHEMA.split(",")]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, keep_layout: bool = True
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs under a smaller ``doc_id``.

    Text is split on ASCII whitespace and words are compared without normalization. A window is
    ``window`` consecutive words. Windows are matched against the original input; duplicates within
    a document, or among rows with the same id, are kept. Each word is removed along with its
    trailing whitespace. If ``keep_layout`` is false, the remaining words are joined by single
    spaces. Null text becomes an empty string.

    Adds ``n_words`` (before removal), ``n_removed``, and ``removed``: the ``start`` and exclusive
    ``end`` of each removed passage, as word offsets.
    """
    duplicate_spans = find_repeated_windows(docs, window)

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts = [
            _remove_spans(texts[chunk], spans[chunk], keep_layout)
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.chunked_array(parts, _REMOVAL_RESULT_TYPE).combine_chunks()

    docs_with_spans = lookup_join(docs, document_key(), duplicate_spans, "removed")
    result = docs_with_spans.withColumn(
        "removed", remove_spans_udf(text_or_empty(), col("removed")["spans"])
    )
    return result.withColumns(
        {field.name: col("removed")[field.name] for field in _REMOVAL_RESULT_TYPE}
    )


def find_repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find the word spans in each document that also occur in a document with a smaller id.

    Returns ``doc``, ``variant`` and ``spans``. The spans are sorted and may overlap.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(*alias_columns(document_key()), text_or_empty().alias("text"))
    path = scratch_path(spark, "repeats")
    with scratch_scope(spark):
        segments = texts.mapInArrow(
            partial(_extract_segments, window=window), _SEGMENT_SCHEMA
        )
        shared_segments = _find_shared_segments(segments, ["anchor"])
        ambiguous_by_doc = shared_segments.where(~col("alike")).groupBy(
            *DOCUMENT_KEY_COLUMNS
        )
        segments_to_expand = ambiguous_by_doc.agg(
            collect_set(struct("start", "windows", "anchor")).alias("asked")
        )
        texts_to_expand = match(
            texts,
            materialize_and_clean_shuffle(segments_to_expand),
            DOCUMENT_KEY_COLUMNS,
        )
        windows = texts_to_expand.mapInArrow(
            partial(_expand_to_windows, window=window), _SEGMENT_SCHEMA
        )
        duplicates = shared_segments.where("alike").unionByName(
            _find_shared_segments(windows, ["anchor", "name"])
        )
        span = struct(
            "start", (col("start") + col("windows") + window - 1).alias("end")
        )
        repeats_by_doc = duplicates.where(col("doc") > col("earliest")).groupBy(
            *DOCUMENT_KEY_COLUMNS
        )
        return save_table(
            repeats_by_doc.agg(sort_array(collect_set(span)).alias("spans")), path
        )


def _find_shared_segments(segments: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the segments whose key occurs under more than one document id.

    Adds ``earliest`` (the key's smallest id) and ``alike`` (whether all of its hashes are equal).
    """
    segments = materialize_and_clean_shuffle(segments)
    key_stats = segments.groupBy(*key_columns).agg(
        F.min("doc").alias("earliest"),
        F.max("doc").alias("latest"),
        (F.min("name") == F.max("name")).alias("alike"),
    )
    shared_keys = materialize_and_clean_shuffle(
        key_stats.where(col("earliest") < col("latest")).drop("latest")
    )
    return materialize_and_clean_shuffle(lookup(segments, shared_keys, key_columns))


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = WordSpans.between_spaces(docs["text"])
        doc_indices, *columns = find_anchored_segments(
            words.hashes(), words.bounds(), window
        )
        yield _build_segment_batch(docs, doc_indices, columns)


def _expand_to_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = WordSpans.between_spaces(docs["text"])
        segment_starts, counts, anchors = (
            field.to_numpy() for field in docs["asked"].flatten().flatten()
        )
        segment_doc_indices = np.repeat(
            np.arange(len(docs)), pc.list_value_length(docs["asked"])
        )
        doc_indices = np.repeat(segment_doc_indices, counts)
        starts = concat_ranges(segment_starts, counts)
        word_offsets = words.bounds()[doc_indices] + starts
        window_hashes = RollingHash(words.hashes()).of(
            word_offsets, word_offsets + window
        )
        columns = [
            starts,
            np.ones_like(starts),
            np.repeat(anchors, counts),
            window_hashes,
        ]
        yield _build_segment_batch(docs, doc_indices, columns)


def _build_segment_batch(
    docs: pa.RecordBatch, doc_indices: np.ndarray, columns: list
) -> pa.RecordBatch:
    keys = docs.select(DOCUMENT_KEY_COLUMNS).take(doc_indices)
    return pa.record_batch([*keys.columns, *columns], _SEGMENT_COLUMNS)


def _remove_spans(texts: pa.Array, spans: pa.Array, keep_layout: bool) -> pa.Array:
    words = WordSpans.between_spaces(texts)
    if not keep_layout:
        words = words.single_spaced()
    data = words.units.tobytes()
    bounds = words.bounds()
    results = []
    for row, row_spans in enumerate(spans):
        text_start = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        byte_offsets = np.append(words.starts[bounds[row] : bounds[row + 1]], text_end)
        removed = _merged(row_spans.values) if row_spans.is_valid else []
        boundaries = [
            text_start,
            *byte_offsets[[word for span in removed for word in span]],
            max(text_start, text_end),
        ]
        remaining = b"".join(
            data[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        )
        text = remaining if keep_layout else remaining.removesuffix(b" ")
        results.append(
            (
                text,
                len(byte_offsets) - 1,
                sum(end - start for start, end in removed),
                removed,
            )
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _merged(spans: pa.Array) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    starts, ends = (field.to_numpy() for field in spans.flatten())
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            max_ends[np.append(gaps, -1)].tolist(),
        )
    )
