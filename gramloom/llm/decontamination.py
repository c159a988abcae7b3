"""Detect benchmark contamination in training documents, tolerating small edits and reformatting."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from gramloom.llm.arrays import iter_chunk_slices
from gramloom.llm.leak_index import LeakIndex, LeakRule
from gramloom.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    lookup_join,
    document_key,
    alias_columns,
    materialize_and_clean_shuffle,
    text_or_empty,
)
from gramloom.sources.scratch import materialize
from gramloom.sources.shipping import ship_library

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "similarity": pa.float64(),
        }
    )
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    bytes_per_pass: int = 4 << 20,
) -> DataFrame:
    """Add ``leaks``: the best window for each benchmark item (``item_id``, ``text``) in a text.

    Every window of every text is fingerprinted and looked up, and each candidate is verified as
    described in `LeakRule`. A leak has an ``item_id``, ``start`` and exclusive ``end`` offsets in
    code points, and a ``similarity``; the list is sorted. Null or empty texts in either input match
    nothing. Benchmark items are deduplicated, and each row of ``docs`` is matched on its own text.

    The benchmark is broadcast in shards of about ``bytes_per_pass`` of text, one per pass. A single
    pass never shuffles the documents. Additional passes materialize only their matches, which are
    joined back once.
    """
    ship_library(docs.sparkSession)
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    items = materialize_and_clean_shuffle(items.where(col("text") != "").distinct())
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / bytes_per_pass
    )
    if not num_shards:
        return docs.withColumn("leaks", _empty_leaks())
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    final_shard, *other_shards = (
        items.where(shard_id == index) for index in range(num_shards)
    )
    with_leaks = _find_leaks_by_shard(docs, other_shards, rule)
    return with_leaks.withColumn(
        "leaks", sort_array(concat("leaks", _leaks_column(final_shard, rule)))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no leaks, with the input schema unchanged."""
    packed = docs.select(struct("*").alias("row"), "doc_id", "text")
    return find_leaks(packed, benchmark, rule).where(size("leaks") == 0).select("row.*")


def _empty_leaks() -> Column:
    return array().cast(from_arrow_type(_LEAKS_TYPE))


def _find_leaks_by_shard(
    docs: DataFrame, shards: list[DataFrame], rule: LeakRule
) -> DataFrame:
    """Add the ``leaks`` from several benchmark shards; each task loads only one shard at a time."""
    if not shards:
        return docs.withColumn("leaks", _empty_leaks())
    docs = materialize(docs)
    shard_leaks = [
        materialize_and_clean_shuffle(
            docs.select(
                *alias_columns(document_key()),
                explode(_leaks_column(shard, rule)).alias("leak"),
            )
        )
        for shard in shards
    ]
    by_document = reduce(DataFrame.union, shard_leaks).groupBy(*DOCUMENT_KEY_COLUMNS)
    document_leaks = materialize_and_clean_shuffle(
        by_document.agg(collect_set("leak").alias("listed"))
    )
    with_leaks = lookup_join(docs, document_key(), document_leaks, "leaks")
    return with_leaks.withColumn(
        "leaks", coalesce(col("leaks")["listed"], _empty_leaks())
    )


def _leaks_column(items: DataFrame, rule: LeakRule) -> Column:
    index = LeakIndex([tuple(item) for item in items.collect()], rule)
    broadcast_index = items.sparkSession.sparkContext.broadcast(index)

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunk_results = (
                broadcast_index.value.search(texts[chunk].to_pylist())
                for chunk in iter_chunk_slices(texts)
            )
            yield pa.array(
                [leaks for chunk_result in chunk_results for leaks in chunk_result],
                _LEAKS_TYPE,
            )

    return search_leaks(text_or_empty())
