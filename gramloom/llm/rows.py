"""Helpers for building document keys and joining results back to their source rows."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from gramloom.operators.sifting import split_by_bloom_filter
from gramloom.operators.skew import match
from gramloom.session import temporarily_enable
from gramloom.sources.scratch import materialize
from gramloom.sources.sizing import repartition_by_size

MAX_ID = (1 << 63) - 1
DOCUMENT_KEY_COLUMNS = ["doc", "variant"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> dict[str, Column]:
    """Return non-null expressions for `DOCUMENT_KEY_COLUMNS`.

    The key is the document id plus a text hash, which distinguishes texts that share an id.
    """
    return {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)),
        "variant": xxhash64(text_or_empty()),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping, for use in a ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def lookup_join(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``keys``, adding the match (or null) as the struct ``output_col``.

    Each input row is packed into a struct so that its columns cannot collide with those the join
    uses. The keys identify documents, so only duplicate ids can cause skew, which adaptive query
    execution handles.
    """
    keyed_df, values_df = _pack_join_sides(df, keys, lookup_df)
    return _unpack_join_result(
        match(keyed_df, values_df, list(keys), "left"), df, output_col
    )


def bloom_lookup_join(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Like `lookup_join`, for a materialized lookup table that grows with the input.

    Use this when the table matches a fraction of the input rows. Only a Bloom filter of its keys is
    broadcast. Rows that pass the filter go through a shuffle hash join, which does not sort them,
    so they cannot spill. All other rows skip the shuffle.
    """
    keyed_df, values_df = _pack_join_sides(df, keys, lookup_df)
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, values_df, *keys)
    joined_df = candidates_df.join(
        repartition_by_size(values_df, list(keys)).hint("shuffle_hash"),
        list(keys),
        "left",
    )
    return _unpack_join_result(
        joined_df.unionByName(unmatched_df, allowMissingColumns=True), df, output_col
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Call `materialize` and delete the upstream shuffle files as soon as the result is stored."""
    with temporarily_enable(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def _pack_join_sides(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    keyed_df = df.select(struct("*").alias("row"), *alias_columns(keys))
    return keyed_df, lookup_df.select(
        *keys, struct(*lookup_df.drop(*keys).columns).alias("found")
    )


def _unpack_join_result(
    joined_df: DataFrame, source_df: DataFrame, output_col: str
) -> DataFrame:
    source_cols = [
        col("row")[column].alias(column)
        for column in source_df.drop(output_col).columns
    ]
    return joined_df.select(*source_cols, col("found").alias(output_col))
