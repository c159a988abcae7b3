"""Skew-aware joins that keep partitions balanced despite hot keys, such as frequent words."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from gramloom.sources.scratch import materialize
from gramloom.sources.sizing import (
    fits_broadcast,
    repartition_by_size,
    is_scan,
    is_small,
)
from gramloom.sources.tables import create_literal_table

HOT_KEY_SETTING = "spark.gramloom.hotKeyRows"

# If that setting is unset, a key is hot when its rows exceed both this and the mean partition size.
MIN_HOT_KEY_ROWS = 100_000

# Caps the broadcast list of hot keys. Any key past the cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
_SAMPLED_PER_HOT_KEY = 100

Key = tuple[str, ...]


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that has few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The table is broadcast if its files are
    small enough. Otherwise each hot key is salted across many tasks, and the table's rows for that
    key are replicated to each of them. The result is the same as a plain join.
    """
    return lookup_each(rows, [(table, on)], how)


def lookup_each(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
) -> DataFrame:
    """Apply `lookup` to each table in turn. All join keys must already be columns of ``rows``."""
    if not all(map(is_small, [rows, *(table for table, _ in tables)])):
        # Materializing a side that looks small confirms its size, which may allow a broadcast join.
        tables = [
            (materialize(table) if is_small(table) else table, on)
            for table, on in tables
        ]
        if not all(fits_broadcast(table) for table, _ in tables):
            rows = materialize(rows)
    hot_keys = _detect_hot_keys_by_key(
        rows, [tuple(on) for table, on in tables if not fits_broadcast(table)]
    )
    result = rows
    for table, on in tables:
        if fits_broadcast(table):
            result = result.join(broadcast(table), list(on), how)
            continue
        if not is_small(table):
            table = prefilter_by_keys(table, rows.select(*on))
        if tuple(on) in hot_keys:
            result = _salted_join(
                result, table, on, how, hot_keys[tuple(on)], _content_hash(rows)
            )
        else:
            result = _shuffle_join(result, table, on, how)
    return result


def match(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup` but skip hot key detection, for rows with unique join keys."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return _shuffle_join(rows, table, on, how)


def lookup_in_buckets(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner `lookup` on a bucketed table from `materialize_by_key` without reshuffling it.

    Only the table's rows for hot keys are shuffled, as part of a salted join.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on))
    rows = materialize(rows)
    if (hot_keys := detect_hot_keys(rows, on)) is None:
        return rows.join(table, list(on))

    def filter_by_skew(side: DataFrame, is_hot: bool) -> DataFrame:
        return (
            with_salt_bucket_count(side, on, hot_keys)
            .where((col("_shares") > 1) == is_hot)
            .drop("_shares")
        )

    hot_joined = _salted_join(
        filter_by_skew(rows, True),
        filter_by_skew(table, True),
        on,
        "inner",
        hot_keys,
        _content_hash(rows),
    )
    return filter_by_skew(rows, False).join(table, list(on)).unionByName(hot_joined)


def with_aggregates(
    rows: DataFrame, key: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group window aggregates to each row, using a single shuffle instead of a join.

    Rows with hot keys are not shuffled; their few aggregates are broadcast to them instead.
    """
    rows = materialize(rows)
    # Leading with a hash lets the sort avoid most string comparisons.
    window = Window.partitionBy(_key_hash(key), *key)

    def add_window_aggregates(subset: DataFrame) -> DataFrame:
        window_cols = [
            value.over(window).alias(name) for name, value in aggregates.items()
        ]
        return repartition_by_size(subset, key).select(*rows.columns, *window_cols)

    if (hot_keys := detect_hot_keys(rows, key)) is None:
        return add_window_aggregates(rows)
    tagged = with_salt_bucket_count(rows, key, hot_keys)
    hot_rows = tagged.where(col("_shares") > 1).withColumn("_group", struct(*key))
    hot_aggregates = hot_rows.groupBy("_group").agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    hot_joined = hot_rows.join(broadcast(hot_aggregates), "_group").select(
        *rows.columns, *aggregates
    )
    return add_window_aggregates(tagged.where(col("_shares") == 1)).union(hot_joined)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join rows to ``keys`` if the keys can be broadcast; otherwise return all rows."""
    if not fits_broadcast(keys):
        return rows
    return rows.join(broadcast(keys), keys.columns, "semi").select(*rows.columns)


def detect_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Sample the rows to find keys too large for one task. Return None if there are none.

    The result, for `with_salt_bucket_count`, has at most `MAX_HOT_KEYS` (key hash, bucket count)
    pairs. It only affects partitioning, so a misclassified key costs time but not correctness.
    """
    return _detect_hot_keys_by_key(rows, [tuple(key)]).get(tuple(key))


def with_salt_bucket_count(
    rows: DataFrame, key: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``_shares``, the number of salt buckets for the row's key (1 if the key is not hot)."""
    tagged = rows.withColumn("_key", _key_hash(key)).join(
        broadcast(hot_keys), "_key", "left"
    )
    return tagged.select(*rows.columns, coalesce("_shares", lit(1)).alias("_shares"))


def _detect_hot_keys_by_key(
    rows: DataFrame, keys: Sequence[Key]
) -> dict[Key, DataFrame]:
    """Run `detect_hot_keys` for several join keys in one pass, omitting those without skew."""
    if not keys or is_small(rows):
        return {}
    spark = rows.sparkSession
    configured = spark.conf.get(HOT_KEY_SETTING, None)
    min_rows = int(configured or MIN_HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / min_rows)
    # The trailing constant is a key shared by every row, so the largest count is the sample size.
    hashes = posexplode(array(*map(_key_hash, keys), lit(0))).alias("index", "hash")
    top_counts = (
        rows.select(*dict.fromkeys(name for key in keys for name in key))
        .sample(fraction, seed=0)
        .select(hashes)
        .groupBy("index", "hash")
        .count()
        .where(col("count") > min_rows * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS * len(keys))
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(
        min_rows * fraction,
        top_counts[0]["count"] / num_partitions if top_counts and not configured else 0,
    )
    bucket_counts = defaultdict(dict)
    for index, key_hash, count in top_counts:
        if index < len(keys) and count > threshold:
            bucket_counts[keys[index]][key_hash] = min(
                4 * num_partitions, math.ceil(4 * count / threshold)
            )
    schema = "_key bigint, _shares bigint"
    return {
        key: create_literal_table(spark, by_hash.items(), schema)
        for key, by_hash in bucket_counts.items()
    }


def _shuffle_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    if not is_scan(table):
        # A derived table is often already partitioned by the key, which only a plain join can reuse.
        return rows.join(table, list(on), how)
    return _join_on_routing_key(rows, table, on, how)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: DataFrame,
    seed: Column,
) -> DataFrame:
    all_salts = explode(sequence(lit(0), col("_shares") - 1))
    salted = with_salt_bucket_count(rows, on, hot_keys).withColumn(
        "_salt", pmod(seed, "_shares")
    )
    replicated = with_salt_bucket_count(table, on, hot_keys).withColumn(
        "_salt", all_salts
    )
    joined = _join_on_routing_key(
        salted.drop("_shares"), replicated.drop("_shares"), [*on, "_salt"], how
    )
    return joined.drop("_salt")


def _join_on_routing_key(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    right_names = {name: f"_their_{name}" for name in on}
    left = rows.select(*on, *rows.drop(*on).columns)
    right = table.withColumnsRenamed(right_names)
    # Keep the hash as an expression: as a column, its eight incompressible bytes would be shuffled.
    same_hash = _key_hash(on) == _key_hash(list(right_names.values()))
    # Comparing key columns with range predicates leaves the hash as the only equi-join key. Sorting
    # by one number makes the join nearly twice as fast as sorting by strings with common prefixes.
    same_key = [
        col(name).between(col(other), col(other)) for name, other in right_names.items()
    ]
    return left.join(right, [same_hash, *same_key], how).drop(*right_names.values())


def _content_hash(rows: DataFrame) -> Column:
    """Return a deterministic salt from the row's content, so task retries partition it identically.

    Duplicate rows get the same salt; adaptive query execution splits any partition they skew.
    """
    return F.hash(
        *[field.name for field in rows.schema if _is_hashable(field.dataType)]
    )


def _is_hashable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_hashable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def _key_hash(key: Sequence[str]) -> Column:
    # Cast to string so that equal keys of different integer types get the same hash.
    return xxhash64(*[col(name).cast("string") for name in key])
