"""Ranks and running sums within groups of any size, up to the whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from gramloom.operators.skew import detect_hot_keys, with_salt_bucket_count
from gramloom.sources.scratch import materialize
from gramloom.sources.sizing import estimate_partition_count, is_small
from gramloom.sources.tables import repartition_by_range

SortOrder = Sequence[Column | str]

_QUANTILE_ERROR = 0.001


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    For ``k`` up to 1,000 Spark also applies the limit before the shuffle, so no task shuffles more
    than ``k`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).where(col("place") <= k)


def top_k_overall(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the global top ``k`` rows, ranked in ``place``. Each task emits at most ``k`` rows."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order)))


def top_k_by_score(
    df: DataFrame, score_col: str, tie_breakers: SortOrder, k: int
) -> DataFrame:
    """Return exactly the ``k`` highest-scoring rows, unordered, for arbitrarily large ``k``.

    Approximate quantiles bound the cutoff score, and only the rows within those bounds are sorted.
    Falls back to a full sort if the row counts show that the cutoff lies outside the bounds.
    """
    df = materialize(df)
    row_count, scored_count = df.agg(
        count("*"), greatest(count(score_col), lit(1))
    ).first()
    if k >= row_count:
        return df
    margin = 2 * (_QUANTILE_ERROR + 1 / scored_count)
    probabilities = [
        min(1.0, max(0.0, 1 - k / scored_count + sign * margin)) for sign in (-1, 1)
    ]
    low, high = df.approxQuantile(score_col, probabilities, _QUANTILE_ERROR) or (
        0.0,
        0.0,
    )
    accepted = df.where(col(score_col) > high)
    borderline = df.where(col(score_col).between(low, high))
    remaining = k - accepted.count()
    if not 0 <= remaining <= borderline.count():
        accepted = df.limit(0)
        borderline = df
        remaining = k
    ranked = add_row_numbers(borderline, [], [desc(score_col), *tie_breakers], "_place")
    return accepted.unionByName(ranked.where(col("_place") <= remaining).drop("_place"))


def first_per_group(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, by, order, 1).drop("place")


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Number all rows from 1 within each group, or globally if ``by`` is empty."""
    return add_running_totals(df, by, order, {output_col: lit(1)})


def add_running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each amount within its group, including the current row.

    A group too large for one task is range-partitioned. The ranges are summed in parallel and then
    offset by the totals of the preceding ranges. Amounts must not be null. The result is globally
    sorted by ``by`` and ``order``.
    """
    df = materialize(df)
    if not by and not is_small(df):
        with_offsets = _add_range_offsets(
            df, by, order, amounts, estimate_partition_count(df)
        )
    elif (hot_keys := detect_hot_keys(df, by)) is not None:
        with_bucket_counts = with_salt_bucket_count(df, by, hot_keys)
        skewed = with_bucket_counts.where(col("_shares") > 1)
        unskewed = with_bucket_counts.where(col("_shares") == 1)
        ranges = _add_range_offsets(
            skewed, by, order, amounts, estimate_partition_count(df)
        )
        with_offsets = ranges.unionByName(unskewed, allowMissingColumns=True)
    else:
        return _cumulative_sum_by_group(df, by, order, amounts)
    totals = [
        (col(name) + coalesce(f"_{name}", lit(0))).alias(name) for name in amounts
    ]
    return _cumulative_sum_by_group(
        with_offsets, [*by, "_range"], order, amounts
    ).select(*df.columns, *totals)


def _cumulative_sum_by_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(amount).over(cumulative_window) for name, amount in amounts.items()
    }
    # Range partitioning lets the window and the final ordering share one shuffle and one sort.
    partitioned = repartition_by_range(df, *by) if by else df
    return partitioned.withColumns(sums).orderBy(*by, *order)


def _add_range_offsets(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
    num_partitions: int,
) -> DataFrame:
    """Add each row's ``_range`` and, per amount, its group's total over the preceding ranges."""
    # Range bounds are sampled, so materialize to give both branches the same partitioning.
    partitioned = df.repartitionByRange(num_partitions, *by, *order).withColumn(
        "_range", spark_partition_id()
    )
    ranges = materialize(partitioned).withColumn("_piece", struct("_range", *by))
    preceding_window = (
        Window.partitionBy(*[f"_piece.{name}" for name in by])
        .orderBy("_piece._range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"_{name}")
        for name in amounts
    ]
    totals = ranges.groupBy("_piece").agg(
        *[F.sum(x).alias(name) for name, x in amounts.items()]
    )
    # The broadcast is bounded: at most one row per range plus one row per hot key.
    return ranges.join(broadcast(totals.select("_piece", *offsets)), "_piece").drop(
        "_piece"
    )
