"""Tests that results stay correct and partitions stay balanced when the data has hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, create_map, desc, lit, row_number, when

from gramloom.operators import ranking, skew
from gramloom.plans.catalog import PLANS
from gramloom.sources.scratch import materialize
from gramloom.sources.sizing import SMALL_TABLE_SETTING
from tests.support import settings, stored_tables, collect_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark, as_if_large, many_files):
    """Yield a DataFrame where a third of the rows share one key and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 997)
    df = spark.range(NUM_ROWS).select(
        "id", key.alias("key"), (col("id") % 5).alias("amount")
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": "16", skew.HOT_KEY_SETTING: "500"}
    ):
        yield materialize(df)


def get_largest_task_share(df) -> float:
    partition_sizes = df.rdd.mapPartitions(
        lambda rows: [sum(1 for _ in rows)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(1200).select(
        (col("id") % 600).cast("int").alias("key"), -col("id")
    )
    actual = skew.lookup(skewed, lookup_df.toDF("key", "value"), ["key"], how)
    expected = skewed.join(lookup_df.toDF("key", "value"), "key", how)
    assert actual.columns == expected.columns
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert (
        get_largest_task_share(actual) < 0.15 < 0.3 < get_largest_task_share(expected)
    )


def test_chained_lookups_support_map_columns_on_both_sides(spark, skewed):
    lookup_df = spark.range(997).select("id", create_map("id", -col("id")))
    lookups = [
        (lookup_df.toDF("key", "near"), ["key"]),
        (lookup_df.toDF("amount", "far"), ["amount"]),
    ]
    joined = skew.lookup_each(
        skewed.withColumn("own", array(create_map("id", "id"))), lookups
    )
    assert (
        joined.where("near[key] = -key AND far[amount] = -amount").count()
        == NUM_ROWS * 5 // 6
    )
    assert get_largest_task_share(joined) < 0.15


def test_key_is_hot_only_if_it_exceeds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_KEY_ROWS", 100)
    df = materialize(
        spark.range(NUM_ROWS).selectExpr("if(id % 2 = 0, -1, id % 41) AS key")
    )
    with settings(spark, {SMALL_TABLE_SETTING: "0"}):
        assert skew.detect_hot_keys(df, ["key"]).count() == 1


def test_duplicate_rows_are_split_by_aqe_skew_join(spark, as_if_large):
    duplicates_df = materialize(
        spark.range(NUM_ROWS, numPartitions=8).selectExpr("id * sign(id % 3) AS key")
    )
    lookup_df = (
        spark.range(NUM_ROWS).groupBy(col("id").cast("double").alias("key")).count()
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with settings(spark, skew_join_conf):
        joined = skew.lookup(duplicates_df, lookup_df, ["key"])
        assert len(joined.collect()) == NUM_ROWS
        assert "skew=true" in get_physical_plan(joined)


def test_large_lookup_table_is_prefiltered_by_semi_join_before_shuffle(spark):
    lookup_df = materialize(
        spark.range(NUM_ROWS).select(col("id").alias("key"), F.hash("id").alias("x"))
    )
    keys_df = spark.range(-2, 3).toDF("key")
    threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "20000",
        SMALL_TABLE_SETTING: "20000",
    }
    with settings(spark, threshold_conf):
        joined = skew.lookup(keys_df, lookup_df, ["key"], "left")
        assert "LeftSemi, BuildRight" in get_physical_plan(joined)
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            keys_df.join(lookup_df, "key", "left")
        )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_plain_window_and_balance_partitions(skewed, by):
    order_by = [desc("amount"), "id"]
    actual = ranking.add_running_totals(
        skewed, by, order_by, {"rank": lit(1), "sum": col("amount")}
    )
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected = skewed.select(
        "*", row_number().over(window), F.sum("amount").over(window)
    )
    assert actual.collect() == expected.orderBy(*by, *order_by).collect()
    assert get_largest_task_share(actual) < 0.2 < 0.3 < get_largest_task_share(expected)


def test_duplicate_rows_get_consecutive_row_numbers(skewed):
    numbered = ranking.add_row_numbers(skewed.select("amount"), [], ["amount"], "rank")
    rows = numbered.orderBy("rank").collect()
    assert [row.rank for row in rows] == list(range(1, NUM_ROWS + 1))
    assert [row.amount for row in rows] == sorted(row.amount for row in rows)


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(ranking.top_k_per_group(skewed, ["key"], ["id"], 3))
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "name", ["ngram_counts", "five_gram_counts", "rejected_token_report"]
)
def test_counting_tokenizes_once_reads_one_column_and_shuffles_once(
    spark, small_dir, name
):
    plan = get_physical_plan(PLANS[name](spark, small_dir))
    assert plan.count("regexp_extract_all") == plan.count("Exchange") == 1
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_" in plan and "Python" not in plan


def test_group_aggregates_match_plain_window_and_balance_partitions(skewed):
    actual = skew.with_aggregates(
        skewed, ["key"], {"sum": F.sum("amount"), "first": F.min("id")}
    )
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*", F.sum("amount").over(window), F.min("id").over(window)
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert get_largest_task_share(actual) < 0.3 < get_largest_task_share(expected)


@pytest.mark.parametrize(
    ("k", "sorted_share"), [(0, 0.1), (7001, 0.1), (26_000, 1), (NUM_ROWS, 0)]
)
def test_top_k_by_score_is_exact_and_sorts_few_rows(spark, skewed, k, sorted_share):
    with stored_tables(spark) as row_counts:
        actual = collect_sorted_rows(ranking.top_k_by_score(skewed, "key", ["id"], k))
    assert actual == collect_sorted_rows(skewed.orderBy(desc("key"), "id").limit(k))
    assert max(map(sum, row_counts), default=0) <= sorted_share * NUM_ROWS
