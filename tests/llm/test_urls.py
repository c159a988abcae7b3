"""Tests for URL filtering rules and the Bloom filter cascade backing them. All URLs are fake."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, format_string

from gramloom.llm.bloom_cascade import build_cascade
from gramloom.llm.queries import URL_RULES
from gramloom.llm.urls import RULE_SCHEMA, apply_url_rules
from gramloom.sources.tables import create_literal_table
from tests.llm import support
from tests.llm.support import count_rows_by

URL_CASES = [
    (
        "https://Example.ORG/es/x?y#z",
        "example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "http://a.b.example.org/en/12",
        "a.b.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
    ("http://É.com/fr/\n", "É.com", "/fr/\n", "com/fr/", "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (f"http://{'a.' * 5000}com/de/", f"{'a.' * 5000}com", "/de/", "com/de/", "block"),
    ("example.com/de/", "", "", None, "allow"),
    (":///de/", "", "/de/", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = create_literal_table(
        spark, [case[:1] for case in URL_CASES], "url string"
    )
    ignored_rules = [
        ("block", None, "/"),
        (None, "org", "/es/x"),
        ("maybe", "com", "/de"),
        URL_RULES[0],
    ]
    rules_df = create_literal_table(spark, [*URL_RULES, *ignored_rules], RULE_SCHEMA)
    result_df = apply_url_rules(
        support.add_conflicting_columns(pages_df, "host", "rule", "key"), rules_df
    )
    result = result_df.collect()
    assert count_rows_by(result, "url", "host", "path", "rule", "verdict") == Counter(
        URL_CASES
    )
    support.assert_extra_columns_preserved(result)
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_ties_prefer_longer_host_then_block(spark):
    rules = [
        ("block", "b", "/xy"),
        ("allow", "a.b", "/"),
        ("allow", "C", None),
        ("block", "c", ""),
    ]
    pages_df = create_literal_table(
        spark, [("h://a.b/xy",), ("h://c",), ("h://d/",)], "url string"
    )
    result_df = apply_url_rules(
        pages_df, create_literal_table(spark, rules, RULE_SCHEMA), default="block"
    )
    verdicts = {row.url: row.verdict for row in result_df.collect()}
    assert verdicts == {"h://a.b/xy": "allow", "h://c": "block", "h://d/": "block"}


@pytest.mark.parametrize("rules_per_pass", [10_000, 400])
def test_large_blocklist_has_no_false_positives_or_negatives(spark, rules_per_pass):
    blocked_hosts = {
        f"site{number}.test" for number in random.Random(0).sample(range(6000), 700)
    }
    rules_df = create_literal_table(
        spark, [("block", host, "") for host in blocked_hosts], RULE_SCHEMA
    )
    pages_df = spark.range(5000).select(
        format_string("http://w.site%d.test/", "id").alias("url")
    )
    result = apply_url_rules(
        pages_df, rules_df, rules_per_pass=rules_per_pass
    ).collect()
    assert len(result) == 5000
    assert all(
        (row.verdict == "block") == (row.host[2:] in blocked_hosts) for row in result
    )


def test_cascade_corrects_first_level_false_positives(spark):
    keys_df = spark.range(40_000).select("id", col("id").cast("string").alias("key"))
    cascade = build_cascade(keys_df.where("id % 20 = 0"), keys_df, universe_size=40_000)
    assert len(cascade.levels) > 2
    assert keys_df.where(cascade.levels[0].may_hold(col("key"))).count() > 2000
    assert keys_df.where(cascade.holds(col("key")) != (col("id") % 20 == 0)).isEmpty()


def test_empty_rules_return_default_verdict(spark):
    pages_df = create_literal_table(spark, [("h://a/b",)], "url string")
    row = apply_url_rules(
        pages_df, create_literal_table(spark, [], RULE_SCHEMA)
    ).first()
    assert (row.rule, row.verdict) == (None, "allow")
