"""Apply host and path allow/block rules to pages without joining the pages to the rules."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    nvl,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from gramloom.llm.bloom_cascade import build_cascade
from gramloom.llm.rows import ascii_lower
from gramloom.sources.scratch import scratch_path
from gramloom.sources.tables import save_table

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = (
    "struct<length:int, host_length:int, verdict:string, rule:string, key:string>"
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 2_000_000,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    A rule (`RULE_SCHEMA`) matches its host and all subdomains when its path is a prefix of the URL
    path. The longest matching rule wins; ties go to the longer host, then to ``block``. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    The host is parsed after the first ``://``, with A-Z lowercased. If the URL is null or has no
    ``://``, host and path are empty. Rules with no host or an unknown verdict are ignored, and a
    null rule path matches every path. Duplicate pages get the same verdict; duplicate rules count
    once.

    Rules are sent to tasks as a Bloom filter cascade built over every key these pages can look up.
    ``rules_per_pass`` bounds its size: larger rule sets are applied in multiple passes.
    """
    rules = rules.select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        nvl("path", lit("")).alias("path"),
    ).where(col("verdict").isin(*VERDICTS) & (col("host") != ""))
    url = coalesce(col("url").cast("string"), lit(""))
    result = pages.withColumns(
        {
            "host": ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
            "rule": lit(None).cast(_MATCH_SCHEMA),
        }
    )
    num_passes = math.ceil(rules.count() / rules_per_pass)
    for pass_index in range(num_passes):
        if pass_index:
            result = save_table(result, scratch_path(pages.sparkSession, "judged"))
        pass_rules = rules.where(
            pmod(xxhash64("host", "path"), lit(num_passes)) == pass_index
        )
        result = result.withColumn(
            "rule", greatest("rule", _best_match(result, pass_rules))
        )
    verdict = coalesce(col("rule")["verdict"], lit(default))
    return result.withColumns({"verdict": verdict, "rule": col("rule")["rule"]})


def _best_match(pages: DataFrame, rules: DataFrame) -> Column:
    rule_shapes = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )
    if not rule_shapes:
        return lit(None).cast(_MATCH_SCHEMA)
    candidates = _candidate_rules(sorted(map(list, rule_shapes)))
    cascade = build_cascade(
        listed=rules.select(
            _key(col("verdict"), col("host"), col("path")).alias("key")
        ),
        universe=pages.select(explode(candidates["key"]).alias("key")),
        universe_size=pages.count() * len(rule_shapes) * len(VERDICTS),
    )
    return array_max(
        F.filter(candidates, lambda candidate: cascade.holds(candidate["key"]))
    )


def _candidate_rules(rule_shapes: list[list[int]]) -> Column:
    """Generate all rules that would match the page, for each (host label count, path length)."""

    def build_candidates(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0])
        path = left("path", shape[1])
        rule = concat(host, path)
        candidates = [
            struct(length(rule), length(host), verdict, rule, _key(verdict, host, path))
            for verdict in map(lit, VERDICTS)
        ]
        return array(*[candidate.cast(_MATCH_SCHEMA) for candidate in candidates])

    applicable_shapes = F.filter(
        lit(rule_shapes), lambda shape: shape[1] <= length("path")
    )
    return flatten(transform(applicable_shapes, build_candidates))


def _key(verdict: Column, host: Column, path: Column) -> Column:
    # This separator cannot appear in the host or path of a URL.
    return concat_ws("#", verdict, host, path)
