"""Data quality checks for stored counts and statistics, to run before building a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, when

from gramloom.functions.ngrams import TRIGRAM, drop_first_word, drop_last_word
from gramloom.operators.counts import with_ngram_text
from gramloom.operators.skew import lookup_each
from gramloom.sources.layouts import DEFAULT_DIGITS, STATISTICS, CountLayout
from gramloom.sources.scratch import materialize


def audit_shards(lines: DataFrame, max_digits: int = DEFAULT_DIGITS) -> DataFrame:
    """Validate each shard's raw count lines independently and return one row per ``shard_id``.

    ``malformed`` counts unparseable lines and ``repeated`` counts duplicated n-grams. ``total``
    should equal ``word_sum``. ``orphans`` counts bigrams and trigrams whose (n-1)-gram prefix or
    suffix is missing from the shard, and ``excess`` those with a higher count than either one.
    A line is also malformed if its count has more than ``max_digits`` digits.
    """
    layout = CountLayout(max_digits)
    # Malformed lines form one group per shard, with n null, so the same pass counts them too.
    fields = {name: when(col("_ok"), field) for name, field in layout.fields().items()}
    parsed = lines.withColumn("_ok", layout.well_formed()).withColumns(fields)
    counts = materialize(
        with_ngram_text(parsed)
        .groupBy("shard_id", "n", "ngram")
        .agg(F.sum("cnt").alias("cnt"), count("*").alias("lines"))
    )
    n, cnt = col("n"), col("cnt")
    shard_metrics = counts.groupBy("shard_id").agg(
        F.sum("lines").alias("line_rows"),
        F.sum(when(n.isNull(), col("lines")).otherwise(0)).alias("malformed"),
        count_if(n.isNotNull() & (col("lines") > 1)).alias("repeated"),
        F.sum(when(n == 0, cnt).otherwise(0)).alias("total"),
        F.sum(when(n == 1, cnt).otherwise(0)).alias("word_sum"),
    )
    violations = _count_subgram_violations(counts)
    report = shard_metrics.join(violations, "shard_id", "left").fillna(
        0, ["orphans", "excess"]
    )
    has_no_errors = greatest("malformed", "repeated", "orphans", "excess") == 0
    return report.withColumn("sound", has_no_errors & (col("total") == col("word_sum")))


def audit_partial_stats(stats: DataFrame) -> DataFrame:
    """Return the trigrams whose partial statistics would produce an incorrect probability.

    ``folder`` identifies each row as a numerator or denominator row. ``problem`` is the first
    match among ``missing_half``, ``repeated_half``, ``zero_count`` and ``impossible_counts``
    (an n-gram has a higher count than one of its subgrams).
    """
    merged = stats.groupBy(*TRIGRAM).agg(
        count_if(col("folder") == "numerators").alias("numerator_lines"),
        count_if(col("folder") == "denominators").alias("denominator_lines"),
        *[F.sum(name).alias(name) for name in STATISTICS],
    )
    line_cols = ["numerator_lines", "denominator_lines"]
    is_consistent = expr(
        "n3 <= least(c2, n2) AND c2 <= c1 AND c1 <= c0 AND n2 <= least(n1, c1)"
    )
    problem = (
        when(least(*line_cols) == 0, "missing_half")
        .when(greatest(*line_cols) > 1, "repeated_half")
        .when(least(*STATISTICS) == 0, "zero_count")
        .when(~is_consistent, "impossible_counts")
    )
    return merged.select(*TRIGRAM, *line_cols, problem.alias("problem")).dropna(
        subset="problem"
    )


def _count_subgram_violations(counts: DataFrame) -> DataFrame:
    n, ngram = col("n"), col("ngram")
    higher_order = counts.where(n >= 2).select(
        "shard_id",
        "cnt",
        drop_last_word(ngram, n).alias("head"),
        drop_first_word(ngram, n).alias("tail"),
    )
    lower_order = counts.where(n.between(1, 2)).select("shard_id", "ngram", "cnt")
    lookups = [
        (lower_order.toDF("shard_id", subgram, f"{subgram}_cnt"), ["shard_id", subgram])
        for subgram in ("head", "tail")
    ]
    return (
        lookup_each(higher_order, lookups, "left")
        .groupBy("shard_id")
        .agg(
            count_if(col("head_cnt").isNull() | col("tail_cnt").isNull()).alias(
                "orphans"
            ),
            count_if(col("cnt") > least("head_cnt", "tail_cnt")).alias("excess"),
        )
    )
