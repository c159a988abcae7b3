"""Corpus profiling: per-book totals, rejected tokens, stop word candidates and growth over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from gramloom.functions import text
from gramloom.functions.times import utc_date
from gramloom.operators.counts import COUNT_KEY, explode_ngrams, word_counts
from gramloom.operators.ranking import top_k_overall
from gramloom.operators.words import WordRule, extract_words, flag_stop_words, tokenize
from gramloom.sources.scratch import materialize


def compute_book_totals(words: DataFrame) -> DataFrame:
    """Count rows, words and distinct words per ``book_id``, and add the corpus total ``c0``."""
    exploded = words.select("book_id", posexplode_outer("words").alias("pos", "word"))
    per_word = exploded.groupBy("book_id", "word").agg(
        count_if(coalesce("pos", lit(0)) == 0).alias("rows_opened"),
        count("word").alias("cnt"),
    )
    books = materialize(
        per_word.groupBy("book_id").agg(
            F.sum("rows_opened").alias("line_rows"),
            F.sum("cnt").alias("words"),
            count("word").alias("distinct_words"),
        )
    )
    return books.dropna(subset="book_id").withColumn(
        "c0", books.agg(F.sum("words")).scalar()
    )


def summarize_rejected_tokens(corpus: DataFrame, rule: WordRule) -> DataFrame:
    """Return each token the rule rejects, with its ``reason``, ``occurrences`` and ``records``."""
    # Append each row's distinct tokens to its tokens so that one aggregation computes both counts.
    tokenized = tokenize(corpus).select("words", F.size("words").alias("tokens"))
    all_and_distinct = concat("words", array_distinct("words"))
    exploded = tokenized.select(
        "tokens", posexplode(all_and_distinct).alias("pos", "token")
    )
    token_counts = exploded.groupBy("token").agg(
        count_if(col("pos") < col("tokens")).alias("occurrences"),
        count_if(col("pos") >= col("tokens")).alias("records"),
    )
    reason = (
        when(~text.has_letter(col("token"), rule.alphabet), "no_letters")
        .when(~text.in_alphabet(col("token"), rule.alphabet), "mixed")
        .when(col("listed"), "stop_word")
    )
    return (
        flag_stop_words(token_counts, rule, "token", "listed")
        .select("token", reason.alias("reason"), "occurrences", "records")
        .dropna(subset="reason")
    )


def propose_stop_words(corpus: DataFrame, rule: WordRule, size: int = 150) -> DataFrame:
    """Return the words found in the most books; ``listed`` flags the rule's existing stop words."""
    per_book = word_counts(extract_words(corpus, WordRule(rule.alphabet)), ["book_id"])
    document_frequencies = per_book.groupBy("word").agg(
        count("book_id").alias("book_count"), F.sum("cnt").alias("cnt")
    )
    top_words = top_k_overall(
        document_frequencies, [desc("book_count"), desc("cnt"), "word"], size
    )
    proposed = top_words.select("word", "place", "book_count", "cnt")
    return flag_stop_words(proposed, rule, "word", "listed")


def compute_growth_curve(words: DataFrame) -> DataFrame:
    """Count occurrences and new and cumulative n-gram types per UTC ``arrived_at`` date and ``n``."""
    dated = words.select(utc_date(col("arrived_at")).alias("arrival_date"), "words")
    # Occurrences are derived from line lengths, so each n-gram only needs its first-seen date.
    daily_occurrences = (
        dated.select("arrival_date", F.size("words").alias("length"))
        .withColumn("n", explode(lit([1, 2, 3])))
        .groupBy("arrival_date", "n")
        .agg(F.sum(greatest(col("length") - col("n") + 1, lit(0))).alias("occurrences"))
    )
    daily_new_types = (
        explode_ngrams(dated)
        .groupBy(*COUNT_KEY)
        .agg(F.min("arrival_date").alias("arrival_date"))
        .groupBy("arrival_date", "n")
        .agg(count("*").alias("new_types"))
    )
    cumulative_window = Window.partitionBy("n").orderBy("arrival_date")
    return (
        daily_occurrences.join(daily_new_types, ["arrival_date", "n"], "left")
        .fillna(0, "new_types")
        .withColumn("total_types", F.sum("new_types").over(cumulative_window))
    )
