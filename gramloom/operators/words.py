"""Tokenization, alphabet filtering and stop word removal."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    size,
    when,
    xxhash64,
)

from gramloom.functions import text
from gramloom.operators.skew import lookup

# Stop word tables up to this size are inlined as an IN predicate. Larger tables are joined.
MAX_INLINE_STOP_WORDS = 10_000

StopWords = Iterable[str] | DataFrame


class WordRule:
    """Token filter settings: a valid word uses only the alphabet and is not a stop word.

    ``stop_words`` is a collection of strings or a DataFrame with a ``word`` column. Matching is
    exact and case-sensitive. ``normalize`` strips vowel points and surrounding punctuation before
    filtering, so that tokens containing them are not dropped.
    """

    def __init__(
        self,
        alphabet: str = text.LETTERS,
        stop_words: StopWords = (),
        normalize: bool = False,
    ) -> None:
        self.alphabet = alphabet
        self.stop_words = _inline_if_small(stop_words)
        self.normalize = normalize


def extract_words(
    rows: DataFrame, rule: WordRule, input_col: str = "line"
) -> DataFrame:
    """Replace a text column with a ``words`` array of the tokens that pass the rule.

    Tokens on either side of a dropped token become adjacent. This combines `tokenize`,
    `filter_alphabet` and `remove_stopwords` using a single regex match per line.
    """
    _check_alphabet(rows.sparkSession, rule.alphabet)
    tokenizer = text.normalized_words if rule.normalize else text.words
    words = rows.withColumn("words", tokenizer(col(input_col), rule.alphabet)).drop(
        input_col
    )
    return remove_stopwords(words, rule.stop_words)


def tokenize(rows: DataFrame, input_col: str = "line") -> DataFrame:
    """Replace a text column with a ``words`` array of its unfiltered tokens."""
    return rows.withColumn("words", text.tokens(col(input_col))).drop(input_col)


def filter_alphabet(rows: DataFrame, alphabet: str) -> DataFrame:
    """Remove tokens from ``words`` that contain a character outside the alphabet."""
    return rows.withColumn(
        "words", F.filter("words", lambda w: text.in_alphabet(w, alphabet))
    )


def remove_stopwords(rows: DataFrame, stop_words: StopWords) -> DataFrame:
    """Remove stop words from ``words``, preserving the order and duplicates of other tokens."""
    stop_words = _inline_if_small(stop_words)
    if not isinstance(stop_words, DataFrame):
        is_stop_word = _build_in_predicate("word", stop_words)
        return rows.withColumn(
            "words", expr(f"filter(words, word -> NOT {is_stop_word})")
        )
    keyed = rows.withColumn("_text", xxhash64("words"))
    tokens = keyed.select(
        "_text", explode(array_distinct("words")).alias("word")
    ).distinct()
    matches = (
        lookup(tokens, stop_words, ["word"], "semi")
        .groupBy("_text")
        .agg(collect_list("word").alias("_stop"))
    )
    filtered = F.filter(
        "words", lambda w: col("_stop").isNull() | ~array_contains("_stop", w)
    )
    return (
        lookup(keyed, matches, ["_text"], "left")
        .withColumn("words", filtered)
        .drop("_text", "_stop")
    )


def flag_stop_words(
    rows: DataFrame, rule: WordRule, column: str, name: str
) -> DataFrame:
    """Add a non-null boolean column ``name`` that is true where ``column`` is a stop word."""
    if isinstance(rule.stop_words, DataFrame):
        stop_flags = rule.stop_words.select(
            col("word").alias(column), lit(True).alias(name)
        )
        flagged = lookup(rows, stop_flags.distinct(), [column], "left")
    else:
        flagged = rows.withColumn(
            name, expr(_build_in_predicate(column, rule.stop_words))
        )
    return flagged.select(*rows.columns, coalesce(name, lit(False)).alias(name))


def with_valid_word(rows: DataFrame, rule: WordRule, input_col: str) -> DataFrame:
    """Add ``word``: the input value if it passes the rule without normalization, else null."""
    is_valid = text.in_alphabet(col(input_col), rule.alphabet) & ~col("_listed")
    flagged = flag_stop_words(rows, rule, input_col, "_listed")
    return flagged.withColumn("word", when(is_valid, col(input_col))).drop("_listed")


def filter_with_drop_counts(rows: DataFrame, rule: WordRule) -> DataFrame:
    """Replace ``line`` with its filtered ``words`` and the number of tokens each filter dropped."""
    tokens = tokenize(rows).withColumn("_tokens", size("words"))
    filtered = filter_alphabet(tokens, rule.alphabet).withColumn(
        "_native", size("words")
    )
    drop_counts = {
        "foreign_tokens": col("_tokens") - col("_native"),
        "stop_tokens": col("_native") - size("words"),
    }
    return (
        remove_stopwords(filtered, rule.stop_words)
        .withColumns(drop_counts)
        .drop("_tokens", "_native")
    )


def _check_alphabet(spark: SparkSession, alphabet: str) -> None:
    pattern = getattr(spark._jvm, "java.util.regex.Pattern").compile(f"[{alphabet}]")
    if pattern.matcher(text.TRIM_CHARS).find():
        raise ValueError(
            f"an alphabet may hold no space or control character: [{alphabet}]"
        )


def _inline_if_small(stop_words: StopWords) -> frozenset[str] | DataFrame:
    if stop_words is None:
        raise ValueError("give a stop list, or waive it with stop_words=()")
    if isinstance(stop_words, str):
        raise TypeError("stop_words must be a collection of words, not one string")
    if isinstance(stop_words, DataFrame):
        head_rows = stop_words.select("word").take(MAX_INLINE_STOP_WORDS + 1)
        if len(head_rows) > MAX_INLINE_STOP_WORDS:
            return stop_words.select("word")
        stop_words = [row.word for row in head_rows]
    return frozenset(word for word in stop_words if word)


def _build_in_predicate(column: str, words: frozenset[str]) -> str:
    # A single SQL string takes only one call to the JVM, and hex literals need no escaping.
    literals = ", ".join(f"string(X'{word.encode().hex()}')" for word in sorted(words))
    return f"(`{column}` IN ({literals}))" if words else "false"
