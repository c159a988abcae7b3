"""Column expressions for building and splitting n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, call_function, concat_ws, lit, size

CONTEXT = ("w1", "w2")
TRIGRAM = ("w1", "w2", "w3")

# Standard language-model tokens for start of line, end of line and out-of-vocabulary words.
LINE_START = "<s>"
LINE_END = "</s>"
UNKNOWN = "<unk>"


def word_columns(width: int) -> list[str]:
    """Return the column names ``w1`` to ``w<width>``."""
    return [f"w{position}" for position in range(1, width + 1)]


def word_windows(words: Column, width: int) -> Column:
    """Return a sliding-window struct starting at each word, null-padded past the array's end."""
    shifted = [
        F.slice(words, start, size(words)).alias(name)
        for start, name in enumerate(word_columns(width), start=1)
    ]
    return arrays_zip(*shifted)


def join_words(*words: Column | str) -> Column:
    """Concatenate the non-null words with single spaces."""
    return concat_ws(" ", *words)


def drop_last_word(ngram: Column, n: Column) -> Column:
    """Return the first ``n - 1`` words of a space-delimited n-gram; empty for a unigram."""
    return call_function("substring_index", ngram, lit(" "), n - 1)


def drop_first_word(ngram: Column, n: Column) -> Column:
    """Return the last ``n - 1`` words of a space-delimited n-gram; empty for a unigram."""
    return call_function("substring_index", ngram, lit(" "), 1 - n)
