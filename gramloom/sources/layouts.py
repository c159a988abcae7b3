"""Tab-separated line layouts for counts, statistics, models and dataset records."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lpad,
    split,
    substring_index,
    when,
)

from gramloom.functions.ngrams import TRIGRAM, join_words
from gramloom.functions.text import ANY_CHARACTER

# Regex fragments for individual fields.
_WORD = f"[{ANY_CHARACTER}]+"
_NUMBER = r"[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?"

NUMERATORS = ("n1", "n2", "n3")
DENOMINATORS = ("c0", "c1", "c2")
STATISTICS = NUMERATORS + DENOMINATORS

# By default, a count with more digits than this in external data is treated as corrupt. Readers
# can raise the limit up to the number of digits in a bigint.
DEFAULT_DIGITS = 12
MAX_DIGITS = 19
_MAX_EXACT_DOUBLE_INT = 2**53


class Layout(ABC):
    """Parses a text column ``line`` into typed columns and serializes them back."""

    name: str

    def __init__(self, max_digits: int = DEFAULT_DIGITS) -> None:
        if not 1 <= max_digits <= MAX_DIGITS:
            raise ValueError(
                f"a count can have 1 to {MAX_DIGITS} digits, not {max_digits}"
            )
        self._digits = max_digits
        self._count = f"[1-9][0-9]{{0,{max_digits - 1}}}"

    @abstractmethod
    def pattern(self) -> str:
        """Return the regular expression that an entire line must match."""

    @abstractmethod
    def fields(self) -> dict[str, Column]:
        """Return the typed columns parsed from a line. They never raise, even on invalid input."""

    @abstractmethod
    def line(self) -> Column:
        """Return an expression that serializes the typed columns to a line."""

    def in_range(self) -> Column:
        """Return an additional validation predicate for lines that match the pattern."""
        return lit(True)

    def widest(self) -> Layout:
        """Return a variant of this layout that accepts any count that fits in a bigint."""
        return type(self)(MAX_DIGITS)

    def matches(self) -> Column:
        """Return whether the entire line matches the pattern."""
        return col("line").rlike(rf"\A{self.pattern()}\z")

    def well_formed(self) -> Column:
        """Return whether the line passes the pattern and range checks; false for null."""
        return coalesce(self.matches() & self.in_range(), lit(False))

    def parse(self, lines: DataFrame) -> DataFrame:
        """Return the well-formed rows, with ``line`` replaced by its parsed fields."""
        return lines.where(self.well_formed()).withColumns(self.fields()).drop("line")

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return the rows that `parse` filters out."""
        return lines.where(~self.well_formed())


class CountLayout(Layout):
    """``w1 w2 w3<TAB>cnt`` with zero to three words. An empty key holds the total word count."""

    name = "count"

    def pattern(self) -> str:
        return rf"(?:{_WORD}(?: {_WORD}){{0,2}})?\t{self._count}"

    def fields(self) -> dict[str, Column]:
        has_word = [substring_index(_key(), " ", index) != _key() for index in range(3)]
        words = {
            name: when(present, word)
            for present, (name, word) in zip(has_word, _trigram_columns().items())
        }
        n = when(has_word[2], 3).when(has_word[1], 2).when(has_word[0], 1).otherwise(0)
        return {"n": n, **words, "cnt": _value().try_cast("long")}

    def in_range(self) -> Column:
        return (
            self.fields()["cnt"].isNotNull()
            if self._digits == MAX_DIGITS
            else lit(True)
        )

    def line(self) -> Column:
        return concat_ws("\t", join_words(*TRIGRAM), "cnt")


class StatisticsLayout(Layout):
    """``w1 w2 w3<TAB>n1 n2 n3 c0 c1 c2`` with integers, which may be formatted as 5.0 or 2.6E9."""

    name = "statistics"

    def pattern(self) -> str:
        return rf"{_WORD} {_WORD} {_WORD}\t{_NUMBER}(?: {_NUMBER}){{5}}"

    def fields(self) -> dict[str, Column]:
        counts = [
            coalesce(token.try_cast("long"), token.try_cast("double").try_cast("long"))
            for token in self._numbers()
        ]
        return {**_trigram_columns(), **dict(zip(STATISTICS, counts))}

    def in_range(self) -> Column:
        def is_valid_count(token: Column) -> Column:
            as_double = token.try_cast("double")
            is_valid_double = (as_double % 1 == 0) & (
                as_double < min(limit, _MAX_EXACT_DOUBLE_INT)
            )
            if limit <= _MAX_EXACT_DOUBLE_INT:
                return is_valid_double
            return coalesce(token.try_cast("long") <= limit - 1, is_valid_double)

        limit = min(10**self._digits, 2**63)
        safe_digits = min(self._digits, MAX_DIGITS - 1)
        all_plain_integers = _value().rlike(
            rf"\A(?:[0-9]{{1,{safe_digits}}}(?: |\z)){{6}}"
        )
        return all_plain_integers | reduce(and_, map(is_valid_count, self._numbers()))

    def line(self) -> Column:
        return concat_ws("\t", join_words(*TRIGRAM), join_words(*STATISTICS))

    def _numbers(self) -> list[Column]:
        return [_token_at(_value(), index) for index in range(len(STATISTICS))]


class ModelLayout(Layout):
    """``w1 w2 w3<TAB>p``, where ``p`` is a 32-bit float in the range (0, 1]."""

    name = "model"

    def pattern(self) -> str:
        return rf"{_WORD} {_WORD} {_WORD}\t{_NUMBER}"

    def fields(self) -> dict[str, Column]:
        return {**_trigram_columns(), "p": _value().try_cast("float")}

    def in_range(self) -> Column:
        p = self.fields()["p"]
        return (p > 0) & (p <= 1)

    def line(self) -> Column:
        return concat_ws("\t", join_words(*TRIGRAM), col("p").cast("float"))


class ScoreLayout(ModelLayout):
    """The model layout without the range check, since corrupt counts can score 0 or above 1."""

    name = "score"

    def in_range(self) -> Column:
        return lit(True)


class RecordLayout(Layout):
    """``text<TAB>year<TAB>occurrences<TAB>pages<TAB>volumes``, a record of a 3-gram dataset."""

    name = "record"

    def pattern(self) -> str:
        return rf"[^\t\r\n]+\t[0-9]{{4}}(?:\t{self._count}){{3}}"

    def fields(self) -> dict[str, Column]:
        raw_fields = split("line", "\t")
        return {
            "ngram": get(raw_fields, 0),
            "pub_year": get(raw_fields, 1).try_cast("int"),
            "occurrences": get(raw_fields, 2).try_cast("long"),
            "pages": get(raw_fields, 3).try_cast("long"),
            "volumes": get(raw_fields, 4).try_cast("long"),
        }

    def line(self) -> Column:
        year = lpad(col("pub_year").cast("string"), 4, "0")
        return concat_ws("\t", "ngram", year, "occurrences", "pages", "volumes")


def _key() -> Column:
    return substring_index("line", "\t", 1)


def _value() -> Column:
    return substring_index("line", "\t", -1)


def _token_at(text: Column, index: int) -> Column:
    # Unlike split, substring_index operates on raw bytes and avoids decoding the string.
    return substring_index(substring_index(text, " ", index + 1), " ", -1)


def _trigram_columns() -> dict[str, Column]:
    return {name: _token_at(_key(), index) for index, name in enumerate(TRIGRAM)}


COUNTS = CountLayout()
STATS = StatisticsLayout()
MODEL = ModelLayout()
SCORES = ScoreLayout()
RECORDS = RecordLayout()
