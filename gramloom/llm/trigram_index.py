"""Prefilter regular expression searches with an inverted index of character trigrams.

A pattern implies a Boolean query over trigrams that every matching text satisfies (Cox, "Regular
Expression Matching with a Trigram Index", 2012). Posting lists are bitmaps over blocks of 64
document ids, so the query is evaluated with bitwise operations.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
)

from gramloom.llm.rows import document_key, text_or_empty

_MAX_EXACT_STRINGS = 16
_MAX_CLASS_SIZE = 6
_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Syntax that Python accepts but interprets differently from the JVM: nested and intersected
# character classes, vertical whitespace, octal escapes, Unicode case folding and comment mode.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\[v0]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. A query with no terms matches every text."""

    needs_all: bool = True
    terms: tuple[Query | str, ...] = ()

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


def build_trigram_query(pattern: str) -> Query:
    """Build an ASCII case-insensitive trigram query that every matching text must satisfy.

    Unsupported syntax yields no terms, which makes the search slower but keeps it correct.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return Query()
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return Query()


def document_block() -> Column:
    """Return the index of the 64-id block that contains a row's postings."""
    return shiftright(document_key()["doc"], 6)


def document_bit() -> Column:
    """Return a row's bitmask within its block.

    Rows with the same id share a bit, which can only add false-positive candidates.
    """
    bit_index = pmod(document_key()["doc"], lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def build_index(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build posting lists for the trigrams: ``trigram``, ``block`` and a ``documents`` bitmap."""
    matches = regexp_extract_all(
        text_or_empty(), lit(f"(?i)(?=({_build_trie_pattern(sorted(trigrams))}))"), 1
    )
    postings = docs.select(
        document_block().alias("block"),
        document_bit().alias("bit"),
        explode(array_distinct(matches)).alias("trigram"),
    )
    return postings.groupBy(lower("trigram").alias("trigram"), "block").agg(
        bit_or("bit").alias("documents")
    )


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the blocks that contain candidates, with one bitmap column named after each query."""
    posting_lists = map_from_entries(collect_list(struct("trigram", "documents")))

    def build_bitmap(term: Query | str) -> Column:
        if isinstance(term, str):
            return coalesce(col("lists")[term], lit(0))
        combine = partial(call_function, "`&`" if term.needs_all else "`|`")
        return reduce(combine, map(build_bitmap, term.terms))

    blocks = index.groupBy("block").agg(posting_lists.alias("lists"))
    bitmaps = blocks.select(
        "block", *[build_bitmap(query).alias(n) for n, query in queries.items()]
    )
    return bitmaps.where(reduce(operator.or_, [col(name) != 0 for name in queries]))


def _build_trie_pattern(words: list[str]) -> str:
    """Build a regex for sorted, equal-length words that matches each common prefix only once."""
    if not words[0]:
        return ""
    branches = [
        f"\\x{ord(first_char):02x}{_build_trie_pattern([word[1:] for word in group])}"
        for first_char, group in groupby(words, operator.itemgetter(0))
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _analyze_sequence(items: Iterable[tuple]) -> set[str] | Query:
    """Return the exact strings a regex sequence matches if there are few, else a trigram query."""
    exact_strings, subqueries = {""}, []
    for item in items:
        part = _analyze_item(*item)
        if isinstance(part, Query):
            subqueries += [_as_query(exact_strings), part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            subqueries.append(_as_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    if not subqueries:
        return exact_strings
    return Query(
        True,
        tuple(
            query for query in [*subqueries, _as_query(exact_strings)] if query.terms
        ),
    )


def _analyze_item(opcode, value) -> set[str] | Query:
    if opcode is syntax.LITERAL and value < 0x80:
        return {chr(value).lower()}
    if opcode is syntax.IN and len(value) <= _MAX_CLASS_SIZE:
        return _merge_alternatives([_analyze_item(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _merge_alternatives([_analyze_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode in _REPEAT_OPS:
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _merge_alternatives([{""}, _analyze_sequence(body)])
        if min_repeats:
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return Query()


def _merge_alternatives(options: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(option, set) for option in options):
        return set().union(*options)
    return _any_of([_as_query(option) for option in options])


def _any_of(queries: list[Query]) -> Query:
    return (
        Query(False, tuple(queries))
        if all(query.terms for query in queries)
        else Query()
    )


def _as_query(part: set[str] | Query) -> Query:
    if isinstance(part, Query):
        return part
    # A string that contains another alternative is redundant: the shorter one matches there too.
    minimal_strings = [
        text
        for text in sorted(part)
        if not any(other in text for other in part - {text})
    ]
    return _any_of(
        [
            Query(True, tuple(s[i : i + 3] for i in range(len(s) - 2)))
            for s in minimal_strings
        ]
    )
