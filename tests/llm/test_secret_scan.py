"""Tests for secret scanning, checked against Python regexes. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from gramloom.llm.trigram_index import (
    Query,
    build_index,
    candidates,
    build_trigram_query,
)
from tests.llm import support
from tests.llm.support import create_documents_df

# Fake credentials for testing; none of them grants access to anything.
FRAGMENTS = [
    'PassWord" = "hunter2hunter2"',
    "api_key:abcdefg",
    "APIKEY=abcdefgh",
    "token: secret: abcdefghij",
    f"token='{'0f' * 20}'",
    "to\u212aen=abcdefghij",
    "passwd\t=abcdefghij",
    "AKIA" + "X" * 11,
    "AKIAAKIA" + "7" * 8,
    "secret=AKIA" + "Q" * 16,
    "a" * 31,
    "b" * 32,
    "ghp_" + "Z" * 36,
    "-----BEGIN TEST PRIVATE KEY-----",
    "db://user:madeup@host",
    "\U0001f600é",
    " ",
    "\n",
]


def satisfies_term(text: str, term: Query | str) -> bool:
    if isinstance(term, str):
        return term in text
    return (all if term.needs_all else any)(
        satisfies_term(text, subterm) for subterm in term.terms
    )


def test_candidates_contain_all_required_trigrams(spark):
    query = build_trigram_query("(?i)token|secret")
    docs_df = create_documents_df(
        spark, [(0, "a TOKEN"), (1, "tok oke"), (3, "ken oke tok"), (65, "secret")]
    )
    candidates_df = candidates(build_index(docs_df, query.trigrams()), {"rule": query})
    assert dict(candidates_df.collect()) == {0: 0b1001, 1: 0b10}


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "ab|cde", "(abc)*", r"\Qabc\E", "[a[bc]]de"]
)
def test_unindexable_pattern_produces_empty_query(pattern):
    assert not build_trigram_query(pattern).terms


def test_optional_character_expands_to_alternatives():
    query = build_trigram_query("api_?key")
    assert satisfies_term("apikey", query) and satisfies_term("api_key", query)
    assert not satisfies_term("api key", query)


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "B", "cab", "[ab]", "[^a]", "[a-c]", ".", "(?i:bc)", "é"]),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.lists(children, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.builds(
            "(?:{}){}".format,
            children,
            st.sampled_from(["?", "*", "+", "{2}", "{2,5}"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None)
@given(st.data(), REGEX_STRATEGY)
def test_trigram_query_has_no_false_negatives(data, pattern):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcABCé "))
    assert satisfies_term(support.ascii_lower(text), build_trigram_query(pattern))
