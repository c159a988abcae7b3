"""Column expressions for splitting text into lines, tokens and words.

A *token* is the text between separators, with leading and trailing control characters trimmed. A
*word* is a token consisting only of characters in an alphabet. An *alphabet* is the body of a Java
regex character class, such as ``a-z``, and must not include characters at or below U+0020 (space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
)

# Alphabets: the 27 Hebrew letters, all Unicode letters, and all code points above U+0020.
HEBREW = r"\x{05D0}-\x{05EA}"
LETTERS = r"\p{L}"
ANY_CHARACTER = r"\x21-\x{10FFFF}"

# Token delimiters. Vertical tab and no-break space are not included.
SEPARATORS = " \t\n\r\f"

# Characters trimmed from both ends of a token: U+0000 through U+0020.
TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))

# The Hebrew hyphen and the no-break space; Hebrew vowel points and cantillation marks.
_WORD_JOINER_PATTERN = r"[\x{05BE}\x{00A0}]"
_DIACRITIC_PATTERN = r"[\x{0591}-\x{05C7}]"


def _listed(characters: str) -> str:
    # Java regex matches a class of single characters with one lookup but checks ranges in turn.
    return "".join(rf"\x{ord(character):02X}" for character in characters)


_TOKEN_CHAR_PATTERN = f"[^{_listed(SEPARATORS)}]"
_CONTROL_CHAR_PATTERN = (
    f"[{_listed(''.join(c for c in TRIM_CHARS if c not in SEPARATORS))}]"
)
_PUNCTUATION_PATTERN = rf"[^\p{{L}}\p{{N}}{_listed(SEPARATORS)}]"


def split_lines(text: Column) -> Column:
    """Split text into lines on CRLF, CR or LF."""
    return split(text, r"\r\n|\r|\n")


def tokens(text: Column) -> Column:
    """Extract all tokens in order. Null text yields an empty array."""
    return _extract_matches(
        text, f"([{ANY_CHARACTER}](?:{_TOKEN_CHAR_PATTERN}*[{ANY_CHARACTER}])?)"
    )


def words(text: Column, alphabet: str) -> Column:
    """Extract the tokens that contain only alphabet characters, in a single regex pass."""
    return _extract_padded_words(text, alphabet, _CONTROL_CHAR_PATTERN)


def normalized_words(text: Column, alphabet: str) -> Column:
    """Like `words`, but split on word joiners and strip diacritics and surrounding punctuation."""
    normalized = regexp_replace(
        regexp_replace(text, _WORD_JOINER_PATTERN, " "), _DIACRITIC_PATTERN, ""
    )
    return _extract_padded_words(normalized, alphabet, _PUNCTUATION_PATTERN)


def in_alphabet(token: Column, alphabet: str) -> Column:
    """Return whether the token is non-empty and contains only alphabet characters."""
    return token.rlike(rf"\A[{alphabet}]+\z")


def has_letter(token: Column, alphabet: str) -> Column:
    """Return whether the token contains at least one alphabet character."""
    return token.rlike(f"[{alphabet}]")


def _extract_padded_words(text: Column, alphabet: str, padding: str) -> Column:
    return _extract_matches(
        text,
        f"(?<!{_TOKEN_CHAR_PATTERN}){padding}*+([{alphabet}]+){padding}*+(?!{_TOKEN_CHAR_PATTERN})",
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 1)
