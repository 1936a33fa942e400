"""String expressions for blank checks, trimming, truncation, normalization and tokenization."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words excluded from both the index and queries.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "by",
    "for",
    "in",
    "is",
    "of",
    "on",
    "the",
    "to",
    "with",
)
TOKEN_PATTERN = "[a-z]+"
ELLIPSIS = "…"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def has_text(text: Column | str) -> Column:
    """Check whether a string contains a character other than an ASCII space. Return null for null input."""
    return F.trim(text) != ""


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only ASCII spaces. The result is never null."""
    return ~F.coalesce(has_text(text), F.lit(False))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clip(text: Column, max_chars: int) -> Column:
    """Strip a string and, if it still exceeds ``max_chars`` code points, truncate it and append an ellipsis."""
    stripped = strip_whitespace(text)
    truncated = F.concat(
        strip_whitespace(F.substring(stripped, 1, max_chars)), F.lit(ELLIPSIS)
    )
    return F.when(F.length(stripped) > max_chars, truncated).otherwise(stripped)


def normalize_case_and_whitespace(text: Column | str) -> Column:
    """Lowercase, collapse ASCII whitespace and trim, so that quotations match regardless of case and spacing."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the characters that decompose to a-z plus combining marks, and their base letters. None exceeds U+1EFF."""
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0x1F00)
    }
    accent_map = {
        accented: base for accented, base in base_chars.items() if "a" <= base <= "z"
    }
    return "".join(accent_map), "".join(accent_map.values())


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase and remove precomposed and combining accents from Latin letters. ASCII text is only lowercased."""
    unaccented = F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}+", ""), *_build_accent_mapping()
    )
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        unaccented
    )


def tokens(
    text: Column | str,
    stop_words: Sequence[str] = STOP_WORDS,
    pattern: str = TOKEN_PATTERN,
) -> Column:
    """Split a string into search tokens, preserving order and duplicates. Return an empty array for null input."""
    matches = F.regexp_extract_all(
        fold_case_and_accents(null_to_empty(text)), F.lit(pattern), 0
    )
    return (
        F.filter(matches, lambda token: ~token.isin(*stop_words))
        if stop_words
        else matches
    )


def tokenize_query(query: Column | str) -> Column:
    """Lowercase a web query and split it on spaces. Punctuation is preserved because it identifies URLs and names."""
    return F.array_remove(F.split(F.lower(null_to_empty(query)), " "), "")


def looks_like_url(query: Column | str) -> Column:
    """Check whether a query is a single word containing a dot followed by two letters."""
    trimmed = F.trim(query)
    return ~trimmed.contains(" ") & trimmed.rlike(r"\.[A-Za-z]{2}")


def numeric_id_sort_keys(id_column: str) -> list[Column]:
    """Return sort keys that order numeric IDs first, by value, followed by all other IDs lexicographically."""
    numeric_id = F.when(
        F.col(id_column).rlike(r"\A[+-]?[0-9]+\z"), F.col(id_column).try_cast("bigint")
    )
    return [numeric_id.asc_nulls_last(), F.col(id_column).asc()]


def query_shape(query: Column | str) -> Column:
    """Replace each run of letters with ``a`` and each run of digits with ``0``, giving e.g. ``a.a`` or ``a, a``."""
    return F.regexp_replace(
        F.regexp_replace(F.trim(query), r"[\p{L}\p{M}]+", "a"), "[0-9]+", "0"
    )
