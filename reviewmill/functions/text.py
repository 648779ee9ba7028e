"""Expressions for cleaning, measuring and tokenizing review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One ASCII whitespace character or HTML line break. Possessive quantifiers avoid a JVM stack overflow on long runs.
_WHITESPACE_OR_BR = r"(?:\s|<[bB][rR]\s*+/?>)"

# A token is a run of two or more letters, numbers or underscores. The ASCII pattern is much faster for ASCII text.
_TOKEN = r"[\p{L}\p{N}_]{2,}"
_ASCII_TOKEN = r"\w{2,}"


def clean_text(text: Column) -> Column:
    """Collapse each run of ``<br>`` tags and ASCII whitespace into a single space, then trim."""
    needs_cleaning = text.contains("  ") | text.rlike(r"[<\t\n\x0B\f\r]")
    return F.trim(
        F.when(
            needs_cleaning, F.regexp_replace(text, f"{_WHITESPACE_OR_BR}++", " ")
        ).otherwise(text)
    )


def has_text(text: Column) -> Column:
    """Return whether the text would be non-empty after cleaning.

    This short-circuits at the first content character, whereas filtering on cleaned text would clean every text twice.
    """
    return text.isNotNull() & ~text.rlike(rf"\A{_WHITESPACE_OR_BR}*+\z")


def word_count(cleaned: Column) -> Column:
    """Count the space-separated words in cleaned text."""
    return F.octet_length(cleaned) - F.octet_length(F.replace(cleaned, F.lit(" "))) + 1


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def is_ascii(text: Column) -> Column:
    """Return whether the text contains only ASCII (single-byte) characters."""
    return F.length(text) == F.octet_length(text)


def tokens(text: Column) -> Column:
    """Extract lowercase tokens, preserving order and duplicates. Null text returns an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    ascii_tokens, unicode_tokens = (
        F.regexp_extract_all(lowercased, F.lit(pattern), 0)
        for pattern in (_ASCII_TOKEN, _TOKEN)
    )
    return F.when(is_ascii(text), ascii_tokens).otherwise(unicode_tokens)
