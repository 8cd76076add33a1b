"""Text normalization and tokenization."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Typographic quotation marks, each treated as a separate token.
QUOTATION_MARKS = "«»‘’“”„"
# Contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

_SPACE = r"\p{IsWhite_Space}"
_URL = rf"(?:http|www)[^{_SPACE}]+"
_TAG_CHARACTER = r"[\p{L}\p{N}_]"
_ASCII_PUNCTUATION = r"\p{Punct}"
_DIGIT = r"\p{Nd}"
_WORD_CHARACTER = rf"[^{_SPACE}{QUOTATION_MARKS}]"
_CONTRACTION_PREFIX = rf"(?=(?:{'|'.join(CONTRACTIONS)})(?!{_WORD_CHARACTER}))..."

# Regex matching dominates the cost of cleaning. Java matches explicit character sets much faster than ranges and
# Unicode classes, so the two patterns applied to all text have a fast path for ASCII letters and spaces.
_SAFE_START_CHARACTERS = ascii_lowercase.replace("h", "").replace("w", "") + " "
_TAG_UP_TO_URL = rf"[@#](?:(?!{_URL}){_TAG_CHARACTER})++"
_REMOVAL_PATTERN = rf"(?![{_SAFE_START_CHARACTERS}])(?:{_URL}|{_TAG_UP_TO_URL}|{_ASCII_PUNCTUATION}|{_DIGIT}+)"
_TOKEN = rf"(?! )(?:{_CONTRACTION_PREFIX}|[{ascii_lowercase}]++(?= )|{_WORD_CHARACTER}+|[{QUOTATION_MARKS}])"


def lower_text(text: Column) -> Column:
    """Lowercase text using Unicode rules, replacing null with an empty string."""
    return lower(coalesce(text, lit("")))


def strip_urls(text: Column) -> Column:
    """Remove URLs, matching from ``http`` or ``www`` to the next whitespace, even inside a word."""
    return regexp_replace(text, _URL, "")


def strip_tags(text: Column) -> Column:
    """Remove mentions and hashtags, including the text after the symbol."""
    return regexp_replace(text, f"[@#]{_TAG_CHARACTER}+", "")


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters."""
    return regexp_replace(text, _ASCII_PUNCTUATION, "")


def strip_digits(text: Column) -> Column:
    """Remove all Unicode decimal digits."""
    return regexp_replace(text, _DIGIT, "")


def normalize_text(text: Column) -> Column:
    """Lowercase text, then remove URLs, tags, punctuation and digits without inserting spaces.

    Uses a single regex pass, equivalent to applying the five functions above in order.
    """
    return regexp_replace(lower_text(text), _REMOVAL_PATTERN, "")


def tokenize(normalized: Column) -> Column:
    """Tokenize on whitespace, emitting quotation marks as separate tokens and splitting contractions."""
    return regexp_extract_all(normalized, lit(_TOKEN), 0)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return regexp_replace(text, rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
