"""Small synthetic test corpora and a reference word tokenizer."""

from __future__ import annotations

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "la",
    "me",
    "ni",
    "po",
    "ru",
    "sa",
    "te",
    "vé",
    "zö",
)
_FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is", "that", "with", "for", "was")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random synthetic words, about a third of which are English function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic text in sentences of up to twelve words."""
    words = generate_words(seed, num_words)
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "  Leading and trailing  ",
    "no\u00a0break\u2003spaces \x00 nul\x00 É İ ß 漢字 🙂",
    "x" * 70_000,
    "y" * 63 + "a " + "y" * 63 + "b " + "y" * 64 + "a " + "y" * 64 + "b",
    generate_prose(0, 30_000),
]
