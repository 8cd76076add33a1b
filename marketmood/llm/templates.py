"""Normalize texts into templates: drop case and punctuation, and replace numbers, names and units with placeholders.

Capitalisation is an unreliable signal for names, so each text is tokenized in two modes (``Template.reading``). In
``PLAIN`` mode, token types are context-independent, which makes it robust to case changes. ``BY_CAPITALS`` mode treats
capitalised sequences as names: ``Mr. Lee``, ``Mary Jane`` and ``Will`` each count as one name.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmood.llm.frames import lengths_to_offsets, concat_ranges
from marketmood.llm.words import WordSpans, mix64

# OPENER marks a common word that may be capitalised only because it starts a sentence.
WORD, NUMBER, NAME, UNIT, OPENER = range(5)
PLAIN, BY_CAPITALS = range(2)

# English number words.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
# Units of length, mass, volume, time, money and others, in the singular.
UNITS = (
    "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre "
    "inch inches ft foot feet yard mile mph "
    "mg g kg milligram gram kilogram ton tonne oz ounce lb pound "
    "ml l milliliter liter millilitre litre cup pint quart gallon "
    "sec second min minute hr hour day week month year "
    "cent dollar euro yen usd eur gbp "
    "percent degree celsius fahrenheit kelvin watt volt joule calorie byte kb mb gb"
).split()

# A name can continue after a word that ends in a letter, an abbreviated English title, or an initial.
_NAME_MAY_CONTINUE = r"(\pL|(^|\PL)(Mr|Mrs|Ms|Mx|Dr|Prof|St|\p{Lu})\.)$"
_ENDS_SENTENCE = r"[.!?:][^\pL\pN]*$"
# Longer runs of capitalised tokens are headings or all-caps text rather than names.
_MAX_NAME_TOKENS = 4
_DIGIT_SEPARATOR = r"(\p{Nd})[.,:/](\p{Nd})"
_NUMBER_BEFORE_LETTERS = r"(^| )(\p{Nd}+)(\pL)"
_TOKEN_SEPARATOR = r"[^\pL\pM\pN]+"


class Template(NamedTuple):
    """Flattened tokens for a batch of texts; text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray
    reading: int = PLAIN

    def with_placeholders(self) -> np.ndarray:
        """Return ``values`` with non-WORD tokens replaced by a per-type placeholder. OPENER and NAME share one."""
        placeholders = mix64(np.array([WORD, NUMBER, NAME, UNIT, NAME], np.uint64))
        return np.where(self.kinds == WORD, self.values, placeholders[self.kinds])


def build_templates(
    texts: pa.Array, common_words: pa.Array
) -> tuple[Template, Template]:
    """Split texts into alphanumeric tokens and return the ``PLAIN`` and ``BY_CAPITALS`` templates.

    ``values`` holds hashes of the lowercased tokens. ``1,200.50`` is one number, ``5km`` is a number and a unit, and a
    unit hashes the same as its plural. In ``PLAIN`` mode, a name is any capitalised token not in ``common_words``.
    """
    words = WordSpans.of(texts)
    distinct_words, word_indices = words.distinct()
    normalized = pc.replace_substring_regex(distinct_words, _DIGIT_SEPARATOR, r"\1\2")
    normalized = pc.replace_substring_regex(normalized, _TOKEN_SEPARATOR, " ")
    token_spans = WordSpans.of(
        pc.replace_substring_regex(normalized, _NUMBER_BEFORE_LETTERS, r"\1\2 \3")
    )
    distinct_tokens, span_to_token = token_spans.distinct()
    hashes, kinds = _classify_tokens(distinct_tokens, common_words)
    token_counts = token_spans.counts[word_indices]
    token_indices = span_to_token[
        concat_ranges(token_spans.bounds[word_indices], token_counts)
    ]
    template = Template(
        hashes[token_indices],
        kinds[token_indices],
        lengths_to_offsets(token_counts)[words.bounds],
    )

    capital_indices = np.flatnonzero(
        (template.kinds == NAME) | (template.kinds == OPENER)
    )
    token_to_word = np.repeat(np.arange(len(token_counts)), token_counts)
    previous_words = distinct_words.take(
        word_indices[token_to_word[capital_indices - 1]]
    )
    name_may_continue, starts_sentence = (
        _to_numpy_mask(pc.match_substring_regex(previous_words, pattern))
        for pattern in (_NAME_MAY_CONTINUE, _ENDS_SENTENCE)
    )
    starts_text = np.isin(capital_indices, template.bounds)
    starts_word = token_to_word[capital_indices] != token_to_word[capital_indices - 1]
    continues_run = (
        (np.diff(capital_indices, prepend=-2) == 1)
        & ~starts_text
        & (name_may_continue | ~starts_word)
    )
    plain_template = template._replace(
        kinds=np.where(template.kinds == OPENER, np.int8(WORD), template.kinds)
    )
    return plain_template, _collapse_names(
        template, capital_indices, continues_run, starts_text | starts_sentence
    )


def _collapse_names(
    template: Template,
    capital_indices: np.ndarray,
    continues_run: np.ndarray,
    starts_sentence: np.ndarray,
) -> Template:
    """Merge each short run of capitalised tokens into one token; ``continues_run`` is false where a run starts."""
    run_offsets = np.flatnonzero(~continues_run)
    first_indices = capital_indices[run_offsets]
    run_lengths = np.diff(run_offsets, append=len(capital_indices))
    hashes = template.values.copy()
    kinds = template.kinds.copy()
    is_name = run_lengths <= _MAX_NAME_TOKENS
    is_opener = (
        (run_lengths == 1)
        & starts_sentence[run_offsets]
        & (kinds[first_indices] == OPENER)
    )
    hashes[first_indices[is_name]] = np.add.reduceat(
        hashes[capital_indices], run_offsets
    )[is_name]
    kinds[capital_indices] = WORD
    kinds[first_indices[is_name]] = np.where(is_opener, OPENER, NAME)[is_name]
    drop_indices = capital_indices[continues_run & np.repeat(is_name, run_lengths)]
    offsets = template.bounds - np.searchsorted(drop_indices, template.bounds)
    return Template(
        np.delete(hashes, drop_indices),
        np.delete(kinds, drop_indices),
        offsets,
        BY_CAPITALS,
    )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _classify_tokens(
    tokens: pa.Array, common_words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    lower = pc.utf8_lower(tokens)
    is_number = pc.or_(
        pc.utf8_is_numeric(tokens), pc.is_in(lower, pa.array(NUMBER_WORDS))
    )
    is_unit = pc.is_in(
        lower, pa.array([*UNITS, *(f"{unit}s" for unit in UNITS if len(unit) > 1)])
    )
    is_uncapitalised = pc.invert(
        pc.utf8_is_upper(pc.utf8_slice_codeunits(tokens, 0, 1))
    )
    conditions = is_number, is_unit, is_uncapitalised, pc.is_in(lower, common_words)
    kinds = np.select(
        list(map(_to_numpy_mask, conditions)), [NUMBER, UNIT, WORD, OPENER], NAME
    )
    return WordSpans.of(
        pc.if_else(is_unit, pc.ascii_rtrim(lower, "s"), lower)
    ).hashes(), kinds.astype(np.int8)
