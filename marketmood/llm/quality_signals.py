"""Inputs to the quality classifier for a batch of texts: labelling function votes and hashed features."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmood.llm.weak_labels import ABSTAIN, FAULTY, SOUND, Features
from marketmood.llm.words import WordSpans, window_hashes

# Common English insults.
INSULTS = (
    "bastard",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)
# Informal second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "you're",
    "yourself",
    "dich",
    "dir",
    "dein",
    "tu",
    "toi",
    "tú",
    "ti",
)

FEATURE_SLOTS = 1 << 20

# Character class of each byte. Non-ASCII bytes count as lower-case letters so other scripts aren't treated as symbols.
_LOWER, _UPPER, _DIGIT, _STOP, _EXCLAMATION, _PAUSE, _SYMBOL, _SPACE = range(8)
_CHARACTERS = {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _STOP: ".?",
    _EXCLAMATION: "!",
    _PAUSE: ",;:'\"()-",
    _SPACE: string.whitespace,
}
_CHARACTER_CLASSES = np.array([_SYMBOL] * 128 + [_LOWER] * 128, np.uint8)
for _kind, _characters in _CHARACTERS.items():
    _CHARACTER_CLASSES[list(_characters.encode())] = _kind

_SHAPE_SLOTS = 1 << 11
_BIAS_SLOT = _SHAPE_SLOTS
_SHAPE_SCALE = 8.0
_WORD_DROPOUT = 0.5


def word_hashes(words: Iterable[str]) -> np.ndarray:
    """Hash lower-case words the same way ``Signals`` does."""
    return WordSpans.of(pa.array(sorted(words), pa.string())).hashes()


def dropout_rates() -> np.ndarray:
    """Return the training dropout rate per feature slot: 0.5 for words, 0 for word shapes and the bias."""
    return np.where(np.arange(FEATURE_SLOTS) > _BIAS_SLOT, _WORD_DROPOUT, 0.0)


class Signals:
    """Quality metrics for a batch of complete texts. Each metric returns one value per text."""

    def __init__(
        self,
        texts: pa.Array,
        stop_words: np.ndarray,
        insults: np.ndarray,
        cues: np.ndarray,
    ) -> None:
        self._words = words = WordSpans.of(texts)
        self._kinds = _CHARACTER_CLASSES[words.data]
        self._first, self._last = self._kinds[words.starts], self._kinds[words.ends - 1]
        self._stop_words = stop_words
        self._insults = insults
        self._cues = cues
        distinct, self._places = words.distinct()
        normalized = WordSpans.of(
            pc.utf8_lower(pc.ascii_trim(distinct, string.punctuation))
        )
        self._bare = np.zeros(len(distinct), np.uint64)
        self._bare[normalized.counts > 0] = normalized.hashes()
        self.n_words = words.counts

    def _share(self, flags: np.ndarray) -> np.ndarray:
        return self._words.totals(flags) / np.maximum(self.n_words, 1)

    @cached_property
    def _contents(self) -> np.ndarray:
        """Bitmask of the character classes present in each word."""
        return np.bitwise_or.reduceat(np.uint8(1) << self._kinds, self._words.starts)

    def _holds(self, *char_classes: int) -> np.ndarray:
        return self._contents & sum(1 << char_class for char_class in char_classes) > 0

    @cached_property
    def _stutters(self) -> np.ndarray:
        is_repeat = np.diff(self._places, prepend=-1) == 0
        is_repeat[self._words.bounds[:-1][self.n_words > 0]] = False
        return is_repeat

    @cached_property
    def _echoes(self) -> np.ndarray:
        """Mask of words that start a trigram repeated within the same text."""
        starts = self._words.window_starts(3)
        keys = window_hashes(self._bare[self._places], 3)[
            starts
        ] + self._words.owners()[starts].view(np.uint64)
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        is_duplicate = np.zeros(len(self._places), bool)
        is_duplicate[starts[order[duplicates]]] = is_duplicate[
            starts[order[duplicates + 1]]
        ] = True
        return is_duplicate

    @cached_property
    def _plain_stop_words(self) -> np.ndarray:
        return (
            self._listed(self._stop_words)
            & ~self._holds(_SYMBOL, _EXCLAMATION)
            & ~self._stutters
        )

    def _listed(self, hashes: np.ndarray) -> np.ndarray:
        return np.isin(self._bare, hashes)[self._places]

    def symbols(self) -> np.ndarray:
        """Return the fraction of words that contain a symbol."""
        return self._share(self._holds(_SYMBOL))

    def shouting(self) -> np.ndarray:
        """Return the fraction of all-caps words."""
        return self._share(self._holds(_UPPER) & ~self._holds(_LOWER))

    def ill_formed(self) -> np.ndarray:
        """Return the fraction of words that lack lower case, contain a symbol or "!", or repeat the previous word."""
        return self._share(
            ~self._holds(_LOWER) | self._holds(_SYMBOL, _EXCLAMATION) | self._stutters
        )

    def stutters(self) -> np.ndarray:
        """Return the fraction of words that repeat the previous word."""
        return self._share(self._stutters)

    def echoes(self) -> np.ndarray:
        """Return the fraction of words that start a repeated trigram."""
        return self._share(self._echoes)

    def content_words(self) -> np.ndarray:
        """Return the fraction of words that are not plain stop words."""
        return self._share(~self._plain_stop_words)

    def sentence_length(self) -> np.ndarray:
        """Estimate the mean words per sentence, splitting on full stops and question marks."""
        return self.n_words / (1 + self._words.totals(self._last == _STOP))

    def insults(self) -> np.ndarray:
        """Count the words that match the insult list."""
        return self._words.totals(self._listed(self._insults))

    def taunts(self) -> np.ndarray:
        """Count exclamations that contain a second-person pronoun; NaN for texts with no such pronoun."""
        is_end = (self._last == _STOP) | (self._last == _EXCLAMATION)
        is_end[self._words.bounds[1:][self.n_words > 0] - 1] = True
        sentence_ends = np.flatnonzero(is_end)
        has_pronoun = np.zeros(len(is_end), bool)
        is_pronoun = self._listed(word_hashes(SECOND_PERSON))
        has_pronoun[
            sentence_ends[sentence_ends.searchsorted(np.flatnonzero(is_pronoun))]
        ] = True
        return np.where(
            self._share(is_pronoun) > 0,
            self._words.totals(has_pronoun & (self._last == _EXCLAMATION)),
            np.nan,
        )

    def learned_cues(self) -> np.ndarray:
        """Count the abuse cue words learned from manual labels; NaN if none were learned."""
        return (
            self._words.totals(self._listed(self._cues))
            if len(self._cues)
            else np.full(len(self.n_words), np.nan)
        )

    def vocabularies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hash and text index of each distinct (word, text) pair."""
        hashes, inverse = np.unique(self._bare, return_inverse=True)
        text_idx, word_idx = np.divmod(
            np.unique(self._words.owners() * len(hashes) + inverse[self._places]),
            len(hashes),
        )
        return hashes[word_idx], text_idx

    def features(self) -> Features:
        """Build sparse features: a bias term, a hashed binary bag of words, and word shape frequencies."""
        shapes = self._first.astype(np.int64) * 8 + self._last
        for flag in (
            self._holds(_LOWER),
            self._holds(_SYMBOL),
            self._stutters,
            self._echoes,
            self._plain_stop_words,
        ):
            shapes = 2 * shapes + flag
        word_slots = (
            (self._bare % (FEATURE_SLOTS - _BIAS_SLOT - 1)).view(np.int64)
            + _BIAS_SLOT
            + 1
        )
        row_offsets = np.arange(len(self.n_words) + 1) * FEATURE_SLOTS
        base = np.repeat(row_offsets[:-1], self.n_words)
        keys = np.concatenate(
            [
                base + shapes,
                row_offsets[:-1] + _BIAS_SLOT,
                base + word_slots[self._places],
            ]
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        text_idx, slots = np.divmod(unique_keys, FEATURE_SLOTS)
        values = np.where(
            slots < _SHAPE_SLOTS,
            _SHAPE_SCALE * counts / np.maximum(self.n_words[text_idx], 1),
            1,
        )
        return Features(
            slots.astype(np.int32),
            values.astype(np.float32),
            np.searchsorted(unique_keys, row_offsets),
        )


class LabelingFunction(NamedTuple):
    """Thresholds a metric to vote ``SOUND`` or ``FAULTY``. Abstains between the thresholds and on short texts."""

    measure: Callable[[Signals], np.ndarray]
    sound_below: float
    faulty_from: float
    least_words: int = 1

    def vote(self, signals: Signals) -> np.ndarray:
        """Return one vote per text."""
        value = self.measure(signals)
        conditions = [
            signals.n_words < self.least_words,
            value >= self.faulty_from,
            value < self.sound_below,
        ]
        return np.select(conditions, [ABSTAIN, FAULTY, SOUND], ABSTAIN).astype(np.int8)


# Labelling functions for each type of quality issue.
LABELING_FUNCTIONS = {
    "junk": (
        LabelingFunction(Signals.ill_formed, 0.2, 0.35, least_words=3),
        LabelingFunction(Signals.symbols, 0.1, 0.3, least_words=3),
        LabelingFunction(Signals.shouting, 0.15, 0.4, least_words=3),
        LabelingFunction(Signals.stutters, 0.1, 0.3, least_words=6),
        LabelingFunction(Signals.echoes, 0.4, 0.8, least_words=20),
        LabelingFunction(Signals.content_words, 0.88, 0.96, least_words=30),
        LabelingFunction(Signals.sentence_length, 40, 120, least_words=30),
    ),
    "abuse": (
        LabelingFunction(Signals.insults, 1, 2),
        LabelingFunction(Signals.taunts, 1, 3),
        LabelingFunction(Signals.learned_cues, 1, 2),
    ),
}
