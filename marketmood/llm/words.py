"""Vectorized tokenization and word hashing for a batch of texts, using NumPy arrays over its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import StopWordsRemover

from marketmood.llm.frames import lengths_to_offsets, concat_ranges

STOP_WORD_LANGUAGES = ("english", "german", "french", "spanish")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def stop_words(languages: Sequence[str] = STOP_WORD_LANGUAGES) -> frozenset[str]:
    """Return Spark's default stop words for the given languages. Requires an active SparkSession."""
    return frozenset(
        word
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, truncating windows at the array's end."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
    return mix64(combined)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, followed by the total length. Nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a byte buffer and its offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> WordSpans:
        """Tokenize texts into maximal runs of bytes that satisfy ``is_word_byte``."""
        data, offsets = get_bytes_and_offsets(texts)
        word_mask = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, vectorized across words in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.view(np.uint64) * GOLDEN_RATIO_64
            ^ chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's dictionary index."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        encoded = (
            strings_from_offsets(self.data, offsets)
            .take(np.arange(0, len(offsets) - 1, 2))
            .dictionary_encode()
        )
        return encoded.dictionary, encoded.indices.to_numpy()
