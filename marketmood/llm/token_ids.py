"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from marketmood.llm.frames import lengths_to_offsets, text_slices
from marketmood.llm.words import strings_from_offsets, get_bytes_and_offsets

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SEPARATOR_BYTES = b" \n"
_TRAILING_PUNCTUATION = b",.:;!?"
_CHUNKS_PER_GROUP = 256
_ENCODE_BATCH_BYTES = 1 << 17


class BatchEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges across the separator before a word, or between a word and its trailing punctuation.
    For these tokenizers, texts are split at those boundaries and each distinct chunk is encoded once per batch. This
    is several times faster, and the speedup grows with batch size. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_chunks = _splits_before_spaces(config)
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in config["added_tokens"]),
            ]
        ] = False
        added_token_bytes = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        self._ends_word = np.isin(
            np.arange(256), list(set(_TRAILING_PUNCTUATION) - set(added_token_bytes))
        )
        self._is_gap = np.isin(np.arange(256), list(_SEPARATOR_BYTES))
        self._is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because a Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, BPE):
            # The BPE word cache is thread-local and outlives the tokenizer, so it would leak memory in reused workers.
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return byte_lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, ending with the total. Null texts are treated as empty."""
        if not self._by_chunks:
            return self._encode_whole(*get_bytes_and_offsets(texts))
        # Split one slice at a time to limit peak memory, as the intermediate arrays are much larger than the result.
        chunk_arrays, slice_offsets = zip(
            *(
                self._split(*get_bytes_and_offsets(texts[row_slice]))
                for row_slice in text_slices(texts)
            ),
            strict=True,
        )
        chunk_arrays = pa.chunked_array(chunk_arrays).unify_dictionaries().chunks
        token_ids, token_offsets = self._encode_chunks(
            *get_bytes_and_offsets(chunk_arrays[0].dictionary)
        )
        ids_by_chunk = pa.ListArray.from_arrays(token_offsets, token_ids)
        id_arrays = []
        token_counts = []
        for chunks, text_offsets in zip(chunk_arrays, slice_offsets, strict=True):
            encoded_chunks = ids_by_chunk.take(chunks.indices)
            id_arrays.append(encoded_chunks.values.to_numpy())
            token_counts.append(
                np.diff(encoded_chunks.offsets.to_numpy()[text_offsets])
            )
        return np.concatenate(id_arrays), lengths_to_offsets(
            np.concatenate(token_counts)
        )

    def _split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return dictionary-encoded chunks and per-text offsets into them, ending with the total chunk count."""
        is_boundary = np.zeros(len(data) + 1, bool)
        separator_indices = np.flatnonzero(self._is_gap[data[:-1]])
        punctuation_indices = np.flatnonzero(self._ends_word[data])
        is_boundary[separator_indices] = self._opens_word[data[separator_indices + 1]]
        is_boundary[punctuation_indices] = self._is_letter[
            data[punctuation_indices - 1]
        ]
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return strings_from_offsets(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _encode_chunks(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks, concatenating them where the pre-tokenizer would split at the same boundary.

        Per-chunk token offsets are recovered from the tokens' byte lengths.
        """
        padded_data = np.append(data, np.zeros(2, np.uint8))
        can_concat = (
            self._is_gap[padded_data[offsets]]
            & self._opens_word[padded_data[offsets + 1]]
        )
        can_concat &= np.diff(offsets, append=0) > 1
        can_concat[::_CHUNKS_PER_GROUP] = False
        token_ids, _ = self._encode_whole(data, offsets[~can_concat])
        return token_ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )

    def _encode_whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = strings_from_offsets(data, offsets)
        id_arrays = []
        token_counts = []
        for row_slice in text_slices(texts, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                np.fromiter(
                    itertools.chain.from_iterable(
                        encoding.ids for encoding in encodings
                    ),
                    np.uint32,
                )
            )
            token_counts += map(len, encodings)
        return np.concatenate(id_arrays), lengths_to_offsets(token_counts)


def _splits_before_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            _is_plain_added_token(added_token) for added_token in config["added_tokens"]
        )
    )


def _is_plain_added_token(token: dict) -> bool:
    """Return whether an added token is ASCII, contains no separators and does not strip adjacent whitespace."""
    content = token["content"].encode()
    return content.isascii() and not (
        set(content) & set(_SEPARATOR_BYTES) or token["lstrip"] or token["rstrip"]
    )
