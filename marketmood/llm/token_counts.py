"""Count greedy WordPiece tokens in linear time without materializing them (based on Song et al. 2021).

The vocabulary is a trie with two roots, one for word-initial pieces and one for continuation pieces. When no edge
matches the next character, a node's failure link gives the node where longest-match-first resumes, and its pop count
gives the number of pieces emitted. Each character is therefore read once, with no backtracking.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from marketmood.llm.frames import struct_of, make_text_udf, with_struct_fields
from marketmood.llm.words import WordSpans

CONTINUATION_PREFIX = "##"

_WORD_ROOT, _SUFFIX_ROOT, _NO_LINK = 0, 1, -1
_WORD_START_MARKER = "▁"
_PUNCTUATION = r"([\pP[:punct:]])"
_UNICODE_SPACE = r"[\pZ\x{85}]"
_COUNT_BATCH_BYTES = 8 << 20


def read_vocabulary(path: str) -> list[str]:
    """Load a vocabulary as word pieces, with continuation pieces prefixed by ``##``.

    Accepts a SentencePiece ``.model``, a WordPiece tokenizer ``.json``, or a text file with one piece per line.
    """
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = (
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        )
        word_pieces = (
            (
                piece[1:]
                if piece.startswith(_WORD_START_MARKER)
                else CONTINUATION_PREFIX + piece
            )
            for piece in pieces
        )
        return [
            piece for piece in word_pieces if piece and _WORD_START_MARKER not in piece
        ]
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return content.split()
    model = json.loads(content)["model"]
    if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
        raise ValueError(
            f"{path} holds no word pieces marked with {CONTINUATION_PREFIX}."
        )
    return list(model["vocab"])


def add_single_char_pieces(vocabulary: Iterable[str]) -> list[str]:
    """Add the word-initial and continuation form of every single-character piece, as is standard for WordPiece."""
    pieces = set(vocabulary)
    characters = {
        unprefixed
        for unprefixed in (piece.removeprefix(CONTINUATION_PREFIX) for piece in pieces)
        if len(unprefixed) == 1
    }
    return sorted(
        pieces
        | characters
        | {CONTINUATION_PREFIX + character for character in characters}
    )


class WordPieceAutomaton:
    """A vocabulary trie with a failure link and a pop count for each node."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._links, self._popped = [_NO_LINK] * len(self._edges), [0] * len(
            self._edges
        )
        queue = deque([_WORD_ROOT, _SUFFIX_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                self._links[node], self._popped[node] = (
                    (_SUFFIX_ROOT, 1)
                    if node in terminal_nodes
                    else self._fail(parent, character)
                )
                queue.append(node)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _SUFFIX_ROOT if is_continuation else _WORD_ROOT
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fail(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until an edge matches ``character``; return its target node and the total pop count."""
        pop_count = 0
        while True:
            pop_count += self._popped[node]
            node = self._links[node]
            if node == _NO_LINK:
                return _NO_LINK, 0
            if character in self._edges[node]:
                return self._edges[node][character], pop_count

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word`` under greedy longest match, or 0 if it cannot be tokenized."""
        edges = self._edges
        node = _WORD_ROOT
        piece_count = 0
        for character in word:
            if next_node := edges[node].get(character):
                node = next_node
                continue
            node, pop_count = self._fail(node, character)
            if node == _NO_LINK:
                return 0
            piece_count += pop_count
        while node not in (_SUFFIX_ROOT, _NO_LINK):
            piece_count += self._popped[node]
            node = self._links[node]
        return piece_count if node == _SUFFIX_ROOT else 0


def count_tokens(documents_df: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each ``text``, replacing any columns with those names.

    Words are split on whitespace, each punctuation mark counts as a word, and case is preserved. A word that cannot be
    tokenized counts as one unknown token, regardless of length. Rows are counted independently, and null or empty
    texts have zero counts. Empty input returns an empty DataFrame.
    """
    schema = "n_words long, n_tokens long, n_unknown long"
    count_udf = make_text_udf(
        partial(_count_batch_tokens, WordPieceAutomaton(vocabulary)),
        schema,
        _COUNT_BATCH_BYTES,
    )
    return with_struct_fields(documents_df, count_udf("text"))


def _count_batch_tokens(automaton: WordPieceAutomaton, texts: pa.Array) -> pa.Array:
    """Count tokens once per distinct word in the batch, then sum the counts for each text."""
    chunks = WordSpans.of(texts)
    distinct_chunks, chunk_indices = chunks.distinct()
    padded_chunks = pc.replace_substring_regex(distinct_chunks, _PUNCTUATION, r" \1 ")
    words = WordSpans.of(pc.replace_substring_regex(padded_chunks, _UNICODE_SPACE, " "))
    distinct_words, word_indices = words.distinct()
    piece_counts = np.fromiter(
        map(automaton.count, distinct_words.to_numpy(zero_copy_only=False)), np.int64
    )[word_indices]
    chunk_counts = {
        "n_words": words.counts,
        "n_tokens": words.totals(np.maximum(piece_counts, 1)),
        "n_unknown": words.totals(piece_counts == 0),
    }
    return struct_of(
        **{
            name: chunks.totals(counts[chunk_indices])
            for name, counts in chunk_counts.items()
        }
    )
