"""Minimal acyclic acceptors of word lists, and their composition with a one-edit transducer, in NumPy.

An acceptor has one initial state per list, and states that accept the same suffixes are shared across lists. Each arc
stores a rank offset, the number of words it skips, so summing the offsets along a path gives a word's index in its list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmood.llm.frames import lengths_to_offsets, concat_ranges, run_starts
from marketmood.llm.words import get_bytes_and_offsets

_LETTER_BITS = 21
_NO_LETTER = -1
_BLOCK_STATES = 1 << 17


class PrefixTable(NamedTuple):
    """The length, first matching word index and acceptor state of every distinct prefix in each list."""

    lengths: np.ndarray
    first_words: np.ndarray
    states: np.ndarray


class _ProductStates(NamedTuple):
    """Product automaton states after the edit, with the edit's origin state and the rank offsets accumulated since."""

    origins: np.ndarray
    left: np.ndarray
    right: np.ndarray
    left_passed: np.ndarray
    right_passed: np.ndarray


class Acceptor:
    """A minimal acceptor of word lists. ``words`` must be distinct and sorted within each run of equal ``list_ids``."""

    def __init__(self, words: pa.Array, list_ids: np.ndarray) -> None:
        word_lengths = pc.utf8_length(words).to_numpy()
        parents, letters, lengths, first_words = _build_trie(
            words, word_lengths, list_ids
        )
        is_word = word_lengths[first_words] == lengths
        child_offsets = np.searchsorted(parents, np.arange(len(parents) + 1))
        states = _merge_equivalent_states(
            parents, letters, lengths, is_word, child_offsets
        )
        self.prefixes = PrefixTable(lengths, first_words, states)

        representatives = np.empty(states.max() + 1, np.int64)
        representatives[states] = np.arange(len(states))
        self._final = is_word[representatives]
        self._degrees = np.diff(child_offsets)[representatives]
        self._first_arcs = lengths_to_offsets(self._degrees)
        children = concat_ranges(child_offsets[representatives], self._degrees)
        self._letters = letters[children]
        self._targets = states[children]
        self._passed = first_words[children] - first_words[parents[children]]
        self._arc_keys = np.append(
            states[parents[children]] << _LETTER_BITS | self._letters,
            np.iinfo(np.int64).max,
        )

    @property
    def size(self) -> int:
        """The number of states."""
        return len(self._final)

    def one_edit_pairs(
        self, edit_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of word index pairs accepted by the composition of acceptor, one-edit transducer and acceptor.

        The transducer copies letters, substitutes a greater letter or deletes the last of a run, and copies the rest.
        Each pair in a list thus has one path, with the longer or lexicographically smaller word on the left and the
        edit at the first mismatch. ``edit_mask`` flags the prefixes that an edit may follow. Before the edit both
        acceptors are in the same state, so the product is explored once per state, however many prefixes lead to it.
        """
        order = np.argsort(self.prefixes.states[edit_mask], kind="stable")
        states = self.prefixes.states[edit_mask][order]
        first_words = self.prefixes.first_words[edit_mask][order]
        starts = run_starts(states)
        prefix_counts = np.diff(starts, append=len(states))
        for product, deleted in self._edits(states[starts]):
            origins, left_offsets, right_offsets = self._accepted(product, deleted)
            counts = prefix_counts[origins]
            base_indices = first_words[concat_ranges(starts[origins], counts)]
            yield base_indices + np.repeat(
                left_offsets, counts
            ), base_indices + np.repeat(right_offsets, counts)

    def _arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs as parallel arrays of indices into ``states`` and arc indices."""
        degrees = self._degrees[states]
        return np.repeat(np.arange(len(states)), degrees), concat_ranges(
            self._first_arcs[states], degrees
        )

    def _edits(
        self, states: np.ndarray
    ) -> Iterator[tuple[_ProductStates, np.ndarray | None]]:
        """Yield the product states after one deletion, with the deleted letters, then those after one substitution."""
        origins, arcs = self._arcs_from(states)
        targets, offsets = self._targets, self._passed
        yield _ProductStates(
            origins, targets[arcs], states[origins], offsets[arcs], np.zeros_like(arcs)
        ), self._letters[arcs]
        num_substitutions = self._first_arcs[states[origins] + 1] - arcs - 1
        for block in np.split(
            np.arange(len(arcs)),
            run_starts(np.cumsum(num_substitutions) // _BLOCK_STATES)[1:],
        ):
            indices = np.repeat(block, num_substitutions[block])
            right = concat_ranges(arcs[block] + 1, num_substitutions[block])
            left = arcs[indices]
            yield _ProductStates(
                origins[indices],
                targets[left],
                targets[right],
                offsets[left],
                offsets[right],
            ), None

    def _accepted(
        self, product: _ProductStates, deleted: np.ndarray | None
    ) -> np.ndarray:
        """Follow matching arcs on both sides and return the origin and rank offsets of every accepting path."""
        accepted = [np.empty((3, 0), np.int64)]
        while len(product.origins):
            origins, left, right, left_offsets, right_offsets = product
            is_final = self._final[left] & self._final[right]
            accepted.append(
                np.stack(
                    [origins[is_final], left_offsets[is_final], right_offsets[is_final]]
                )
            )

            sources, left_arcs = self._arcs_from(left)
            lookup_keys = right[sources] << _LETTER_BITS | self._letters[left_arcs]
            right_arcs = np.searchsorted(self._arc_keys, lookup_keys)
            is_match = self._arc_keys[right_arcs] == lookup_keys
            if deleted is not None:
                is_match = is_match & (self._letters[left_arcs] != deleted[sources])
                deleted = None
            sources = sources[is_match]
            left_arcs = left_arcs[is_match]
            right_arcs = right_arcs[is_match]
            offsets = (
                left_offsets[sources] + self._passed[left_arcs],
                right_offsets[sources] + self._passed[right_arcs],
            )
            product = _ProductStates(
                origins[sources],
                self._targets[left_arcs],
                self._targets[right_arcs],
                *offsets,
            )
        return np.concatenate(accepted, axis=1)


def _build_trie(
    words: pa.Array, word_lengths: np.ndarray, list_ids: np.ndarray
) -> np.ndarray:
    """Return each prefix's parent, last letter, length and first word index in level order. Siblings are adjacent."""
    code_points = np.frombuffer(
        get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_starts = lengths_to_offsets(word_lengths)
    active_words = np.arange(len(words))
    starts = run_starts(list_ids)
    nodes = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(words)))
    levels = [np.stack(np.broadcast_arrays(-1, _NO_LETTER, 0, starts))]
    num_nodes = len(starts)
    for length in range(1, word_lengths.max() + 1):
        is_active = word_lengths[active_words] >= length
        active_words = active_words[is_active]
        parents = nodes[is_active]
        letters = code_points[word_starts[active_words] + length - 1]
        starts = run_starts(parents, letters)
        levels.append(
            np.stack(
                np.broadcast_arrays(
                    parents[starts], letters[starts], length, active_words[starts]
                )
            )
        )
        nodes = num_nodes + np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(active_words))
        )
        num_nodes += len(starts)
    return np.concatenate(levels, axis=1)


def _merge_equivalent_states(
    parents: np.ndarray,
    letters: np.ndarray,
    lengths: np.ndarray,
    is_word: np.ndarray,
    child_offsets: np.ndarray,
) -> np.ndarray:
    """Assign one state ID to all trie nodes that accept the same suffixes, in order of height (Revuz 1992)."""
    heights = np.zeros(len(parents), np.int64)
    for level in reversed(
        np.split(np.arange(len(parents)), run_starts(lengths)[1:])[1:]
    ):
        np.maximum.at(heights, parents[level], heights[level] + 1)

    by_height = np.argsort(heights, kind="stable")
    degrees = np.diff(child_offsets)
    states = np.zeros(len(parents), np.int64)
    num_states = 1
    for nodes in np.split(by_height, run_starts(heights[by_height])[1:])[1:]:
        children = concat_ranges(child_offsets[nodes], degrees[nodes])
        arcs = (states[children] << _LETTER_BITS | letters[children]) << 1 | is_word[
            parents[children]
        ]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(degrees[nodes]) * arcs.itemsize),
            pa.py_buffer(arcs),
        ]
        signatures = pa.Array.from_buffers(
            pa.large_binary(), len(nodes), buffers
        ).dictionary_encode()
        states[nodes] = num_states + signatures.indices.to_numpy()
        num_states += len(signatures.dictionary)
    return states
