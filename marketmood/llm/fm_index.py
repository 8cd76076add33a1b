"""FM-index over one shard of passages, built within a single task.

The index stores only the Burrows-Wheeler transform, as a bit-packed wavelet tree, and the longest common prefix (LCP)
array; the text and suffix array are discarded. Matching statistics are computed by backward search (Ferragina and
Manzini 2000; Ohlebusch, Gog and Kügel 2010), vectorized over all passages in a batch.
"""

from __future__ import annotations

import numpy as np

from marketmood.llm.frames import lengths_to_offsets


class WaveletTree:
    """A symbol sequence in pointer-free wavelet matrix layout: one bit vector per level, lowest bit first."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        padding = np.zeros(64 - len(symbols) % 64, bool)
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(
                np.concatenate([bits, padding]), bitorder="little"
            ).view("<u8")
            word_ranks = lengths_to_offsets(np.bitwise_count(packed)).astype(np.int32)
            self._levels.append(
                (packed, word_ranks, len(symbols) - int(word_ranks[-1]))
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's occurrence count before its position, plus the total count of smaller symbols."""
        for level, (packed, word_ranks, num_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
            num_ones = word_ranks[word_idx] + np.bitwise_count(
                packed[word_idx] & low_mask
            )
            positions = np.where(
                symbols >> level & 1, num_zeros + num_ones, positions - num_ones
            )
        return positions


class FMIndex:
    """An index of sequences of non-negative integers; sequence ``s`` is ``symbols[offsets[s]:offsets[s + 1]]``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._largest = int(text.max())
        self._transform = WaveletTree(text[suffix_array - 1])
        # Store LCP + 1 so that the zero sentinels at both ends terminate every search.
        self._minima = _build_range_min_tree(np.concatenate([[0], lcp + 1, [0]]))

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each sequence.

        A match for sequence ``s`` must occur at least ``min_counts[s]`` times in the index; 2 excludes self-matches.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        active = np.flatnonzero(np.diff(offsets))
        position = offsets[active + 1] - 1
        length = np.zeros(len(active), np.int64)
        intervals = np.repeat([[0], [self._size]], len(active), axis=1)
        while len(active):
            symbol = symbols[position] + 1
            next_intervals = self._transform.sorted_rank(symbol, intervals)
            can_extend = (
                next_intervals[1] - next_intervals[0] >= min_counts[active]
            ) & (symbol <= self._largest)
            intervals = np.where(can_extend, next_intervals, intervals)
            length += can_extend
            is_resolved = can_extend | (length == 0)
            match_lengths[position[is_resolved]] = length[is_resolved]
            position -= is_resolved
            intervals[:, ~is_resolved], length[~is_resolved] = self._shorten(
                *intervals[:, ~is_resolved]
            )
            pending = position >= offsets[active]
            active = active[pending]
            position = position[pending]
            length = length[pending]
            intervals = intervals[:, pending]
        return match_lengths

    def _shorten(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval and length of each match's longest prefix with more occurrences."""
        num_leaves = len(self._minima) // 2
        depth = np.maximum(
            self._minima[num_leaves + start], self._minima[num_leaves + end]
        )
        return (
            np.stack(
                [
                    self._nearest_below(start, depth, -1),
                    self._nearest_below(end, depth, 1),
                ]
            ),
            depth - 1,
        )

    def _nearest_below(
        self, start: np.ndarray, threshold: np.ndarray, step: int
    ) -> np.ndarray:
        """Search from each ``start`` in direction ``step`` for the first row with a stored LCP below ``threshold``."""
        num_leaves = len(self._minima) // 2
        leftward = int(step < 0)
        node = start + num_leaves
        ascending = np.flatnonzero(self._minima[node] >= threshold)
        while len(ascending):
            neighbour = node[ascending] + step
            node[ascending] = np.where(
                neighbour & 1 == leftward, neighbour >> 1, neighbour
            )
            ascending = ascending[self._minima[node[ascending]] >= threshold[ascending]]
        descending = np.flatnonzero(node < num_leaves)
        while len(descending):
            near_child = 2 * node[descending] + leftward
            node[descending] = np.where(
                self._minima[near_child] < threshold[descending],
                near_child,
                near_child + step,
            )
            descending = descending[node[descending] < num_leaves]
        return node - num_leaves


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP of each suffix and its successor.

    Each zero is treated as a unique sequence terminator, so matches never cross sequence boundaries.
    """
    terminators = np.flatnonzero(text == 0)
    keys = text.astype(np.int64) + len(terminators)
    keys[terminators] = np.arange(len(terminators))
    ranks = []
    while True:
        suffix_array = np.argsort(keys)
        rank = np.empty(len(text), np.int32)
        rank[suffix_array] = lengths_to_offsets(np.diff(keys[suffix_array]) > 0)
        if rank[suffix_array[-1]] == len(text) - 1:
            break
        prefix_length = 1 << len(ranks)
        ranks.append(rank)
        keys = rank.astype(np.int64) << 32
        keys[:-prefix_length] += rank[prefix_length:]
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _build_range_min_tree(values: np.ndarray) -> np.ndarray:
    width = 1 << len(values).bit_length()
    tree = np.zeros(2 * width, np.min_scalar_type(values.max()))
    tree[width : width + len(values)] = values
    while width > 1:
        tree[width // 2 : width] = np.minimum(
            tree[width : 2 * width : 2], tree[width + 1 : 2 * width : 2]
        )
        width //= 2
    return tree
