"""Minimum-cost paths through a small automaton, with ties broken by the lexicographically smallest symbol sequence.

Paths are persistent linked lists: each node points to the path one symbol shorter, so candidates share prefixes
without copying. Two paths of equal cost are ordered by the symbols after their longest common prefix, which is
found in logarithmic time using rolling hashes and binary lifting.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

HASH_BASE = 1_000_003
HASH_MODULUS = (1 << 61) - 1


class AuditTrail:
    """An immutable sequence of integers. Trails that share the same empty root compare lexicographically."""

    __slots__ = ("_ancestors", "digest", "length", "symbol")

    def __init__(self, parent: AuditTrail | None = None, symbol: int = 0) -> None:
        self.symbol = symbol
        self.length = parent.length + 1 if parent else 0
        self.digest = (
            (parent.digest * HASH_BASE + symbol) % HASH_MODULUS if parent else 0
        )
        self._ancestors = [parent]

    def extended(self, symbols: Iterable[int]) -> AuditTrail:
        """Return this trail with ``symbols`` appended, leaving the original unchanged."""
        trail = self
        for symbol in symbols:
            trail = AuditTrail(trail, symbol)
        return trail

    def symbols(self) -> list[int]:
        """Return the symbols as a list, from first to last."""
        trail, reversed_symbols = self, []
        while trail.length:
            reversed_symbols.append(trail.symbol)
            trail = trail._ancestor(0)
        return reversed_symbols[::-1]

    def __lt__(self, other: AuditTrail) -> bool:
        min_length = min(self.length, other.length)
        left = self._prefix(min_length)
        right = other._prefix(min_length)
        is_less = self.length < other.length
        # Unequal hashes prove a difference, but only a shared node proves equality, so a collision just slows the search.
        while left is not right:
            for level in reversed(range(left.length.bit_length())):
                if (
                    1 << level < left.length
                    and left._ancestor(level).digest != right._ancestor(level).digest
                ):
                    left = left._ancestor(level)
                    right = right._ancestor(level)
            if left.symbol != right.symbol:
                is_less = left.symbol < right.symbol
            left = left._ancestor(0)
            right = right._ancestor(0)
        return is_less

    def _ancestor(self, level: int) -> AuditTrail:
        """Return the prefix that is ``2**level`` symbols shorter. Jump pointers are computed lazily and cached."""
        while (num_cached := len(self._ancestors)) <= level:
            self._ancestors.append(self._ancestors[-1]._ancestor(num_cached - 1))
        return self._ancestors[level]

    def _prefix(self, length: int) -> AuditTrail:
        trail = self
        while trail.length > length:
            trail = trail._ancestor((trail.length - length).bit_length() - 1)
        return trail


class Transition(NamedTuple):
    """A weighted transition between two states within one step, with the symbols it emits."""

    source: int
    target: int
    cost: int
    symbols: Sequence[int]


def find_min_cost_paths(
    entry: int, steps: Iterable[Iterable[Transition]]
) -> dict[int, tuple[int, AuditTrail]]:
    """Return the minimum ``(cost, trail)`` for each state reachable from ``entry`` with one transition per step.

    Breaking ties at each step is correct provided no trail is a proper prefix of another with the same cost and state.
    """
    paths = {entry: (0, AuditTrail())}
    for transitions in steps:
        next_paths: dict[int, tuple[int, AuditTrail]] = {}
        for source, target, cost, symbols in transitions:
            if source in paths:
                path_cost, trail = paths[source]
                if target not in next_paths or path_cost + cost < next_paths[target][0]:
                    next_paths[target] = path_cost + cost, trail.extended(symbols)
                elif path_cost + cost == next_paths[target][0]:
                    next_paths[target] = path_cost + cost, min(
                        next_paths[target][1], trail.extended(symbols)
                    )
        paths = next_paths
    return paths
