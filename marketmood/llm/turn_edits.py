"""Find the minimum-cost edits that make a sequence of turns a valid dialogue. Runs inside Spark tasks.

A valid dialogue is empty, or an optional system turn followed by pairs of user and assistant turns. The edits are Keep,
Rerole (change the role), Delete and Insert; ``Repair.audit`` is the edit script, written as their initials. The planner
only needs a *signature* with two characters per turn: the initial of its role, then the initial of its defect type,
or ``-`` for a valid turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from marketmood.llm.audit_trail import Transition, find_min_cost_paths

# States track the last role in the repaired dialogue so far. END is the terminal state after the last turn.
OPEN_STATES = AFTER_ASSISTANT, AFTER_USER, AFTER_SYSTEM, START = range(4)
END = 4

_STATES = END + 1
# A third consecutive insertion would reach the same state as the first, so two are enough.
_INSERTIONS = "", "I", "II"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. ``truncated`` is a penalty for every truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"Edits must cost something: {self}")


class Repair(NamedTuple):
    """A repair plan with its cost and edit script.

    For each output turn, ``sources`` holds its original index (None if inserted) and ``roles`` its new role (None if
    unchanged).
    """

    cost: int
    audit: str
    sources: list[int | None]
    roles: list[str | None]


def _advance_state(state: int, num_turns: int = 1) -> int:
    """Return the state after ``num_turns`` turns with the expected roles."""
    for _ in range(num_turns):
        state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return state


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


class RepairPlanner:
    """Plans minimum-cost repairs. Insertions are attached to the following turn, or to the end of the dialogue."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._moves: dict[str, list[Transition]] = {}
        missing_turns = {AFTER_ASSISTANT: 0, AFTER_USER: 1, AFTER_SYSTEM: 2, START: 0}
        self._closing = [
            Transition(state, END, count * costs.insert, b"I" * count)
            for state, count in missing_turns.items()
        ]

    def repair(
        self, signature: str, start_state: int = START, end_state: int = END
    ) -> Repair:
        """Return the minimum-cost repair between two states, breaking ties by the edit script that sorts first."""
        steps = [
            *self._steps(signature),
            *([self._closing] if end_state == END else []),
        ]
        cost, path = find_min_cost_paths(start_state, steps)[end_state]
        repair = Repair(cost, bytes(path.symbols()).decode(), [], [])
        state = start_state
        turn_index = 0
        for edit in repair.audit:
            if edit != "D":
                repair.sources.append(None if edit == "I" else turn_index)
                repair.roles.append(None if edit == "K" else _expected_role(state))
                state = (
                    AFTER_SYSTEM
                    if edit == "K" and signature[2 * turn_index] == "s"
                    else _advance_state(state)
                )
            turn_index += edit != "I"
        return repair

    def crossings(self, signature: str) -> list[Transition]:
        """Collapse a conversation segment into one step, with a minimum-cost transition per reachable state pair.

        Each transition has a single symbol that encodes its target state and preserves the sort order of the edit
        scripts from the same source state.
        """
        transitions = []
        for source in OPEN_STATES:
            paths = sorted(
                find_min_cost_paths(source, self._steps(signature)).items(),
                key=lambda item: item[1][1],
            )
            transitions += [
                Transition(source, target, cost, [rank * _STATES + target])
                for rank, (target, (cost, _)) in enumerate(paths)
            ]
        return transitions

    def borders(self, segments: Sequence[Iterable[Transition]]) -> list[int]:
        """Return the optimal segment boundary states from START to END, given each segment's :meth:`crossings`."""
        _, path = find_min_cost_paths(START, [*segments, self._closing])[END]
        return [
            START,
            *(symbol % _STATES for symbol in path.symbols()[: len(segments) - 1]),
            END,
        ]

    def _steps(self, signature: str) -> Iterator[list[Transition]]:
        for offset in range(0, len(signature), 2):
            turn = signature[offset : offset + 2]
            if turn not in self._moves:
                by_cost_desc = sorted(
                    self._options(*turn),
                    key=lambda transition: (transition.cost, transition.symbols),
                    reverse=True,
                )
                self._moves[turn] = sorted(
                    {
                        (transition.source, transition.target): transition
                        for transition in by_cost_desc
                    }.values()
                )
            yield self._moves[turn]

    def _options(self, role: str, defect: str) -> Iterator[Transition]:
        """Yield all candidate transitions for one turn, given the initials of its role and defect type."""
        costs = self._costs
        truncation_penalty = costs.truncated if defect == "t" else 0
        for source in OPEN_STATES:
            for insertions in _INSERTIONS:
                state = _advance_state(source, len(insertions))
                edits = [("D", state, costs.delete)]
                if defect not in "bd":
                    edit, cost = (
                        ("K", 0)
                        if role == _expected_role(state)[0]
                        else ("R", costs.rerole)
                    )
                    edits.append(
                        (edit, _advance_state(state), cost + truncation_penalty)
                    )
                    if role == "s" and state == START:
                        edits.append(("K", AFTER_SYSTEM, truncation_penalty))
                for edit, target, cost in edits:
                    yield Transition(
                        source,
                        target,
                        len(insertions) * costs.insert + cost,
                        (insertions + edit).encode(),
                    )
