"""Minimum-cost edits that make a sequence of turns well formed, computed with min-plus matrix products.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. A
four-state automaton recognises this grammar. Each turn is encoded as a *symbol*, whose *transition* matrix holds the
minimum edit cost between each pair of states. Runs of equal symbols use cached powers of that matrix, computed by
repeated squaring.

An edit script is a string of D (delete), I (insert), K (keep) and R (rerole), and cost ties go to the lexicographically
smallest script. All scripts for the same turns end with the edit of the last turn, so none is a prefix of another, and
two scripts are ordered by their first differing segment. A transition therefore stores only each script's ``rank``
among those with the same source state, not the script itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# A turn's symbol is its role's initial or OTHER_ROLE, in upper case if the turn is truncated, or else UNUSABLE.
ROLE_INITIALS = "sua"
OTHER_ROLE = "o"
UNUSABLE = "x"
# End-of-conversation marker, which transitions back to START.
END = "$"

# Maps each state to the expected role and the next state.
_EXPECTED_TURN = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_INFINITE_COST = 2**62

# A cost vector holds the (cost, rank) of reaching each state. A transition matrix has one vector per source state.
CostVector = Sequence[Sequence[int]]
TransitionMatrix = Sequence[CostVector]


class EditCosts(NamedTuple):
    """Cost per edit, plus the penalty for a ``truncated`` turn that is not deleted. Keeping a valid turn is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _initial_cost_vector(state: int) -> CostVector:
    return [(0 if target == state else _INFINITE_COST, 0) for target in STATES]


def _min_plus_multiply(
    vector: CostVector, transition: TransitionMatrix
) -> tuple[CostVector, list[int]]:
    """Return the min-plus product of a vector and a matrix, and the predecessor state of each entry."""
    best = [
        min(
            (cost + step_cost, rank, step_rank, via)
            for via, (cost, rank), (step_cost, step_rank) in zip(STATES, vector, column)
        )
        for column in zip(*transition)
    ]
    order = sorted(STATES, key=lambda state: best[state][1:])
    return [
        (min(best[state][0], _INFINITE_COST), order.index(state)) for state in STATES
    ], [entry[-1] for entry in best]


def chain(transitions: Sequence[TransitionMatrix]) -> TransitionMatrix:
    """Compose consecutive transitions into a single matrix."""
    return [
        reduce(
            lambda acc, step: _min_plus_multiply(acc, step)[0],
            transitions,
            _initial_cost_vector(state),
        )
        for state in STATES
    ]


def find_min_cost_path(
    transitions: Sequence[TransitionMatrix], start_state: int, end_state: int
) -> tuple[int, list[int]]:
    """Return the minimum cost between two states and the states on that path, including both endpoints."""
    vector = _initial_cost_vector(start_state)
    backpointers = []
    for transition in transitions:
        vector, predecessors = _min_plus_multiply(vector, transition)
        backpointers.append(predecessors)
    states = [end_state]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return vector[end_state][0], states[::-1]


def _iter_edit_options(
    symbol: str, state: int, costs: EditCosts
) -> Iterator[tuple[int, int, str]]:
    """Yield each (next state, cost, edit script) for a symbol. A third insertion would only revisit a state."""
    for insertions in ("", "I", "II"):
        cost, (role, next_state) = len(insertions) * costs.insert, _EXPECTED_TURN[state]
        if symbol != END:
            yield state, cost + costs.delete, f"{insertions}D"
        elif state in (START, AFTER_ASSISTANT):
            yield START, cost, insertions
        if symbol not in (END, UNUSABLE):
            cost += costs.truncated * symbol.isupper()
            if role.startswith(symbol.lower()):
                yield next_state, cost, f"{insertions}K"
            else:
                yield next_state, cost + costs.rerole, f"{insertions}R"
            if state == START and symbol.lower() == "s":
                yield AFTER_SYSTEM, cost, "K"
        state = next_state


class _TransitionPower(NamedTuple):
    """A symbol's transition matrix raised to a power of two.

    ``choices`` holds the edit scripts for a single symbol, or otherwise the midpoint states between the two ``half``
    powers.
    """

    transition: TransitionMatrix
    choices: Sequence[Sequence[str | int]]
    half: _TransitionPower | None = None

    @classmethod
    def of_symbol(cls, symbol: str, costs: EditCosts) -> _TransitionPower:
        best = [[(_INFINITE_COST, "")] * len(STATES) for _ in STATES]
        for state, row in enumerate(best):
            for next_state, *option in _iter_edit_options(symbol, state, costs):
                row[next_state] = min(row[next_state], tuple(option))
        scripts = [[script for _, script in row] for row in best]
        ranked = [
            [(cost, sorted(row_scripts).index(script)) for cost, script in row]
            for row, row_scripts in zip(best, scripts)
        ]
        return cls(ranked, scripts)

    def squared(self) -> _TransitionPower:
        return _TransitionPower(
            *zip(
                *(_min_plus_multiply(row, self.transition) for row in self.transition)
            ),
            half=self,
        )

    def unroll(self, start_state: int, end_state: int) -> str:
        choice = self.choices[start_state][end_state]
        return (
            choice
            if self.half is None
            else self.half.unroll(start_state, choice)
            + self.half.unroll(choice, end_state)
        )


class TurnEditor:
    """Finds minimum-cost edits for symbol strings, caching the transition powers it computes."""

    def __init__(self, costs: EditCosts):
        if min(costs) < 0 or costs.insert == 0:
            raise ValueError(
                f"no cost may be negative, and an insertion must cost something: {costs}"
            )
        self._costs = costs
        self._powers: dict[tuple[str, int], _TransitionPower] = {}

    def _power(self, symbol: str, bit: int) -> _TransitionPower:
        if (symbol, bit) not in self._powers:
            power = (
                self._power(symbol, bit - 1).squared()
                if bit
                else _TransitionPower.of_symbol(symbol, self._costs)
            )
            self._powers[symbol, bit] = power
        return self._powers[symbol, bit]

    def _factors(self, symbols: str) -> list[_TransitionPower]:
        runs = ((symbol, len(list(run))) for symbol, run in groupby(symbols))
        return [
            self._power(symbol, bit)
            for symbol, n in runs
            for bit in range(n.bit_length())
            if n >> bit & 1
        ]

    def transition(self, symbols: str) -> TransitionMatrix:
        return chain([power.transition for power in self._factors(symbols)])

    def edit(
        self, symbols: str, start_state: int = START, end_state: int = START
    ) -> tuple[int, str]:
        """Return the cost and edit script of the minimum-cost path between two states."""
        factors = self._factors(symbols)
        cost, states = find_min_cost_path(
            [power.transition for power in factors], start_state, end_state
        )
        return cost, "".join(
            power.unroll(*endpoints)
            for power, *endpoints in zip(factors, states, states[1:])
        )


def replay_edits(
    symbols: str, edit_script: str, state: int
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield each output turn's edit, original index (None if inserted) and new role (None if unchanged)."""
    index = 0
    for edit in edit_script:
        if edit != "D":
            role, state = _EXPECTED_TURN[state]
            if edit == "K" and symbols[index].lower() == "s":
                state = AFTER_SYSTEM
            yield edit, None if edit == "I" else index, None if edit == "K" else role
        index += edit != "I"
