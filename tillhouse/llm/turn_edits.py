"""Find the minimum-cost edits that make conversation roles alternate, using run-length dynamic programming.

The role initials of a well-formed conversation match `(s?(ua)+)?`, which a four-state automaton
accepts. Each row is reduced to a *symbol*: its role initial and its fault code. Each symbol has a
min-plus matrix of the costs of transitioning between states over that row. Runs of identical symbols
are processed with cached powers 1, 2, 4, ... of that matrix, and the edit sequence is reconstructed
by recursively halving those powers.
"""

import math
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import groupby
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# Number of turns needed to complete a conversation that ends in each state.
_MISSING_TURNS = (0, 2, 1, 0)

Symbol = tuple[str, str]
# Cost of the rest of the conversation, indexed by state.
RemainingCosts = tuple[float, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; a truncated row adds `truncated` unless deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and a truncated row at least 0"
            )

    def of_ending(self) -> RemainingCosts:
        return tuple(turns * self.insert for turns in _MISSING_TURNS)


class Path(NamedTuple):
    """A sequence of one-letter edit codes, with its total cost and final state."""

    audit: str
    cost: int
    state: int


def expected_role(state: int) -> str:
    """Return the role to assign to a turn that is inserted or relabelled in `state`."""
    return "assistant" if state == AFTER_USER else "user"


def next_state(state: int, role: str) -> int:
    return _TRANSITIONS[state, role[0]]


class TurnEditor:
    """Finds minimum-cost edit paths, memoising matrix powers and partial results."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._power = cache(self._power)
        self._advance = lru_cache(2**16)(self._advance)
        self._unroll = lru_cache(2**16)(self._unroll)

    def cheapest(
        self,
        initials: str,
        faults: str,
        start_state: int = START,
        end_state: int | None = None,
    ) -> Path | None:
        """Return the minimum-cost path from `start_state` to `end_state`, or None if there is none.

        Without `end_state`, the path completes a well-formed conversation. Ties are broken by the ASCII
        order of the edit codes.
        """
        runs = [
            (symbol, len(list(rows))) for symbol, rows in groupby(zip(initials, faults))
        ]
        steps = [
            (symbol, bit)
            for symbol, run_length in runs
            for bit in range(run_length.bit_length())
            if run_length >> bit & 1
        ]
        end_state_costs = tuple(
            0 if state == end_state else math.inf for state in STATES
        )
        cost_stack = [self.costs.of_ending() if end_state is None else end_state_costs]
        for step in reversed(steps):
            cost_stack.append(self._advance(*step, cost_stack[-1]))
        if cost_stack.pop()[start_state] == math.inf:
            return None

        segments, state = [], start_state
        for step in steps:
            segments.append(self._unroll(*step, state, cost_stack.pop()))
            state = segments[-1].state
        if end_state is None:
            segments.append(
                Path(
                    INSERT * _MISSING_TURNS[state], self.costs.of_ending()[state], state
                )
            )
        return Path(
            "".join(segment.audit for segment in segments),
            sum(segment.cost for segment in segments),
            state,
        )

    def _choices(self, symbol: Symbol, state: int) -> list[Path]:
        """Return the candidate edits for one row. At most one insertion is tried, since two would form a cycle."""
        initial, fault = symbol
        truncation_penalty = self.costs.truncated * (fault == TRUNCATED)
        candidates = []
        insertion = Path(
            INSERT, self.costs.insert, next_state(state, expected_role(state))
        )
        for prefix, cost, current_state in (Path("", 0, state), insertion):
            candidates.append(
                Path(prefix + DELETE, cost + self.costs.delete, current_state)
            )
            if fault not in (BLANK, DUPLICATE):
                candidates.append(
                    Path(
                        prefix + REROLE,
                        cost + truncation_penalty + self.costs.rerole,
                        next_state(current_state, expected_role(current_state)),
                    )
                )
                if (current_state, initial) in _TRANSITIONS:
                    candidates.append(
                        Path(
                            prefix + KEEP,
                            cost + truncation_penalty,
                            next_state(current_state, initial),
                        )
                    )
        return candidates

    def _power(self, symbol: Symbol, bit: int) -> list[list[float]]:
        """Return the matrix of minimum costs between states over `2 ** bit` rows of `symbol`."""
        if bit:
            half_power = self._power(symbol, bit - 1)
            return [
                [
                    min(row[via] + half_power[via][end_state] for via in STATES)
                    for end_state in STATES
                ]
                for row in half_power
            ]
        choices = [self._choices(symbol, state) for state in STATES]
        return [
            [
                min(
                    (path.cost for path in paths if path.state == end_state),
                    default=math.inf,
                )
                for end_state in STATES
            ]
            for paths in choices
        ]

    def _advance(
        self, symbol: Symbol, bit: int, costs_after: RemainingCosts
    ) -> RemainingCosts:
        """Propagate the remaining costs backwards over `2 ** bit` rows of `symbol`.

        Only cost differences matter, so the result is normalised to a minimum of 0.
        """
        costs_before = [
            min(cost + remaining for cost, remaining in zip(row, costs_after))
            for row in self._power(symbol, bit)
        ]
        return tuple(cost - min(costs_before) for cost in costs_before)

    def _unroll(
        self, symbol: Symbol, bit: int, state: int, costs_after: RemainingCosts
    ) -> Path:
        if not bit:
            return min(
                self._choices(symbol, state),
                key=lambda path: (path.cost + costs_after[path.state], path.audit),
            )
        first_half = self._unroll(
            symbol, bit - 1, state, self._advance(symbol, bit - 1, costs_after)
        )
        second_half = self._unroll(symbol, bit - 1, first_half.state, costs_after)
        return Path(
            first_half.audit + second_half.audit,
            first_half.cost + second_half.cost,
            second_half.state,
        )
