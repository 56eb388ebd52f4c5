"""Generalised suffix automaton that accepts every substring of several token sequences (Blumer et al., 1987)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings with the same end positions.

    State 0 is the empty string. `longest[state]` is the length of the state's longest substring,
    `link[state]` is its suffix link, and `ends[state]` maps the index of each sequence that contains
    it to the exclusive end positions of its occurrences.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_index, end))
        self.ends: list[dict[int, list[int]]] = [defaultdict(list) for _ in self.moves]
        for state, sequence_index, end in prefixes:
            for suffix in self.suffixes(state):
                self.ends[suffix][sequence_index].append(end)

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield `state` and its suffix-link ancestors, excluding the root."""
        while state > 0:
            yield state
            state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            state = self.moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact(last_state, token)
        new_state = self._add({}, 0, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact(state, token)
        return new_state

    def _exact(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning one if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
