"""A suffix automaton over sequences of words (Blumer et al., 1985)."""

from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """A generalized suffix automaton that matches any word-level substring of its sequences.

    Each state has transitions, a suffix link to the state of its longest suffix that also occurs
    elsewhere, and the length of its longest substring. State 0 represents the empty string.
    """

    transitions: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])

    def add(self, words: Iterable[bytes]) -> None:
        """Add a sequence in linear time. Matches never cross sequence boundaries."""
        transitions = self.transitions
        links = self.links
        lengths = self.lengths
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._exact_successor(last, word)
                continue
            state, last = last, len(lengths)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = self._exact_successor(state, word)

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest match ending at each word."""
        transitions = self.transitions
        links = self.links
        lengths = self.lengths
        state = length = 0
        match_lengths = []
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(length)
        return match_lengths

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition's target if no such state exists yet.
        """
        target = self.transitions[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = len(self.lengths)
        self.transitions.append(dict(self.transitions[target]))
        self.links.append(self.links[target])
        self.lengths.append(self.lengths[state] + 1)
        self.links[target] = clone
        while state >= 0 and self.transitions[state].get(word) == target:
            self.transitions[state][word] = clone
            state = self.links[state]
        return clone
