"""Suffix automaton of many word sequences, each owned by a document."""

from __future__ import annotations

from collections.abc import Iterable

NOBODY = (1 << 63) - 1


class SuffixAutomaton:
    """Every run of words in the sequences added, with the smallest owner of each run.

    A state stands for runs that end at the same places; ``length`` is that of its longest
    run, and ``link`` leads to the state of the longest shorter run that ends in more places.
    """

    def __init__(self, sequences: Iterable[tuple[int, list[int]]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owner = [NOBODY]
        for owner, words in sequences:
            state = 0
            for word in words:
                state = self._extended(state, word)
                if owner < self.owner[state]:
                    self.owner[state] = owner
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            shorter = self.link[state]
            self.owner[shorter] = min(self.owner[shorter], self.owner[state])

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(NOBODY)
        return len(self.link) - 1

    def _extended(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._exact(last, word)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact(last, word)
        return state

    def _exact(self, state: int, word: int) -> int:
        """The state whose longest run is that of ``state`` plus the word, split off if need be."""
        found = self.next[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        split = self._state(self.length[state] + 1, dict(self.next[found]), self.link[found])
        self.link[found] = split
        while state >= 0 and self.next[state].get(word) == found:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def window_owners(self, words: list[int], window: int) -> list[int]:
        """For each window of the words, the smallest owner of an equal run, or NOBODY.

        The words are read once.  After each, ``matched`` is the length of the longest run
        of the automaton that ends there, counted up to ``window``.
        """
        owners = []
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= window:
                matched = window
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
            if at >= window:
                owners.append(self.owner[state] if matched == window else NOBODY)
        return owners
