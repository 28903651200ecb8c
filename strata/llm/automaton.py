"""Suffix automaton of word sequences, with the earliest document of every subsequence."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """All subsequences of the texts added so far, each with the document that came first.

    Texts must be added in ascending order of their documents.
    """

    def __init__(self, texts: Iterable[tuple[Hashable, Sequence[int]]] = ()) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [None]
        for document, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word, document)

    def _state(self, moves: dict[int, int], link: int, length: int, first: Hashable) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of the longest sequence that ends with ``word`` after ``state``, alone."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1, self.first[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int, document: Hashable) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state({}, 0, self.length[last] + 1, document)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def earliest(self, words: Sequence[int], window: int) -> list[Hashable | None]:
        """For each run of ``window`` words of a text: the first document that has it, or None.

        The words are followed through the automaton once, with the length of the longest
        match that ends at each word.
        """
        found, state, matched = [], 0, 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if i >= window - 1:
                found.append(self.first[state] if matched >= window else None)
        return found
