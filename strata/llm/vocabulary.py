"""A bounded memory of what was computed for each distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

#: Rough size in memory of a word with its value, besides its letters.
ENTRY_BYTES = 200


class WordMemory(dict):
    """Maps words to computed values; ``compute`` gets all new words of a batch at once.

    Beyond ``limit`` bytes it forgets all words but those of the batch at hand, so frequent words
    stay known and it never outgrows a task's memory.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 64 << 20) -> None:
        super().__init__()
        self.compute, self.limit, self.held = compute, limit, 0

    def learn(self, texts: Iterable[Sequence]) -> None:
        """Make the values of all words of ``texts`` known."""
        words = set(chain.from_iterable(texts))
        new = list(words.difference(self))
        size = ENTRY_BYTES * len(new) + sum(map(len, new))
        if self.held + size > self.limit:
            known = {word: self[word] for word in words if word in self}
            self.forget()
            self.update(known)
            self.held = ENTRY_BYTES * len(known) + sum(map(len, known))
        self.update(zip(new, self.compute(new), strict=True))
        self.held += size

    def forget(self) -> None:
        """Let go of all words."""
        self.clear()
        self.held = 0
