"""Words of many texts at once, as 64-bit hashes held in numpy arrays.

Operators that look at every word of a corpus read Arrow batches and work on whole blocks of
texts: words are found on the UTF-8 bytes, between the ASCII white-space characters, and a
word, or a run of consecutive words, is hashed from prefix sums, so no Python object is made
per word.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARKS = _SPACE.copy()
_MARKS[list(string.punctuation.encode())] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended when needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES)
            steps = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up, self.down


_POWERS = _Powers()


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal runs have equal hashes."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


class Words(NamedTuple):
    """Words of a block of texts, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i`` of the block; ``starts`` and
    ``ends`` are their places in ``data``, the UTF-8 bytes of the block, where text ``i``
    begins at ``texts[i]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    texts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def runs(self, length: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start word, text and hash of each run of ``length`` words within one text.

        With ``short``, the words of a text that has some, but fewer, are one run.
        """
        counts = self.counts
        n = np.maximum(counts - length + 1, 0)
        if short:
            n = np.where((counts > 0) & (n == 0), 1, n)
        owner = np.repeat(np.arange(len(counts)), n)
        first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + self.bounds[owner]
        last = np.minimum(first + length, self.bounds[owner + 1])
        return first, owner, run_hashes(self.hashes, first, last)


def words_of(
    data: np.ndarray,
    offsets: np.ndarray,
    fold_case: bool = False,
    at_marks: bool = False,
    cuts_of: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``.

    ``fold_case`` takes A-Z as a-z; ``at_marks`` ends words at ASCII punctuation as well.
    ``cuts_of`` marks bytes within words at which a new one begins.
    """
    inside = ~(_MARKS if at_marks else _SPACE)[data]
    begin, last = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    if cuts_of:
        cut = cuts_of(data)
        begin |= cut
        last[:-1] |= cut[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begin[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(last) + 1
    hashes = run_hashes((_FOLDED if fold_case else _EXACT)[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def text_blocks(
    texts: pa.Array,
    fold_case: bool = False,
    at_marks: bool = False,
    block_bytes: int = BLOCK_BYTES,
    cuts_of: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[slice, Words]]:
    """Blocks of an Arrow text column: the rows they cover and their words (NULL: none)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        own = offsets[row : end + 1]
        yield slice(row, end), words_of(data[own[0] : own[-1]], own - own[0], fold_case, at_marks, cuts_of)
        row = end
