"""Order-independent document fingerprints: sums of vectors hashed from text parts.

A text is cut into paragraphs and these into sentences. Each part is hashed to a vector of 96
small numbers, and the fingerprint is their sum, each lane modulo 2**20. Equal sets of parts
have equal fingerprints in any order, a part can be added or removed by adding or subtracting
its vector, and the distance between two fingerprints estimates how many parts differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A fingerprint has the number of parts, then this many integers of three lanes each.
WIDTH = 32
_SHIFTS = (0, 21, 42)
_HASH_LANES = sum(0xFFF << s for s in _SHIFTS)
_SUM_LANES = sum(0xFFFFF << s for s in _SHIFTS)
#: Parts end after a line break or after the last of the marks that end a sentence.
PART_END = r"(?<=[.!?\n])(?![.!?\n])"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, an array of integers; NULL counts as empty."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PART_END), lambda part: part != "")

    def add(total: Column, part: Column) -> Column:
        return F.transform(
            total, lambda lane, i: (lane + F.xxhash64(part, i).bitwiseAND(_HASH_LANES)).bitwiseAND(_SUM_LANES)
        )

    lanes = F.aggregate(parts, F.array_repeat(F.lit(0).cast("long"), WIDTH), add)
    return F.concat(F.array(F.size(parts).cast("long").bitwiseAND(0xFFFFF)), lanes)


def added(one: Column, other: Column) -> Column:
    """Fingerprint of the parts of both."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(_SUM_LANES))


def removed(one: Column, other: Column) -> Column:
    """Fingerprint of the parts of ``one`` without those of ``other``, which it must hold."""
    guard = sum(1 << (s + 20) for s in _SHIFTS)
    return F.zip_with(one, other, lambda a, b: (a.bitwiseOR(F.lit(guard)) - b).bitwiseAND(_SUM_LANES))


def as_text(value: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    return F.lower(F.array_join(F.transform(value, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _length(value: Column, parts: Column) -> Column:
    """Squared length of a sum of ``parts`` vectors, with each lane taken around its mean."""
    mean = parts * (0xFFF / 2)

    def square(lane: Column) -> Column:
        centred = F.pmod(lane - mean + 2.0**19, F.lit(2.0**20)) - 2.0**19
        return centred * centred

    def add(total: Column, x: Column) -> Column:
        for shift in _SHIFTS:
            total = total + square(F.shiftrightunsigned(x, shift).bitwiseAND(0xFFFFF).cast("double"))
        return total

    return F.aggregate(F.slice(value, 2, WIDTH), F.lit(0.0), add)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of their parts that two fingerprints have in common, from 0 to 1.

    The squared length of a sum of independent vectors grows with their number, and the
    difference of two sums holds the parts that only one of them has. Equal fingerprints,
    those of empty texts included, give 1; the estimate is off by about 0.1.
    """
    apart = _length(removed(one, other), (one[0] - other[0]).cast("double"))
    whole = _length(one, one[0].cast("double")) + _length(other, other[0].cast("double"))
    return F.when(one == other, F.lit(1.0)).when(whole == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), 1 - apart / whole))
