"""SuperMinHash signatures of word-shingle sets, and their bands.

Every element of a set draws one rank for every slot of the signature, in the order of a
permutation of its own: its ``j``-th draw lies in ``[j, j + 1)``. A slot keeps the smallest
rank. The ranks of an element are thereby spread evenly over the slots, which makes the
estimate of a similarity vary less than with independent draws, and a set needs no further
draws once every slot holds a rank of an earlier round.
"""

from __future__ import annotations

import numpy as np

from strata.llm.words import mixed

_EMPTY = np.uint64((1 << 64) - 1)


def signatures(elements: np.ndarray, owners: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """Signatures (one row per set) of 64-bit elements that belong to sets ``0..sets - 1``.

    A set without elements gets a row of the largest value.
    """
    if not 0 < slots <= 128:
        raise ValueError("slots must lie between 1 and 128")
    result = np.full(sets * slots, _EMPTY, np.uint64)
    order = np.broadcast_to(np.arange(slots, dtype=np.uint8), (len(elements), slots)).copy()
    for j in range(slots):
        if not len(elements):
            break
        draw = mixed(elements + np.uint64((j + 1) * 0xD1342543DE82EF95 & 0xFFFFFFFFFFFFFFFF))
        row = np.arange(len(elements))
        pick = j + ((draw & np.uint64(0xFFFF)) * np.uint64(slots - j) >> np.uint64(16)).astype(np.int64)
        slot = order[row, pick]
        order[row, pick] = order[:, j]
        rank = np.uint64(j << 57) | (draw >> np.uint64(7))
        np.minimum.at(result, owners * slots + slot, rank)
        open_sets = (result.reshape(sets, slots) == _EMPTY).any(axis=1)
        more = open_sets[owners]
        if not more.all():
            elements, owners, order = elements[more], owners[more], order[more]
    return result.reshape(sets, slots)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots; the keys of different bands differ."""
    sets, slots = signature.shape
    count = slots // rows
    cut = signature[:, : count * rows].reshape(sets, count, rows)
    key = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64), (sets, count)).copy()
    for i in range(rows):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, i])
    return key
