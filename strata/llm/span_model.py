"""A linear-chain conditional random field with two states, ordinary and offending."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Word codes: 0 is any word without a weight of its own, -1 is no word (padding).
OTHER, NONE = 0, -1


class SpanModel(NamedTuple):
    """Log potentials: of the offending state per word code, and of each pair of states."""

    words: np.ndarray
    moves: np.ndarray


def marginals(model: SpanModel, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of word codes, padded at the end.

    Returns the probability that each word is offending (0 for padding) and, per row and step,
    the probabilities of each pair of states. Ordinary words are taken to lie around each row.
    """
    rows, length = codes.shape
    move = np.exp(model.moves)
    weight = np.exp(model.words)[np.maximum(codes, 0)]
    node = np.stack([np.ones_like(weight), weight], axis=-1)
    edge = resting(model)
    ahead = np.empty((rows, length, 2))
    state = np.tile(edge[0], (rows, 1))
    for t in range(length):
        state = (state @ move) * node[:, t]
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, t] = state
    behind = np.empty((rows, length, 2))
    state = np.tile(edge[1], (rows, 1))
    for t in range(length - 1, -1, -1):
        behind[:, t] = state
        ahead_of = (state * node[:, t]) @ move.T
        real = (codes[:, t] != NONE)[:, None]
        state = np.where(real, ahead_of / ahead_of.sum(axis=1, keepdims=True), state)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    pair = ahead[:, :-1, :, None] * move * (node * behind)[:, 1:, None, :]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    real = codes != NONE
    return both[:, :, 1] * real, pair * real[:, 1:, None, None]


def resting(model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages after a long stretch of words without a weight."""
    step = np.exp(model.moves) * np.array([1.0, np.exp(model.words[OTHER])])
    ahead, behind = np.full(2, 0.5), np.full(2, 0.5)
    for _ in range(1000):
        ahead, behind = ahead @ step, step @ behind
        ahead, behind = ahead / ahead.sum(), behind / behind.sum()
    return ahead, behind


def fit(codes: np.ndarray, labels: np.ndarray, size: int, rounds: int = 150, decay: float = 1e-3) -> SpanModel:
    """Maximise the likelihood of word labels (1 offending) by gradient steps with momentum.

    ``size`` is the number of word codes. ``decay`` keeps weights finite where a word always
    has the same label.
    """
    real = codes != NONE
    total = max(1, real.sum())
    flat = np.maximum(codes, 0)
    wanted = np.bincount(flat.ravel(), (labels * real).ravel(), size)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[:, :-1][real[:, 1:]], labels[:, 1:][real[:, 1:]]), 1)
    words, moves = np.zeros(size), np.zeros((2, 2))
    words[OTHER] = -3.0
    seen = np.maximum(1, np.bincount(flat.ravel(), real.ravel(), size))
    speed = [np.zeros(size), np.zeros((2, 2))]
    for _ in range(rounds):
        node, pair = marginals(SpanModel(words, moves), codes)
        # Steps are scaled by how often a weight is used, so rare words learn as fast.
        slope = ((wanted - np.bincount(flat.ravel(), node.ravel(), size)) / seen - decay * words,
                 (pairs - pair.sum(axis=(0, 1))) / total * 4 - decay * moves)
        speed = [0.9 * v + 0.5 * s for v, s in zip(speed, slope, strict=True)]
        words, moves = words + speed[0], moves + speed[1]
    return SpanModel(words, moves)
