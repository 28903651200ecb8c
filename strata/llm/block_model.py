"""A bidirectional LSTM in numpy that labels every step of a sequence as wanted or not."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Steps(NamedTuple):
    """Sequences of steps: ``bounds[i]:bounds[i + 1]`` are those of sequence ``i``.

    A step has ``measures`` (a row of numbers) and items, numbers of things that are present:
    ``items[starts[j]:starts[j + 1]]`` are those of step ``j``.
    """

    bounds: np.ndarray
    measures: np.ndarray
    starts: np.ndarray
    items: np.ndarray


def new_model(measures: int, kinds: int, size: int, hidden: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Small random weights: a cell for each direction (``ahead``, ``behind``) and the output's.

    Each of ``kinds`` items has a vector of ``size`` numbers, zero until it is learned, so that items never met say nothing.
    """
    rng = np.random.default_rng(seed)
    model = {"items": np.zeros((kinds, size))}
    for side in ("ahead", "behind"):
        model[f"{side}.in"] = rng.normal(0, (size + measures) ** -0.5, (size + measures, 4 * hidden))
        model[f"{side}.state"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        # Cells remember by default.
        model[f"{side}.bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
    model["out"] = rng.normal(0, hidden**-0.5, 2 * hidden)
    model["out.bias"] = np.zeros(1)
    return {name: value.astype(np.float32) for name, value in model.items()}


def _run(model: dict, side: str, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step of one direction, and what the way back needs. Padding leaves the state as it is."""
    fed = x @ model[f"{side}.in"] + model[f"{side}.bias"]
    hidden = fed.shape[2] // 4
    state = cell = np.zeros((len(x), hidden), x.dtype)
    states, trace = np.empty((*x.shape[:2], hidden), x.dtype), []
    for t in range(x.shape[1]):
        gates = fed[:, t] + state @ model[f"{side}.state"]
        opened = _sigmoid(gates[:, : 3 * hidden])
        take, keep, show = np.split(opened, 3, axis=1)
        new = np.tanh(gates[:, 3 * hidden :])
        on = real[:, t, None]
        next_cell = keep * cell + take * new
        shown = np.tanh(next_cell)
        trace.append((state, cell, take, keep, show, new, shown))
        cell = np.where(on, next_cell, cell)
        state = np.where(on, show * shown, state)
        states[:, t] = state
    return states, trace


def _run_back(model: dict, side: str, x: np.ndarray, real: np.ndarray, trace: list, slopes: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Gradients of one direction's input and weights, given those of its states."""
    recurrent = model[f"{side}.state"]
    fed = np.zeros((*x.shape[:2], recurrent.shape[1]), x.dtype)
    by_state = np.zeros_like(recurrent)
    d_state = np.zeros_like(slopes[:, 0])
    d_cell = np.zeros_like(d_state)
    for t in range(x.shape[1] - 1, -1, -1):
        state, cell, take, keep, show, new, shown = trace[t]
        on = real[:, t, None]
        d_state = d_state + slopes[:, t]
        inner = np.where(on, d_cell + d_state * show * (1 - shown**2), 0)
        gates = np.concatenate(
            [inner * new * take * (1 - take), inner * cell * keep * (1 - keep),
             np.where(on, d_state * shown * show * (1 - show), 0), inner * take * (1 - new**2)], axis=1
        )
        fed[:, t] = gates
        by_state += state.T @ gates
        d_cell = np.where(on, inner * keep, d_cell)
        d_state = np.where(on, gates @ recurrent.T, d_state)
    flat = fed.reshape(-1, fed.shape[2])
    weights = {f"{side}.in": x.reshape(len(flat), -1).T @ flat, f"{side}.state": by_state, f"{side}.bias": flat.sum(axis=0)}
    return fed @ model[f"{side}.in"].T, weights


def probabilities(model: dict, x: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Probability of each step of a padded batch (``real`` marks its steps)."""
    ahead, _ = _run(model, "ahead", x, real)
    behind, _ = _run(model, "behind", x[:, ::-1], real[:, ::-1])
    return _sigmoid(np.concatenate([ahead, behind[:, ::-1]], axis=2) @ model["out"] + model["out.bias"])


def gradients(model: dict, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, dict[str, np.ndarray]]:
    """Mean loss (negative log-likelihood) of a batch, and its gradients by input and by weights."""
    ahead, trace = _run(model, "ahead", x, real)
    behind, back_trace = _run(model, "behind", x[:, ::-1], real[:, ::-1])
    states = np.concatenate([ahead, behind[:, ::-1]], axis=2)
    found = _sigmoid(states @ model["out"] + model["out.bias"])
    count = max(1, real.sum())
    right = np.where(labels > 0, found, 1 - found)
    loss = -(np.log(np.maximum(right, 1e-12)) * real).sum() / count
    error = ((found - labels) * real / count).astype(x.dtype)
    slopes = error[..., None] * model["out"]
    hidden = ahead.shape[2]
    by_input, result = _run_back(model, "ahead", x, real, trace, slopes[..., :hidden])
    from_behind, more = _run_back(model, "behind", x[:, ::-1], real[:, ::-1], back_trace, slopes[:, ::-1, hidden:])
    result |= more | {"out": np.einsum("bth,bt->h", states, error), "out.bias": error.sum(keepdims=True).reshape(1)}
    return float(loss), by_input + from_behind[:, ::-1], result


def padded(model: dict, steps: Steps, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sequences ``rows`` as a batch: its input, its real steps, their places in ``steps``, and each item with its step."""
    sizes = np.diff(steps.bounds)[rows]
    at = steps.bounds[rows][:, None] + np.arange(sizes.max(initial=0))
    real = at < (steps.bounds[rows] + sizes)[:, None]
    places = at[real]
    counts = np.diff(steps.starts)[places]
    owner = np.repeat(np.arange(len(places)), counts)
    items = steps.items[np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + steps.starts[places][owner]]
    size = model["items"].shape[1]
    x = np.zeros((*at.shape, size + steps.measures.shape[1]), np.float32)
    summed = np.zeros((len(places), size), np.float32)
    filled = np.flatnonzero(counts)
    if len(filled):
        summed[filled] = np.add.reduceat(model["items"][items], (np.cumsum(counts) - counts)[filled], axis=0)
    x[real] = np.concatenate([summed, steps.measures[places]], axis=1)
    return x, real, places, items, owner


def batches(bounds: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """Non-empty sequences in groups of similar length with at most ``cells`` steps, padding included, or of one."""
    sizes = np.diff(bounds)
    order = np.argsort(sizes, kind="stable")
    order = order[np.searchsorted(sizes[order], 1) :]
    while len(order):
        take = max(1, int(np.searchsorted(sizes[order] * np.arange(1, len(order) + 1), cells, side="right")))
        yield order[:take]
        order = order[take:]


def label_steps(model: dict, steps: Steps, cells: int = 20_000) -> np.ndarray:
    """Probability of every step that it is wanted."""
    result = np.zeros(len(steps.measures), np.float32)
    for rows in batches(steps.bounds, cells):
        x, real, places, *_ = padded(model, steps, rows)
        result[places] = probabilities(model, x, real)[real]
    return result


def fit(steps: Steps, labels: np.ndarray, kinds: int, size: int = 16, hidden: int = 16, rounds: int = 6, speed: float = 0.02, seed: int = 0) -> dict:
    """Train on labelled sequences with Adam, in batches of similar length. Items are below ``kinds``."""
    model = new_model(steps.measures.shape[1], kinds, size, hidden, seed)
    rng = np.random.default_rng(seed)
    slopes, spread = ({name: np.zeros_like(value) for name, value in model.items()} for _ in range(2))
    step = 0
    for number in range(rounds):
        groups = list(batches(steps.bounds, 1_500))
        for group in rng.permutation(len(groups)):
            x, real, places, items, owner = padded(model, steps, groups[group])
            wanted = np.zeros(real.shape, np.float32)
            wanted[real] = labels[places]
            _, by_input, found = gradients(model, x, real, wanted)
            found["items"] = np.zeros_like(model["items"])
            np.add.at(found["items"], items, by_input[real][owner, :size])
            step += 1
            rate = speed * (1 - number / rounds)
            for name, slope in found.items():
                slopes[name] = 0.9 * slopes[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                change = slopes[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                model[name] = (model[name] - rate * change).astype(np.float32)
    return model
