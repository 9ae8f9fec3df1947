"""A small character tagger in NumPy: an LSTM in each direction and a chain of tag transitions.

Texts come as equally long windows of character classes, shape (length,
windows); tags are small integers, 0 for none. Training minimises the negative
log-likelihood of the labelled tag sequences; decoding finds the likeliest
sequence of each window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

UNITS = 20


class Tagger(NamedTuple):
    """Weights. ``moves[i, j]`` scores tag j after tag i; its last row is for a window's first tag."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    moves: np.ndarray


def _lstm(letters: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states after each letter, and what the backward pass needs of each step."""
    h = c = np.zeros((letters.shape[1], UNITS), np.float32)
    hidden, trace = [], []
    for now in letters:
        sums = inputs[now] + h @ recurrent
        gates = 1 / (1 + np.exp(-sums[:, : 3 * UNITS]))
        new = np.tanh(sums[:, 3 * UNITS :])
        take, keep, show = gates[:, :UNITS], gates[:, UNITS : 2 * UNITS], gates[:, 2 * UNITS :]
        before, c = (h, c), keep * c + take * new
        shown = np.tanh(c)
        h = show * shown
        hidden.append(h)
        trace.append((*before, gates, new, shown))
    return np.array(hidden), trace


def _lstm_gradients(letters: np.ndarray, recurrent: np.ndarray, trace: list, wanted: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights, from those of the hidden states."""
    dh = dc = np.zeros_like(wanted[0])
    d_recurrent, d_sums = np.zeros_like(recurrent), np.zeros((*letters.shape, 4 * UNITS), np.float32)
    for t in range(len(letters) - 1, -1, -1):
        h, c, gates, new, shown = trace[t]
        take, keep, show = gates[:, :UNITS], gates[:, UNITS : 2 * UNITS], gates[:, 2 * UNITS :]
        dh = dh + wanted[t]
        dc = dc + dh * show * (1 - shown**2)
        d_gates = np.concatenate([dc * new, dc * c, dh * shown], axis=1) * gates * (1 - gates)
        d_sums[t] = np.concatenate([d_gates, dc * take * (1 - new**2)], axis=1)
        d_recurrent += h.T @ d_sums[t]
        dh, dc = d_sums[t] @ recurrent.T, dc * keep
    one_hot = np.eye(classes, dtype=np.float32)[letters.ravel()]
    return one_hot.T @ d_sums.reshape(-1, 4 * UNITS), d_recurrent


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _chain_gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of ``tags``, and its gradients for tag scores and moves."""
    length, n, kinds = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = moves[-1] + scores[0]
    for t in range(1, length):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves[:-1], 1) + scores[t]
    for t in range(length - 2, -1, -1):
        behind[t] = _log_sum(moves[:-1] + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    d_scores, d_moves = np.exp(ahead + behind - total[:, None]), np.zeros_like(moves)
    d_moves[-1] = d_scores[0].sum(axis=0)
    for t in range(1, length):
        pairs = ahead[t - 1][:, :, None] + moves[:-1] + (scores[t] + behind[t] - total[:, None])[:, None, :]
        d_moves[:-1] += np.exp(pairs).sum(axis=0)
    right = np.eye(kinds, dtype=np.float32)[tags]
    path = (scores * right).sum(axis=(0, 2)) + moves[-1][tags[0]] + moves[tags[:-1], tags[1:]].sum(axis=0)
    np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)
    np.subtract.at(d_moves[-1], tags[0], 1)
    return float((total - path).mean()), (d_scores - right) / n, d_moves / n


def _hidden(tagger: Tagger, letters: np.ndarray) -> tuple[np.ndarray, list, list]:
    ahead, first = _lstm(letters, tagger.inputs[0], tagger.recurrent[0])
    back, second = _lstm(letters[::-1], tagger.inputs[1], tagger.recurrent[1])
    return np.concatenate([ahead, back[::-1], np.ones((*letters.shape, 1), np.float32)], axis=2), first, second


def train(letters: np.ndarray, tags: np.ndarray, classes: int, kinds: int, steps: int = 360, batch: int = 64, seed: int = 1) -> Tagger:
    """Fit a tagger to labelled windows, both of shape (length, windows)."""
    dice = np.random.default_rng(seed)
    draw = lambda *shape: dice.normal(0, 0.2, shape).astype(np.float32)
    weights = [draw(2, classes, 4 * UNITS), draw(2, UNITS, 4 * UNITS), draw(2 * UNITS + 1, kinds), draw(kinds + 1, kinds)]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        some = dice.integers(0, letters.shape[1], batch)
        seen, model = letters[:, some], Tagger(*weights)
        hidden, first, second = _hidden(model, seen)
        _, d_scores, d_moves = _chain_gradients(hidden @ model.output, model.moves, tags[:, some])
        d_hidden = d_scores @ model.output.T
        ahead = _lstm_gradients(seen, model.recurrent[0], first, d_hidden[..., :UNITS], classes)
        back = _lstm_gradients(seen[::-1], model.recurrent[1], second, d_hidden[::-1, :, UNITS:-1], classes)
        d_output = hidden.reshape(-1, 2 * UNITS + 1).T @ d_scores.reshape(-1, kinds)
        for i, slope in enumerate((np.stack([ahead[0], back[0]]), np.stack([ahead[1], back[1]]), d_output, d_moves)):
            slope = np.clip(slope, -1, 1)
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            pace = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            weights[i] = (weights[i] - pace * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return Tagger(*weights)


def decode(tagger: Tagger, letters: np.ndarray) -> np.ndarray:
    """The likeliest tags of each window, shape (length, windows)."""
    scores = _hidden(tagger, letters)[0] @ tagger.output
    best, came = tagger.moves[-1] + scores[0], []
    for now in scores[1:]:
        ways = best[:, :, None] + tagger.moves[:-1]
        came.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + now
    tags = [best.argmax(axis=1)]
    for step in reversed(came):
        tags.append(step[np.arange(len(best)), tags[-1]])
    return np.array(tags[::-1])
