"""A character tagger: a bidirectional LSTM whose tags are joined by a CRF, in numpy.

Sequences are arrays of character classes, all of one length. Times run along
the first axis and sequences along the second.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_params(classes: int, tags: int, hidden: int = 24, seed: int = 3) -> Params:
    rng = np.random.default_rng(seed)
    params = {"emit": rng.normal(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
    for way in ("right", "left"):
        params[f"in_{way}"] = rng.normal(0, 0.3, (classes, 4 * hidden))
        params[f"in_{way}"][:, hidden : 2 * hidden] += 1  # remember at first
        params[f"own_{way}"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
    return {name: value.astype(np.float32) for name, value in params.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, inputs: np.ndarray, own: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states after each character, and what the way back needs."""
    hidden = own.shape[0]
    h = c = np.zeros((x.shape[1], hidden), np.float32)
    states, memory = np.empty((*x.shape, hidden), np.float32), []
    for t, now in enumerate(x):
        z = inputs[now] + h @ own
        gates, new = _sigmoid(z[:, : 3 * hidden]), np.tanh(z[:, 3 * hidden :])
        enter, stay, leave = gates[:, :hidden], gates[:, hidden : 2 * hidden], gates[:, 2 * hidden :]
        before, c = c, stay * c + enter * new
        squashed = np.tanh(c)
        if keep:
            memory.append((h, before, gates, new, squashed))
        h = leave * squashed
        states[t] = h
    return states, memory


def _unread(x: np.ndarray, own: np.ndarray, memory: list, d_states: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights from those of the states."""
    hidden = own.shape[0]
    d_in, d_own = np.zeros((classes, 4 * hidden), np.float32), np.zeros_like(own)
    dh = dc = np.zeros((x.shape[1], hidden), np.float32)
    for t in range(len(x) - 1, -1, -1):
        h, before, gates, new, squashed = memory[t]
        enter, stay, leave = gates[:, :hidden], gates[:, hidden : 2 * hidden], gates[:, 2 * hidden :]
        dh = dh + d_states[t]
        dc = dc + dh * leave * (1 - squashed**2)
        dz = np.concatenate([dc * new, dc * before, dh * squashed], 1) * gates * (1 - gates)
        dz = np.concatenate([dz, dc * enter * (1 - new**2)], 1)
        d_in += (x[t][None, :] == np.arange(classes)[:, None]).astype(np.float32) @ dz
        d_own += h.T @ dz
        dh, dc = dz @ own.T, dc * stay
    return d_in, d_own


def _states(params: Params, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    right, past = _read(x, params["in_right"], params["own_right"], keep)
    left, future = _read(x[::-1], params["in_left"], params["own_left"], keep)
    return np.concatenate([right, left[::-1]], 2), [past, future]


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def loss_and_gradient(params: Params, x: np.ndarray, y: np.ndarray) -> tuple[float, Params]:
    """Mean negative log likelihood of the tags ``y`` of a batch, and its gradient."""
    states, memory = _states(params, x, True)
    scores, move = states @ params["emit"] + params["bias"], params["move"]
    length, batch = x.shape
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[0] = scores[0]
    for t in range(1, length):
        forward[t] = scores[t] + _logsum(forward[t - 1][:, :, None] + move, 1)
        backward[-t - 1] = _logsum(move + (scores[-t] + backward[-t])[:, None, :], 2)
    total = _logsum(forward[-1], 1)
    d_scores = np.exp(forward + backward - total[:, None])
    pairs = np.exp(forward[:-1, :, :, None] + move + (scores + backward)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
    at = np.indices(y.shape)
    truth = scores[at[0], at[1], y].sum() + move[y[:-1], y[1:]].sum()
    d_scores[at[0], at[1], y] -= 1
    np.subtract.at(pairs, (y[:-1], y[1:]), 1)
    d_scores = (d_scores / batch).astype(np.float32)
    d_states = d_scores @ params["emit"].T
    hidden, classes = params["own_right"].shape[0], len(params["in_right"])
    gradient = {"emit": np.einsum("tbh,tbk->hk", states, d_scores), "bias": d_scores.sum((0, 1)), "move": pairs / batch}
    gradient["in_right"], gradient["own_right"] = _unread(x, params["own_right"], memory[0], d_states[:, :, :hidden], classes)
    gradient["in_left"], gradient["own_left"] = _unread(x[::-1], params["own_left"], memory[1], d_states[::-1, :, hidden:], classes)
    return float((total.sum() - truth) / batch), gradient


def train(params: Params, x: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 4) -> Params:
    """Fit to sequences (one a row here) with Adam; the rate falls to a tenth towards the end."""
    rng = np.random.default_rng(seed)
    params = {name: value.copy() for name, value in params.items()}
    first, second = ({name: np.zeros_like(value) for name, value in params.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), batch)
        _, gradient = loss_and_gradient(params, x[rows].T, y[rows].T)
        size = np.sqrt(sum((g**2).sum() for g in gradient.values()))
        now = rate * (1 - 0.9 * step / steps)
        for name, g in gradient.items():
            g = g * min(1.0, 5.0 / max(size, 1e-9))
            first[name] = 0.9 * first[name] + 0.1 * g
            second[name] = 0.99 * second[name] + 0.01 * g * g
            params[name] -= (now * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return params


def decode(params: Params, x: np.ndarray) -> np.ndarray:
    """The likeliest tags of sequences, one a row."""
    scores = _states(params, x.T, False)[0] @ params["emit"] + params["bias"]
    best, came = scores[0], []
    for now in scores[1:]:
        options = best[:, :, None] + params["move"]
        came.append(options.argmax(1))
        best = options.max(1) + now
    tags = [best.argmax(1)]
    for back in came[::-1]:
        tags.append(back[np.arange(len(back)), tags[-1]])
    return np.stack(tags[::-1], 1)
