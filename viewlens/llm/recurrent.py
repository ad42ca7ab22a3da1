"""A gated recurrent network over words in numpy, with a class-factored output.

Symbols below ``FREQUENT`` are single words (0 ends a text); each symbol above stands for
all rarer words of one spelling class.  The next symbol's probability is that of its class
times that of the word within the class, so no step looks at more than ``CLASSES +
RARE + MEMBERS`` outputs.

Training runs many stretches of text side by side and sends errors back through
``STEPS`` words; the state goes on from one window to the next and starts anew with
each text.
"""

from __future__ import annotations

import numpy as np

CLASSES, MEMBERS, RARE = 16, 64, 64
FREQUENT = CLASSES * MEMBERS
WIDTH = 32
STEPS = 16
#: Stretches of text side by side: at most so many, and few enough for so many windows each.
LANES, LEAST_WINDOWS = 256, 200
END = 0


def start_model(counts: np.ndarray) -> dict[str, np.ndarray]:
    """A model that begins with the symbols' frequencies; ``counts`` has FREQUENT + RARE entries."""
    rng = np.random.default_rng(1)
    share = np.log(counts + 0.1)
    words = share[:FREQUENT].reshape(CLASSES, MEMBERS)
    top = words.max(axis=1, keepdims=True)
    total = (top + np.log(np.exp(words - top).sum(axis=1, keepdims=True)))[:, 0]
    draw = lambda *shape: rng.normal(0, 0.1, shape)
    model = {
        "inputs": draw(FREQUENT + RARE, 3 * WIDTH),
        "state": draw(WIDTH, 3 * WIDTH),
        "classes": 0.1 * draw(WIDTH, CLASSES + RARE),
        "class_bias": np.concatenate((total, share[FREQUENT:])),
        "members": 0.1 * draw(CLASSES, WIDTH, MEMBERS),
        "member_bias": words,
    }
    return {k: v.astype(np.float32) for k, v in model.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _forward(model: dict, state: np.ndarray, inputs: np.ndarray, fresh: np.ndarray | None) -> tuple[np.ndarray, list]:
    """States after each step; ``fresh`` marks steps that start a text."""
    gates_in = model["inputs"][inputs]
    states, kept = np.empty((*inputs.shape, WIDTH), np.float32), []
    for t in range(len(inputs)):
        if fresh is not None:
            state = np.where(fresh[t][:, None], np.float32(0), state)
        own = state @ model["state"]
        gates = _sigmoid(gates_in[t, :, : 2 * WIDTH] + own[:, : 2 * WIDTH])
        hold, reset = gates[:, :WIDTH], gates[:, WIDTH:]
        new = np.tanh(gates_in[t, :, 2 * WIDTH :] + reset * own[:, 2 * WIDTH :])
        kept.append((state, hold, reset, own[:, 2 * WIDTH :], new))
        state = new + hold * (state - new)
        states[t] = state
    return states, kept


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _outputs(model: dict, states: np.ndarray, targets: np.ndarray, grads: dict | None) -> tuple[np.ndarray, np.ndarray | None]:
    """The log probability of each target, and with ``grads`` also what the states have to change."""
    group = np.where(targets < FREQUENT, targets // MEMBERS, targets - FREQUENT + CLASSES)
    at = np.arange(len(targets))
    logs = _log_softmax(states @ model["classes"] + model["class_bias"])
    score = logs[at, group].astype(np.float64)
    back = None
    if grads is not None:
        error = np.exp(logs)
        error[at, group] -= 1
        grads["classes"], grads["class_bias"] = states.T @ error, error.sum(axis=0)
        grads["members"], grads["member_bias"] = np.zeros_like(model["members"]), np.zeros_like(model["member_bias"])
        back = error @ model["classes"].T
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(CLASSES + 1))
    for k in range(CLASSES):
        own = order[bounds[k] : bounds[k + 1]]
        if len(own):
            member = targets[own] % MEMBERS
            logs = _log_softmax(states[own] @ model["members"][k] + model["member_bias"][k])
            score[own] += logs[np.arange(len(own)), member]
            if grads is not None:
                error = np.exp(logs)
                error[np.arange(len(own)), member] -= 1
                grads["members"][k], grads["member_bias"][k] = states[own].T @ error, error.sum(axis=0)
                back[own] += error @ model["members"][k].T
    return score, back


def _backward(model: dict, grads: dict, inputs: np.ndarray, fresh: np.ndarray, kept: list, back: np.ndarray) -> None:
    """Adds the gradients of the recurrent part, from the last step to the first."""
    grads["state"] = np.zeros_like(model["state"])
    gates_back = np.empty((*inputs.shape, 3 * WIDTH), np.float32)
    later = np.zeros_like(back[0])
    for t in range(len(inputs) - 1, -1, -1):
        state, hold, reset, own, new = kept[t]
        error = back[t] + later
        to_new = error * (1 - hold) * (1 - new * new)
        to_hold = error * (state - new) * hold * (1 - hold)
        to_reset = to_new * own * reset * (1 - reset)
        gates_back[t] = np.concatenate((to_hold, to_reset, to_new), axis=1)
        own_back = np.concatenate((to_hold, to_reset, to_new * reset), axis=1)
        grads["state"] += state.T @ own_back
        later = np.where(fresh[t][:, None], np.float32(0), error * hold + own_back @ model["state"].T)
    flat = inputs.ravel()
    order = np.argsort(flat, kind="stable")
    symbols, first = np.unique(flat[order], return_index=True)
    grads["inputs"] = np.zeros_like(model["inputs"])
    grads["inputs"][symbols] = np.add.reduceat(gates_back.reshape(-1, 3 * WIDTH)[order], first, axis=0)


def train(model: dict[str, np.ndarray], symbols: np.ndarray, rate: float) -> dict[str, np.ndarray]:
    """One pass over texts laid end to end, each closed by ``END``; returns a new model."""
    model = {k: v.copy() for k, v in model.items()}
    lanes = max(1, min(LANES, len(symbols) // (STEPS * LEAST_WINDOWS)))
    length = -(-len(symbols) // lanes)
    padded = np.full(lanes * length, END, np.int64)
    padded[: len(symbols)] = symbols
    targets = padded.reshape(lanes, length).T
    inputs = np.concatenate(([END], padded[:-1])).reshape(lanes, length).T
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    square = {k: np.zeros_like(v) for k, v in model.items()}
    state = np.zeros((lanes, WIDTH), np.float32)
    for step, first in enumerate(range(0, length, STEPS), 1):
        x, y = inputs[first : first + STEPS], targets[first : first + STEPS]
        fresh = x == END
        states, kept = _forward(model, state, x, fresh)
        grads: dict[str, np.ndarray] = {}
        _, back = _outputs(model, states.reshape(-1, WIDTH), y.ravel(), grads)
        _backward(model, grads, x, fresh, kept, back.reshape(states.shape))
        state = states[-1]
        now = rate * min(1.0, 2 * (1 - first / length) + 0.05) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for k, g in grads.items():  # Adam
            g = g / y.size
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model[k] -= (now * mean[k] / (np.sqrt(square[k]) + 1e-7)).astype(np.float32)
    return model


def log_likelihoods(model: dict[str, np.ndarray], symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The natural log probability of each text, whose symbols end with ``END``.

    Texts run side by side, longest first, with their states carried from window to window.
    """
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], offsets[:-1][order]
    total = np.zeros(len(sizes))
    state = np.zeros((len(sizes), WIDTH), np.float32)
    last = np.full(len(sizes), END)
    done, longest = 0, int(sizes[0]) if len(sizes) else 0
    while done < longest:
        steps = min(STEPS, longest - done)
        active = int(np.searchsorted(-sizes, -done, "left"))
        place = done + np.arange(steps)[:, None]
        within = place < sizes[:active]
        targets = symbols[np.minimum(starts[:active] + place, len(symbols) - 1)]
        inputs = np.concatenate((last[None, :active], targets[:-1]))
        states, _ = _forward(model, state[:active], inputs, None)
        row, column = np.nonzero(within)
        score, _ = _outputs(model, states[row, column], targets[row, column], None)
        total[:active] += np.bincount(column, score, active)
        state, last, done = states[-1], targets[-1], done + steps
    found = np.empty(len(sizes))
    found[order] = total
    return found
