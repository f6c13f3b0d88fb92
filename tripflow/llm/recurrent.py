"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are (time, sequence, feature) arrays with a mask of the steps that exist.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def initial(inputs: int, hidden: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    out = {"attention": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}
    for side in ("forward", "backward"):
        out |= {f"{side}.x": draw(inputs, 3 * hidden), f"{side}.h": draw(hidden, 3 * hidden), f"{side}.b": np.zeros(3 * hidden, np.float32), f"{side}.c": np.zeros(hidden, np.float32)}
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _run(w: Weights, side: str, x: np.ndarray, mask: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """The states after each step, and what learning needs of the steps."""
    size = len(w[f"{side}.c"])
    from_x = x @ w[f"{side}.x"] + w[f"{side}.b"]
    h = np.zeros((x.shape[1], size), np.float32)
    states, steps = np.empty((*x.shape[:2], size), np.float32), []
    for t in range(len(x)) if side == "forward" else reversed(range(len(x))):
        from_h = h @ w[f"{side}.h"]
        gates = _sigmoid(from_x[t, :, : 2 * size] + from_h[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        inner = from_h[:, 2 * size :] + w[f"{side}.c"]
        new = np.tanh(from_x[t, :, 2 * size :] + reset * inner)
        after = h + mask[t] * (1 - update) * (new - h)
        if keep:
            steps.append((t, h, update, reset, inner, new))
        states[t] = h = after
    return states, steps


def _pool(w: Weights, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scores = np.where(mask[..., 0] > 0, states @ w["attention"], -1e9)
    share = np.exp(scores - scores.max(axis=0)) * mask[..., 0]
    share /= np.maximum(share.sum(axis=0), 1e-9)
    return share, np.einsum("tn,tnh->nh", share, states)


def logits(w: Weights, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    states = np.concatenate([_run(w, side, x, mask, False)[0] for side in ("forward", "backward")], axis=2)
    return _pool(w, states, mask)[1] @ w["out"] + w["bias"]


def gradients(w: Weights, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """The mean log loss and its gradient."""
    runs = {side: _run(w, side, x, mask, True) for side in ("forward", "backward")}
    states = np.concatenate([runs["forward"][0], runs["backward"][0]], axis=2)
    share, pooled = _pool(w, states, mask)
    logit = pooled @ w["out"] + w["bias"]
    error = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
    loss = float(np.mean(np.logaddexp(0, logit) - labels * logit))
    grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * w["out"]
    to_share = np.einsum("nh,tnh->tn", to_pooled, states)
    to_scores = share * (to_share - (share * to_share).sum(axis=0))
    grads["attention"] = np.einsum("tn,tnh->h", to_scores, states)
    to_states = share[..., None] * to_pooled + to_scores[..., None] * w["attention"]
    size = len(w["forward.c"])
    for i, side in enumerate(("forward", "backward")):
        own = to_states[..., i * size : (i + 1) * size]
        to_x = np.zeros((*x.shape[:2], 3 * size), np.float32)
        to_recurrent, to_c, to_h = np.zeros_like(w[f"{side}.h"]), np.zeros_like(w[f"{side}.c"]), np.zeros_like(own[0])
        for t, h, update, reset, inner, new in reversed(runs[side][1]):
            up = own[t] + to_h
            moved = up * mask[t]
            to_new = moved * (1 - update) * (1 - new * new)
            to_update = moved * (h - new) * update * (1 - update)
            to_reset = to_new * inner * reset * (1 - reset)
            to_x[t] = np.concatenate([to_update, to_reset, to_new], axis=1)
            back = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            to_recurrent += h.T @ back
            to_c += (to_new * reset).sum(axis=0)
            to_h = up - moved * (1 - update) + back @ w[f"{side}.h"].T
        grads |= {f"{side}.x": np.einsum("tnd,tnh->dh", x, to_x), f"{side}.b": to_x.sum(axis=(0, 1)), f"{side}.h": to_recurrent, f"{side}.c": to_c}
    return loss, grads


def train(x: np.ndarray, mask: np.ndarray, labels: np.ndarray, hidden: int, steps: int, batch: int = 128, rate: float = 0.01, seed: int = 0) -> Weights:
    """Fit the network to sequences (second axis) by ``steps`` steps of Adam, in as many passes as they take."""
    w, rng = initial(x.shape[2], hidden, seed), np.random.default_rng(seed)
    means, squares = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    while step < steps:
        order = rng.permutation(x.shape[1])
        for first in range(0, len(order), batch)[: steps - step]:
            part = order[first : first + batch]
            step += 1
            for k, g in gradients(w, x[:, part], mask[:, part], labels[part])[1].items():
                means[k] += 0.1 * (g - means[k])
                squares[k] += 0.001 * (g * g - squares[k])
                w[k] = w[k] - np.float32(rate) * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in w.items()}
