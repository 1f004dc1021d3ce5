"""Small recurrent networks in numpy: forward and backward passes, and the Adam optimiser.

Sequences are arrays (time, sequence, feature). ``mask`` (time, sequence, 1) is 0 past a sequence's end;
there the state stays as it is, so a sequence may also run backwards, with its padding first.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial(rng: np.random.Generator, *shape: int, scale: float | None = None) -> np.ndarray:
    return rng.normal(0, scale or 1 / np.sqrt(shape[0]), shape).astype(np.float32)


class Adam:
    """Updates ``params`` in place."""

    def __init__(self, params: Params, rate: float):
        self.params, self.rate, self.steps = params, rate, 0
        self.means = {k: np.zeros_like(v) for k, v in params.items()}
        self.squares = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: Params) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in grads.items():
            self.means[k] += 0.1 * (g - self.means[k])
            self.squares[k] += 0.001 * (g * g - self.squares[k])
            self.params[k] -= rate * self.means[k] / (np.sqrt(self.squares[k]) + 1e-8)


def bag_means(table: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean of the rows of ``table`` over each run of ``ids``; every run has one id at least."""
    return np.add.reduceat(table[ids], np.cumsum(counts) - counts, axis=0) / counts[:, None].astype(np.float32)


def bag_grads(table: np.ndarray, ids: np.ndarray, counts: np.ndarray, grad: np.ndarray) -> np.ndarray:
    each = np.repeat(grad / counts[:, None], counts, axis=0)
    return np.stack([np.bincount(ids, each[:, k], len(table)) for k in range(table.shape[1])], 1).astype(np.float32)


def gru(x: np.ndarray, mask: np.ndarray, u: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Gated recurrent unit. ``x`` holds the inputs' share of the update gate, reset gate and candidate."""
    size = u.shape[0]
    h = np.zeros((x.shape[1], size), np.float32)
    out, kept = np.empty((*x.shape[:2], size), np.float32), []
    for t in range(len(x)):
        r = h @ u
        gates = sigmoid(x[t, :, : 2 * size] + r[:, : 2 * size])
        z, s = gates[:, :size], gates[:, size:]
        n = np.tanh(x[t, :, 2 * size :] + s * r[:, 2 * size :])
        new = n + z * (h - n)
        if keep:
            kept.append((h, z, s, n, r[:, 2 * size :]))
        h = h + mask[t] * (new - h)
        out[t] = h
    return out, kept


def gru_back(grad: np.ndarray, mask: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``x`` and ``u`` from those of the outputs."""
    dx, du = np.empty((*grad.shape[:2], u.shape[1]), np.float32), np.zeros_like(u)
    dh = np.zeros_like(grad[0])
    for t in reversed(range(len(grad))):
        dh = dh + grad[t]
        h, z, s, n, rn = kept[t]
        d = dh * mask[t]
        dn = d * (1 - z) * (1 - n * n)
        dz = d * (h - n) * z * (1 - z)
        ds = dn * rn * s * (1 - s)
        dx[t] = np.concatenate([dz, ds, dn], 1)
        dr = np.concatenate([dz, ds, dn * s], 1)
        du += h.T @ dr
        dh = dh * (1 - mask[t]) + d * z + dr @ u.T
    return dx, du


def lstm(x: np.ndarray, mask: np.ndarray, u: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Long short-term memory. ``x`` holds the inputs' share of the input, forget and output gates and the candidate."""
    size = u.shape[0]
    h = c = np.zeros((x.shape[1], size), np.float32)
    out, kept = np.empty((*x.shape[:2], size), np.float32), []
    for t in range(len(x)):
        a = x[t] + h @ u
        gates, g = sigmoid(a[:, : 3 * size]), np.tanh(a[:, 3 * size :])
        i, f, o = np.split(gates, 3, 1)
        new = f * c + i * g
        squashed = np.tanh(new)
        if keep:
            kept.append((h, c, gates, g, squashed))
        h = h + mask[t] * (o * squashed - h)
        c = c + mask[t] * (new - c)
        out[t] = h
    return out, kept


def lstm_back(grad: np.ndarray, mask: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``x`` and ``u`` from those of the outputs."""
    dx, du = np.empty((*grad.shape[:2], u.shape[1]), np.float32), np.zeros_like(u)
    dh = dc = np.zeros_like(grad[0])
    for t in reversed(range(len(grad))):
        dh = dh + grad[t]
        h, c, gates, g, squashed = kept[t]
        i, f, o = np.split(gates, 3, 1)
        d = dh * mask[t]
        dnew = dc * mask[t] + d * o * (1 - squashed * squashed)
        dgates = np.concatenate([dnew * g, dnew * c, d * squashed], 1) * gates * (1 - gates)
        dx[t] = np.concatenate([dgates, dnew * i * (1 - g * g)], 1)
        du += h.T @ dx[t]
        dh = dh * (1 - mask[t]) + dx[t] @ u.T
        dc = dc * (1 - mask[t]) + dnew * f
    return dx, du
