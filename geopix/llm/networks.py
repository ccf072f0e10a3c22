"""Small recurrent networks in numpy: gated units in both directions, and a CRF.

Arrays are laid out as (time, features, batch), so every step works on long
contiguous rows.  Gates are linear between 0 and 1, states between -1 and 1,
which keeps whole corpora affordable on plain CPUs.  Each layer's ``backward`` takes the
gradient of its output and returns the gradients of its parameters.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def _open(gate: np.ndarray) -> np.ndarray:
    """Slope of a gate, from its value."""
    return (gate > 0) & (gate < 1)


class Adam:
    """The Adam optimiser over a dictionary of arrays, changed in place."""

    def __init__(self, parameters: Parameters, rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.means = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in parameters.items()}

    def step(self, gradients: Parameters) -> None:
        self.steps += 1
        for k, g in gradients.items():
            first, second = self.means[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            scale = np.sqrt(second / (1 - 0.99**self.steps)) + 1e-6
            self.parameters[k] -= self.rate * first / (1 - 0.9**self.steps) / scale


def gru_parameters(rng: np.random.Generator, inputs: int, hidden: int) -> Parameters:
    bias = np.repeat([0.5, 0.0], [2 * hidden, hidden])[:, None]
    return {
        "w": rng.normal(0, 0.2, (3 * hidden, inputs)).astype(np.float32),
        "u": rng.normal(0, 0.1, (3 * hidden, hidden)).astype(np.float32),
        "b": bias.astype(np.float32),
    }


def gru_forward(p: Parameters, x: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of a gated recurrent unit for inputs (time, inputs, batch); they stay 0 where ``mask`` is 0."""
    hidden = p["u"].shape[1]
    h = np.zeros((hidden, x.shape[2]), np.float32)
    out = np.empty((len(x), hidden, x.shape[2]), np.float32)
    projected = p["w"] @ x + p["b"]
    for t in range(len(x)):
        recurrent = p["u"] @ h
        gates = np.clip(projected[t, : 2 * hidden] + recurrent[: 2 * hidden], 0, 1)
        update, reset = gates[:hidden], gates[hidden:]
        new = np.clip(projected[t, 2 * hidden :] + reset * recurrent[2 * hidden :], -1, 1)
        if trace is not None:
            trace.append((h, gates, new, recurrent[2 * hidden :]))
        h = (new + update * (h - new)) * mask[t]
        out[t] = h
    return out


def gru_backward(p: Parameters, x: np.ndarray, mask: np.ndarray, trace: list, grad: np.ndarray) -> Parameters:
    hidden = p["u"].shape[1]
    found = {k: np.zeros_like(v) for k, v in p.items()}
    carried = np.zeros_like(grad[0])
    for t in range(len(x) - 1, -1, -1):
        before, gates, new, recurrent = trace[t]
        update, reset = gates[:hidden], gates[hidden:]
        dh = (grad[t] + carried) * mask[t]
        dnew = dh * (1 - update) * (np.abs(new) < 1)
        dgates = np.concatenate([dh * (before - new), dnew * recurrent]) * _open(gates)
        through = np.concatenate([dgates, dnew * reset])
        inner = np.concatenate([dgates, dnew])
        found["w"] += inner @ x[t].T
        found["b"] += inner.sum(axis=1, keepdims=True)
        found["u"] += through @ before.T
        carried = dh * update + p["u"].T @ through
    return found


def lstm_parameters(rng: np.random.Generator, symbols: int, hidden: int) -> Parameters:
    """Gates are input, forget, output, candidate; every symbol has its own input weights."""
    table = rng.normal(0, 0.2, (4 * hidden, symbols)).astype(np.float32)
    table[: 3 * hidden] += 0.5
    return {"w": table, "u": rng.normal(0, 0.1, (4 * hidden, hidden)).astype(np.float32)}


def lstm_forward(p: Parameters, symbols: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (time, hidden, batch) of a long short-term memory over symbols (time, batch)."""
    hidden = p["u"].shape[1]
    h = np.zeros((hidden, symbols.shape[1]), np.float32)
    c = np.zeros_like(h)
    out = np.empty((len(symbols), *h.shape), np.float32)
    z, recurrent = np.empty((2, 4 * hidden, symbols.shape[1]), np.float32)
    gates, candidate = z[: 3 * hidden], z[3 * hidden :]
    for t in range(len(symbols)):
        np.take(p["w"], symbols[t], axis=1, out=z, mode="clip")
        z += np.matmul(p["u"], h, out=recurrent)
        np.clip(gates, 0, 1, out=gates)
        np.clip(candidate, -1, 1, out=candidate)
        if trace is not None:
            trace.append((h, c.copy(), gates.copy(), candidate.copy()))
        c *= gates[hidden : 2 * hidden]
        c += gates[:hidden] * candidate
        h = np.multiply(gates[2 * hidden :], np.clip(c, -1, 1), out=out[t])
    return out


def lstm_backward(p: Parameters, symbols: np.ndarray, trace: list, grad: np.ndarray) -> Parameters:
    hidden = p["u"].shape[1]
    found = {k: np.zeros_like(v) for k, v in p.items()}
    chosen = np.eye(p["w"].shape[1], dtype=np.float32)
    dh_next, dc = np.zeros_like(grad[0]), np.zeros_like(grad[0])
    for t in range(len(symbols) - 1, -1, -1):
        before, memory, gates, candidate = trace[t]
        take, keep, give = gates[:hidden], gates[hidden : 2 * hidden], gates[2 * hidden :]
        c = keep * memory + take * candidate
        dh = grad[t] + dh_next
        dc = dc + dh * give * (np.abs(c) < 1)
        dz = np.concatenate([
            np.concatenate([dc * candidate, dc * memory, dh * np.clip(c, -1, 1)]) * _open(gates),
            dc * take * (np.abs(candidate) < 1),
        ])
        found["u"] += dz @ before.T
        found["w"] += dz @ chosen[symbols[t]]
        dh_next, dc = p["u"].T @ dz, dc * keep
    return found


def crf_loss(scores: np.ndarray, moves: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Negative log-likelihood of label sequences, and its gradients by ``scores`` and ``moves``.

    ``scores`` is (time, labels, batch), ``moves[i, j]`` the score of going from
    label i to j, ``labels`` (time, batch).
    """
    steps, kinds, batch = scores.shape

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))

    ahead, behind = np.empty(scores.shape), np.zeros(scores.shape)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + total(ahead[t - 1][:, None] + moves[:, :, None], 0)
    for t in range(steps - 2, -1, -1):
        behind[t] = total(moves[:, :, None] + (scores[t + 1] + behind[t + 1])[None], 1)
    norm = total(ahead[-1], 0)
    dscores = np.exp(ahead + behind - norm)
    dmoves = np.exp(
        ahead[:-1, :, None] + moves[:, :, None] + (scores[1:] + behind[1:])[:, None] - norm
    ).sum(axis=(0, 3))
    own = np.arange(batch)
    gold = -norm.copy()
    for t in range(steps):
        gold += scores[t, labels[t], own]
        dscores[t, labels[t], own] -= 1
        if t:
            gold += moves[labels[t - 1], labels[t]]
            np.add.at(dmoves, (labels[t - 1], labels[t]), -1)
    return -gold.mean(), (dscores / batch).astype(np.float32), (dmoves / batch).astype(np.float32)


def crf_decode(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best label sequence (time, batch) for ``scores`` (time, labels, batch)."""
    best = np.empty_like(scores)
    best[0] = scores[0]
    for t in range(1, len(scores)):
        for label in range(scores.shape[1]):
            np.max(best[t - 1] + moves[:, label, None], axis=0, out=best[t, label])
        best[t] += scores[t]
    labels = np.empty((len(scores), scores.shape[2]), np.int8)
    labels[-1] = best[-1].argmax(axis=0)
    for t in range(len(scores) - 2, -1, -1):
        labels[t] = (best[t] + np.take(moves, labels[t + 1], axis=1)).argmax(axis=0)
    return labels
