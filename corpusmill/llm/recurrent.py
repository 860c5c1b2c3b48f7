"""A small bidirectional gated recurrent network with attention pooling, in numpy.

A window of words is read in both directions; attention weighs the states, and
their weighted sum gives one probability. Inputs are word vectors next to
vectors made from each word's characters.
"""

from __future__ import annotations

import numpy as np

WORD, CHAR, HIDDEN = 8, 8, 12
CHAR_ROWS = 4096


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_parameters(evidence: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    """``evidence``: what the first component of each known word's vector starts from; row 0 is the unknown word."""
    rng = np.random.default_rng(seed)
    make = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    p = {"words": make(len(evidence), WORD) * 0.1, "chars": make(CHAR_ROWS, CHAR) * 0.1, "look": make(2 * HIDDEN), "out": make(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    p["words"][:, 0] = evidence
    for d in ("ahead", "back"):
        p |= {f"{d}_in": make(WORD + CHAR, 3 * HIDDEN), f"{d}_state": make(HIDDEN, 3 * HIDDEN), f"{d}_bias": np.zeros(3 * HIDDEN, np.float32)}
    return p


def char_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of all words in a row, and where each word's begin."""
    raw = [f"<{w}>\0".encode() for w in words]
    data = np.frombuffer(b"".join(raw) + b"\0\0", np.uint8).astype(np.int64)
    codes = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 2654435761 % 2**32 >> 20
    return codes, np.cumsum([0, *map(len, raw)])[:-1]


def word_inputs(p: dict, known: np.ndarray, codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One input row per word: its own vector and the mean vector of its trigrams."""
    sizes = np.diff(np.append(begins, len(codes)))
    chars = np.add.reduceat(p["chars"][codes], begins, axis=0) / sizes[:, None]
    return np.concatenate([p["words"][known], chars], axis=1, dtype=np.float32)


def _read(p: dict, direction: str, gates: np.ndarray, windows: np.ndarray, there: np.ndarray | None, keep: list | None) -> np.ndarray:
    """States of each step. gates: the input part of each distinct word's gates; there: which steps hold a word (None: all)."""
    n, steps = windows.shape
    h, states, u = np.zeros((n, HIDDEN), np.float32), np.empty((steps, n, HIDDEN), np.float32), p[f"{direction}_state"]
    for t in range(steps) if direction == "ahead" else range(steps - 1, -1, -1):
        x, s = gates[windows[:, t]], h @ u
        zr = _sigmoid(x[:, : 2 * HIDDEN] + s[:, : 2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        c = np.tanh(x[:, 2 * HIDDEN :] + r * s[:, 2 * HIDDEN :])
        new = c + z * (h - c)
        if there is not None:
            new = np.where(there[:, t, None], new, h)
        if keep is not None:
            keep.append((t, h, z, r, c, s[:, 2 * HIDDEN :]))
        h = states[t] = new
    return states


def forward(p: dict, inputs: np.ndarray, windows: np.ndarray, there: np.ndarray | None, keep: dict | None = None) -> np.ndarray:
    """Probability of each window, whose cells are rows of ``inputs``."""
    states = []
    for d in ("ahead", "back"):
        steps = None if keep is None else keep.setdefault(d, [])
        states.append(_read(p, d, inputs @ p[f"{d}_in"] + p[f"{d}_bias"], windows, there, steps))
    h = np.concatenate(states, axis=2)
    look = h @ p["look"]
    if there is not None:
        look = np.where(there.T, look, -1e9)
    a = np.exp(look - look.max(axis=0))
    a /= a.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", a, h)
    if keep is not None:
        keep |= {"h": h, "a": a, "pooled": pooled}
    return _sigmoid(pooled @ p["out"] + p["bias"])


def gradients(p: dict, known, codes, begins, windows, there, target) -> tuple[dict, float]:
    """Of the mean cross entropy over the windows."""
    inputs, keep = word_inputs(p, known, codes, begins), {}
    y = forward(p, inputs, windows, there, keep)
    n, h, a = len(y), keep["h"], keep["a"]
    g = {k: np.zeros_like(v) for k, v in p.items()}
    dy = ((y - target) / n).astype(np.float32)
    g["out"], g["bias"] = keep["pooled"].T @ dy, dy.sum(keepdims=True)
    dpooled = dy[:, None] * p["out"]
    dlook = a * (np.einsum("tnh,nh->tn", h, dpooled) - np.einsum("nh,nh->n", keep["pooled"], dpooled))
    dh = a[:, :, None] * dpooled + dlook[:, :, None] * p["look"]
    g["look"] = np.einsum("tn,tnh->h", dlook, h)
    dinputs = np.zeros_like(inputs)
    for i, d in enumerate(("ahead", "back")):
        own, later = dh[:, :, i * HIDDEN : (i + 1) * HIDDEN], np.zeros((n, HIDDEN), np.float32)
        dgates = np.zeros((len(inputs), 3 * HIDDEN), np.float32)
        for t, before, z, r, c, s in reversed(keep[d]):
            total = own[t] + later
            live = total if there is None else np.where(there[:, t, None], total, 0)
            dc = live * (1 - z) * (1 - c * c)
            dz, dr = live * (before - c) * z * (1 - z), dc * s * r * (1 - r)
            dstate = np.concatenate([dz, dr, dc * r], axis=1)
            g[f"{d}_state"] += before.T @ dstate
            later = live * z + dstate @ p[f"{d}_state"].T + (total - live)
            np.add.at(dgates, windows[:, t], np.concatenate([dz, dr, dc], axis=1))
        g[f"{d}_in"], g[f"{d}_bias"] = inputs.T @ dgates, dgates.sum(axis=0)
        dinputs += dgates @ p[f"{d}_in"].T
    np.add.at(g["words"], known, dinputs[:, :WORD])
    sizes = np.diff(np.append(begins, len(codes)))
    np.add.at(g["chars"], codes, np.repeat(dinputs[:, WORD:] / sizes[:, None], sizes, axis=0))
    loss = -np.mean(np.log(np.where(target > 0.5, y, 1 - y) + 1e-9))
    return g, float(loss)


class Adam:
    def __init__(self, p: dict, rate: float = 0.01):
        self.p, self.rate, self.t = p, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in p.items()}
        self.v = {k: np.zeros_like(v) for k, v in p.items()}

    def step(self, g: dict) -> None:
        self.t += 1
        for k, d in g.items():
            self.m[k] += 0.1 * (d - self.m[k])
            self.v[k] += 0.001 * (d * d - self.v[k])
            self.p[k] -= self.rate * (self.m[k] / (1 - 0.9**self.t)) / (np.sqrt(self.v[k] / (1 - 0.999**self.t)) + 1e-8)
