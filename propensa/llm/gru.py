"""A small bidirectional gated recurrent network with attention pooling, in NumPy.

Inputs are whole numbers that stand for words. A word's vector joins a learned
word embedding, the mean of learned embeddings of its letter groups, and given
evidence values. Both directions read the window; attention weighs their states.
Windows lie along the last axis, which keeps every step's arithmetic contiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EVIDENCE = 2  # given values of each word
GROUPS = 1024  # embeddings that letter groups share


@dataclass
class Words:
    """Inputs of distinct words: embedding row (0: unknown), letter groups as one list with ascending owners, evidence."""

    rows: np.ndarray
    groups: np.ndarray
    owner: np.ndarray
    evidence: np.ndarray

    def part(self, chosen: np.ndarray) -> Words:
        """The words with the given ascending numbers."""
        edge = np.searchsorted(self.owner, np.stack((chosen, chosen + 1)))
        sizes = edge[1] - edge[0]
        flat = np.repeat(edge[0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return Words(self.rows[chosen], self.groups[flat], np.repeat(np.arange(len(chosen)), sizes), self.evidence[chosen])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WindowClassifier:
    def __init__(self, vocabulary: int, hidden: int = 8, embedding: int = 4, seed: int = 5):
        rng = np.random.default_rng(seed)
        wide, f = 2 * embedding + EVIDENCE, np.float32
        near = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[-1])).astype(f)
        self.p = {
            "word": np.zeros((vocabulary + 1, embedding), f), "group": near(GROUPS, embedding) / 4,
            "attend": near(2 * hidden), "out": near(2 * hidden), "bias": np.full(1, -2, f),
        }
        for d in "fb":
            self.p |= {f"x{d}": near(3 * hidden, wide), f"h{d}": near(3 * hidden, hidden), f"c{d}": np.zeros(3 * hidden, f)}
        self.hidden = hidden

    def vectors(self, words: Words) -> np.ndarray:
        """Input vector of each distinct word, with a row of zeros at the end for padding."""
        n, size = len(words.rows), self.p["group"].shape[1]
        counts = np.maximum(np.bincount(words.owner, minlength=n), 1)[:, None]
        letters = np.stack([np.bincount(words.owner, self.p["group"][words.groups, k], minlength=n) for k in range(size)], axis=1) / counts
        x = np.concatenate((self.p["word"][words.rows], letters, words.evidence), axis=1)
        return np.concatenate((x, np.zeros((1, x.shape[1])))).astype(np.float32)

    def _read(self, gates: np.ndarray, ids: np.ndarray, there: np.ndarray, d: str, keep: bool) -> tuple[np.ndarray, list]:
        """States of one direction, (step, hidden, window); with ``keep`` also what learning needs."""
        steps, n = ids.shape
        size, recurrent = self.hidden, self.p[f"h{d}"]
        h, states, kept = np.zeros((size, n), np.float32), np.empty((steps, size, n), np.float32), []
        for t in range(steps) if d == "f" else reversed(range(steps)):
            x, u, before = gates.take(ids[t], axis=0).T, recurrent @ h, h
            zr = sigmoid(x[: 2 * size] + u[: 2 * size])
            z, r = zr[:size], zr[size:]
            new = np.tanh(x[2 * size :] + r * u[2 * size :])
            h = before + there[t] * (1 - z) * (new - before)
            states[t] = h
            if keep:
                kept.append((t, before, z, r, new, u[2 * size :]))
        return states, kept

    def forward(self, x: np.ndarray, ids: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Log odds of windows of word numbers, (step, window); the last row of ``x`` is padding."""
        there = (ids < len(x) - 1).astype(np.float32)
        read = [self._read(x @ self.p[f"x{d}"].T + self.p[f"c{d}"], ids, there, d, keep) for d in "fb"]
        states = np.concatenate([s for s, _ in read], axis=1)
        focus = np.where(there > 0, self.p["attend"] @ states, np.float32(-1e9))
        weight = np.exp(focus - focus.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, None] * states).sum(axis=0)
        return self.p["out"] @ pooled + self.p["bias"], (there, states, weight, pooled, [k for _, k in read])

    def gradients(self, words: Words, ids: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        x = self.vectors(words)
        logit, (there, states, weight, pooled, kept) = self.forward(x, ids, keep=True)
        d_logit = ((sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        g = {"out": pooled @ d_logit, "bias": d_logit.sum(keepdims=True)}
        d_pooled = self.p["out"][:, None] * d_logit
        d_weight = (states * d_pooled).sum(axis=1)
        d_focus = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tn,thn->h", d_focus, states)
        d_states = weight[:, None] * d_pooled + d_focus[:, None] * self.p["attend"][:, None]
        d_x, size = np.zeros_like(x), self.hidden
        summed = lambda at, values, like: np.stack([np.bincount(at, v, minlength=len(like)) for v in values.T], axis=1).astype(np.float32)
        for k, d in enumerate("fb"):
            recurrent, g_h = self.p[f"h{d}"], np.zeros_like(self.p[f"h{d}"])
            steps, d_h = np.zeros((*ids.shape, 3 * size), np.float32), np.zeros((size, ids.shape[1]), np.float32)
            for t, before, z, r, new, u in reversed(kept[k]):
                d_h = d_h + d_states[t, k * size : (k + 1) * size]
                d_step = d_h * there[t]
                d_new = d_step * (1 - z) * (1 - new * new)
                d_z = -d_step * (new - before) * z * (1 - z)
                d_r = d_new * u * r * (1 - r)
                d_u = np.concatenate((d_z, d_r, d_new * r))
                g_h += d_u @ before.T
                steps[t] = np.concatenate((d_z, d_r, d_new)).T
                d_h = d_h - d_step * (1 - z) + recurrent.T @ d_u
            flat, steps = ids.ravel(), steps.reshape(-1, 3 * size)
            d_gates = summed(flat, steps, x)
            g |= {f"h{d}": g_h, f"x{d}": d_gates.T @ x, f"c{d}": d_gates.sum(axis=0)}
            d_x += d_gates @ self.p[f"x{d}"]
        size, n = self.p["group"].shape[1], len(words.rows)
        g["word"] = summed(words.rows, d_x[:n, :size], self.p["word"])
        g["word"][0] = 0
        shared = d_x[:n, size : 2 * size] / np.maximum(np.bincount(words.owner, minlength=n), 1)[:, None]
        g["group"] = summed(words.groups, shared[words.owner], self.p["group"])
        return g

    def train(self, words: Words, ids: np.ndarray, labels: np.ndarray, updates: int = 400, batch: int = 256, rate: float = 0.01, decay: float = 3e-3, seed: int = 5) -> None:
        """Adam over random batches of windows, (step, window). Padding is numbered after the last word."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, updates + 1):
            chosen = rng.integers(0, len(labels), min(batch, len(labels)))
            used, local = np.unique(ids[:, chosen], return_inverse=True)
            real = used[used < len(words.rows)]
            # Padding keeps its place after the last word, whether or not the batch has any.
            g = self.gradients(words.part(real), local.reshape(len(ids), -1), labels[chosen])
            pace = rate * min(1, 2 * (1 - (step - 1) / updates)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, v in self.p.items():
                first[k] += 0.1 * (g[k] - first[k])
                second[k] += 0.001 * (g[k] ** 2 - second[k])
                v -= (pace * first[k] / (np.sqrt(second[k]) + 1e-8) + rate * decay * v).astype(np.float32)
