"""A bidirectional LSTM over characters with a CRF on top, in numpy.

Labels are 0 for no span and, for kind ``k``, ``2 * k + 1`` at its first
character and ``2 * k + 2`` at the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

#: Characters told apart: ASCII, other letters, everything else, and the padding of short windows.
OTHER_LETTER, OTHER, PADDING = 128, 129, 130
N_CHARS = 131
#: Log weight of a transition that would begin a span in its middle.
NEVER = -1e4


def encode(text: str) -> np.ndarray:
    """A class number per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(points < 128, points, OTHER).astype(np.int64)
    for i in np.flatnonzero(points >= 128):
        if text[i].isalpha():
            codes[i] = OTHER_LETTER
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanTagger:
    """Weights of both directions are stacked: the second one reads the window backwards."""

    def __init__(self, n_kinds: int, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden, self.n_labels = hidden, 2 * n_kinds + 1

        def drawn(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / math.sqrt(shape[-2])).astype(np.float32)

        self.weights = {
            "chars": drawn(2, N_CHARS, 4 * hidden) * 4, "back": drawn(2, hidden, 4 * hidden),
            "bias": np.zeros((2, 1, 4 * hidden), np.float32),
            "out": drawn(2 * hidden, self.n_labels), "out_bias": np.zeros(self.n_labels, np.float32),
            "moves": np.zeros((self.n_labels, self.n_labels), np.float32)}
        self.weights["bias"][..., hidden:2 * hidden] = 1  # remember at first
        before, after = np.indices((self.n_labels, self.n_labels))
        inside = (after > 0) & (after % 2 == 0)
        self.barred = np.where(inside & (before != after) & (before != after - 1), NEVER, 0).astype(np.float32)

    def _states(self, codes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Per step: previous state and cell, gates, cell and its tanh; all of shape (2, windows, ...)."""
        w, n = self.weights, self.hidden
        both = np.stack([codes, codes[:, ::-1]])
        state = cell = np.zeros((2, len(codes), n), np.float32)
        steps = []
        for t in range(codes.shape[1]):
            x = np.stack([w["chars"][0][both[0, :, t]], w["chars"][1][both[1, :, t]]])
            x += state @ w["back"] + w["bias"]
            gates = _sigmoid(x)
            gates[..., 3 * n:] = np.tanh(x[..., 3 * n:])
            new = gates[..., n:2 * n] * cell + gates[..., :n] * gates[..., 3 * n:]
            bent = np.tanh(new)
            steps.append((state, cell, gates, bent))
            state, cell = gates[..., 2 * n:3 * n] * bent, new
        steps.append((state, cell))
        return steps

    def _outputs(self, steps: list[tuple[np.ndarray, ...]]) -> np.ndarray:
        states = np.stack([s[0] for s in steps[1:]], axis=2)  # (2, windows, steps, hidden)
        return np.concatenate([states[0], states[1][:, ::-1]], axis=2)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Label scores of every character of the windows ``codes``."""
        return self._outputs(self._states(codes)) @ self.weights["out"] + self.weights["out_bias"]

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence of labels for the ``scores`` of one stretch of text."""
        moves = self.weights["moves"] + self.barred
        best = scores[0] + self.barred[0]
        came = np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            paths = best[:, None] + moves
            came[t] = paths.argmax(axis=0)
            best = paths.max(axis=0) + scores[t]
        labels = np.zeros(len(scores), np.int8)
        labels[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            labels[t - 1] = came[t, labels[t]]
        return labels

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected labels and transitions under the CRF."""
        moves = self.weights["moves"] + self.barred
        n = scores.shape[1]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + self.barred[0]
        for t in range(1, n):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(n - 2, -1, -1):
            behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None]
                       - total[..., None])
        return np.exp(ahead + behind - total), pairs.sum(axis=(0, 1))

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood per window."""
        w, n, m = self.weights, self.hidden, len(codes)
        steps = self._states(codes)
        outputs = self._outputs(steps)
        scores = outputs @ w["out"] + w["out_bias"]
        off, moved = self._marginals(scores)
        off[np.arange(m)[:, None], np.arange(codes.shape[1]), labels] -= 1
        np.subtract.at(moved, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        off = (off / m).astype(np.float32)
        found = {"out": np.tensordot(outputs, off, ([0, 1], [0, 1])), "out_bias": off.sum(axis=(0, 1)),
                 "moves": moved / m, "back": np.zeros_like(w["back"])}
        wanted = off @ w["out"].T
        wanted = np.stack([wanted[..., :n], wanted[:, ::-1, n:]])
        changes = np.empty((2, m, codes.shape[1], 4 * n), np.float32)
        d_state = d_cell = np.zeros((2, m, n), np.float32)
        for t in range(codes.shape[1] - 1, -1, -1):
            state, cell, gates, bent = steps[t]
            take, keep, show, new = (gates[..., i * n:(i + 1) * n] for i in range(4))
            d_state = d_state + wanted[:, :, t]
            d_cell = d_cell + d_state * show * (1 - bent * bent)
            d = np.concatenate([d_cell * new * take * (1 - take), d_cell * cell * keep * (1 - keep),
                                d_state * bent * show * (1 - show), d_cell * take * (1 - new * new)], axis=2)
            changes[:, :, t] = d
            found["back"] += state.transpose(0, 2, 1) @ d
            d_state = d @ w["back"].transpose(0, 2, 1)
            d_cell = d_cell * keep
        found["bias"] = changes.sum(axis=(1, 2))[:, None]
        read = np.zeros((2, codes.size, N_CHARS), np.float32)
        read[0, np.arange(codes.size), codes.ravel()] = 1
        read[1, np.arange(codes.size), codes[:, ::-1].ravel()] = 1
        found["chars"] = read.transpose(0, 2, 1) @ changes.reshape(2, codes.size, 4 * n)
        return found

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 64,
            rate: float = 0.01, seed: int = 1) -> SpanTagger:
        """Train with Adam on windows of characters and their labels."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            drawn = rng.integers(0, len(codes), batch)
            slower = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(codes[drawn], labels[drawn]).items():
                g = np.clip(g, -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                change = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
                self.weights[k] = (self.weights[k] - slower * change).astype(np.float32)
        return self


def spans_of(labels: Sequence[int]) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the labelled spans."""
    spans, start = [], -1
    for i, label in enumerate([*labels, 0]):
        if start >= 0 and (label == 0 or label % 2):
            spans.append(((int(labels[start]) - 1) // 2, start, i))
            start = -1
        if label % 2:
            start = i
    return spans
