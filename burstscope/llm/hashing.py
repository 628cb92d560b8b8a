"""Stable 64-bit hashes of the words of a text, computed on whole arrays."""

from __future__ import annotations

import numpy as np

U = np.uint64
STEP = U(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 (a splitmix64 step)."""
    x = x + STEP
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_BYTE = mix(np.arange(256, dtype=U))
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_POWERS = {True: np.ones(1, U), False: np.ones(1, U)}


def _powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base or of its inverse; they grow with the longest text."""
    if len(_POWERS[inverse]) < n:
        base = pow(_BASE, -1, 2 ** 64) if inverse else _BASE
        steps = np.full(max(n, 1 << 16), base, U)
        steps[0] = 1
        _POWERS[inverse] = np.multiply.accumulate(steps)
    return _POWERS[inverse][:n]


def word_hashes(text: str) -> np.ndarray:
    """A hash per word, in order; words are separated by space, tab, LF, VT, FF and CR."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(0, U)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _IS_SPACE[data], [True]))))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_BYTE[data] * _powers(len(data)), out=sums[1:])
    # Shifted back to the start of the word, equal words hash alike wherever they stand.
    return mix((sums[ends] - sums[starts]) * _powers(len(data), inverse=True)[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; one for all words of a shorter text, none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, U)
    for k in range(size):
        total = total * U(_BASE) + words[k:len(words) - size + 1 + k]
    return mix(total)
