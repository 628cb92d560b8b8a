"""Passages that repeat with a period, found by block convolution, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from burstscope.session import ship_package

U = np.uint64
#: A prime of the form 15 * 2**27 + 1, so transforms of up to 2**27 values exist; 31 generates its residues.
PRIME = 15 * 2 ** 27 + 1
GENERATOR = 31
_P = U(PRIME)
#: A run holds its period at least so often and has at least so many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Values transformed together, to bound memory.
TOGETHER = 1 << 20


@lru_cache(maxsize=64)
def _roots(n: int, inverse: bool) -> np.ndarray:
    """The first ``n / 2`` powers of a root of unity of order ``n``."""
    root = pow(GENERATOR, (PRIME - 1) // n * (-1 if inverse else 1), PRIME)
    powers = np.ones(max(1, n // 2), U)
    done = 1
    while done < len(powers):
        more = min(done, len(powers) - done)
        powers[done:done + more] = powers[:more] * U(pow(root, done, PRIME)) % _P
        done += more
    return powers


def forward(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, whose length is a power of two; results in bit-reversed order."""
    rows, n = x.shape
    size = n
    while size > 1:
        parts = x.reshape(rows, n // size, 2, size // 2)
        a, b = parts[:, :, 0], parts[:, :, 1]
        x = np.stack([(a + b) % _P, (a + _P - b) % _P * _roots(size, False) % _P], axis=2).reshape(rows, n)
        size //= 2
    return x


def backward(x: np.ndarray) -> np.ndarray:
    """The inverse of ``forward``."""
    rows, n = x.shape
    size = 2
    while size <= n:
        parts = x.reshape(rows, n // size, 2, size // 2)
        a, b = parts[:, :, 0], parts[:, :, 1] * _roots(size, True) % _P
        x = np.stack([(a + b) % _P, (a + _P - b) % _P], axis=2).reshape(rows, n)
        size *= 2
    return x * U(pow(n, -1, PRIME)) % _P


def matching_shifts(values: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block and a shift of ``size`` to ``2 * size - 1`` at which it occurs again.

    Block ``j`` holds the values from ``j * size``.  The squared differences to
    each place of the following window add up to the block's and the window's
    squares less twice their correlation, which the transform gives for all
    shifts at once.  Sums are exact modulo ``PRIME``: a block that occurs again
    is never missed, and one that doesn't is reported once in two billion cases.
    """
    padded = np.concatenate([values, np.zeros(3 * size, U)])
    squares = np.concatenate([np.zeros(1, U), np.cumsum(padded * padded % _P)])
    found: list[np.ndarray] = []
    shifts: list[np.ndarray] = []
    step = max(1, TOGETHER // (2 * size))
    for at in range(0, len(blocks), step):
        starts = blocks[at:at + step, None] * size
        turned = np.zeros((len(starts), 2 * size), U)
        turned[:, -np.arange(size)] = padded[starts + np.arange(size)]
        windows = padded[starts + size + np.arange(2 * size)]
        products = backward(forward(turned) * forward(windows) % _P)[:, :size]
        places = starts + size + np.arange(size)
        both = squares[starts + size] - squares[starts] + squares[places + size] - squares[places]
        row, shift = np.nonzero(both % _P == products * U(2) % _P)
        found.append(blocks[at + row]), shifts.append(shift + size)
    return (np.concatenate(found), np.concatenate(shifts)) if found else (blocks, blocks)


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each text, a list of word numbers.

    A run is a longest stretch of words with a smallest period that fits into
    it ``LEAST_REPEATS`` times.  Texts are laid end to end with a word of its
    own between them.  At each scale, a run with a period between one and two
    blocks holds a whole block that occurs again one period later.  Only blocks
    whose every word returns that soon are looked for.  Blocks found in a row
    at the same distance seed one stretch, which is then compared word by word.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes) - 1
    words = np.concatenate([np.append(t, 0) for t in texts]).astype(np.int64)
    words[ends] = words.max(initial=0) + 1 + np.arange(len(texts))
    order = np.argsort(words, kind="stable")
    again = words[order][1:] == words[order][:-1]
    reach = np.full(len(words), np.iinfo(np.int64).max)  # words until the same one returns
    reach[order[:-1][again]] = np.diff(order)[again]
    # spread over all residues, so that different blocks rarely add up to the same
    values = np.random.default_rng(7).permutation(int(words.max()) + 1)[words].astype(U) * U(48_271) % _P

    runs: dict[tuple[int, int], int] = {}
    size = 1
    while LEAST_REPEATS * size < sizes.max():
        if size > 1:
            reach = reach[:len(reach) // 2 * 2].reshape(-1, 2).max(axis=1)
        blocks, shifts = matching_shifts(values, np.flatnonzero(reach < 2 * size), size)
        for first, last, shift in _stretches(blocks, shifts, size, runs):
            end = ends[np.searchsorted(ends, first * size)]
            start = end + 1 - sizes[np.searchsorted(ends, first * size)]
            low, high = max(start, (first - 1) * size), min(end - shift, (last + 2) * size)
            if high <= low:
                continue
            same = np.concatenate(([False], words[low:high] == words[low + shift:high + shift], [False]))
            edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
            for a, b in edges[np.diff(edges)[:, 0] >= max((LEAST_REPEATS - 1) * shift, LEAST_WORDS - shift)]:
                runs.setdefault((int(low + a), int(low + b + shift)), int(shift))
        size *= 2

    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in sorted(runs.items()):
        text = int(np.searchsorted(ends, start))
        found[text].append((start - int(ends[text] + 1 - sizes[text]), end - start, period))
    return [sorted(f, key=lambda r: (r[0], r[2])) for f in found]


def _stretches(blocks: np.ndarray, shifts: np.ndarray, size: int,
               runs: dict[tuple[int, int], int]) -> list[tuple[int, int, int]]:
    """``(first block, last block, shift)`` of blocks in a row that may belong to a new run.

    Stretches too short for a run are left out, and so are those inside a
    known run, where the shift is a multiple of its period.  Two runs with
    periods under ``size`` can't share so many words, so one known run at most
    holds a stretch.
    """
    if not len(blocks):
        return []
    order = np.lexsort((blocks, shifts))
    blocks, shifts = blocks[order], shifts[order]
    breaks = np.flatnonzero((np.diff(blocks) != 1) | (np.diff(shifts) != 0)) + 1
    first, last = blocks[np.append(0, breaks)], blocks[np.append(breaks - 1, len(blocks) - 1)]
    shift = shifts[np.append(0, breaks)]
    # up to a block less one word may be added on each side
    new = (last - first + 3) * size > (LEAST_REPEATS - 1) * shift
    if runs:
        known = np.array(sorted(runs))
        furthest = np.maximum.accumulate(known[:, 1])
        before = np.searchsorted(known[:, 0], first * size, side="right") - 1
        new &= (before < 0) | (furthest[before] < (last + 1) * size + shift)
    return list(zip(first[new].tolist(), last[new].tolist(), shift[new].tolist()))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _numbered_words(texts: list[list[bytes]]) -> list[np.ndarray]:
    numbers: dict[bytes, int] = {}
    return [np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64) for words in texts]


def find_periodic_runs(docs: DataFrame, words_together: int = 200_000) -> DataFrame:
    """Runs of every whole text: ``doc_id``, ``runs`` (start, length and period in words) and ``collapsed``.

    Words are separated by space, tab, LF, VT, FF and CR.  ``runs`` is sorted
    by start and period; ``collapsed`` is the text with one period of each run,
    joined by single spaces.  Null, empty and blank texts have no runs and
    collapse to the empty text.  Repeated rows are searched each; other columns
    are ignored.  Texts are searched together up to ``words_together`` words,
    longer ones alone.
    """
    ship_package(docs.sparkSession)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            found = find_runs(_numbered_words(texts))
            bare = [b" ".join(without_repeats(t, r)).decode("utf-8", "surrogatepass") for t, r in zip(texts, found)]
            listed = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(listed, run_type), pa.array(bare, pa.string())],
                ["doc_id", "runs", "collapsed"])

        run_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        for batch in batches:
            id_type = batch["doc_id"].type
            ids, texts, n = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                # bytes split at ASCII white space only
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                if texts and n + len(words) > words_together:
                    yield rows(ids, texts)
                    ids, texts, n = [], [], 0
                ids.append(doc_id.as_py()), texts.append(words)
                n += len(words)
            if texts:
                yield rows(ids, texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        searched, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
