"""Static 3-wise binary fuse filters (Graf and Lemire, 2022) over 64-bit keys.

A filter answers "maybe" for every key it was built from and for about one in
256 others, at some nine bits a key.  It never changes once built.
"""

from __future__ import annotations

import numpy as np

from burstscope.llm.hashing import U, mix

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("starts", "<u4")])


def _slots(keys: np.ndarray, seed: int, segment: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots per key, in three neighbouring segments, and its 8-bit fingerprint."""
    h = mix(keys ^ U(seed))
    first = ((h >> U(32)) * U(starts)) >> U(32)
    mask = U(segment - 1)
    second = (first + U(segment)) ^ ((h >> U(16)) & mask)
    third = (first + U(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64), (mix(h) >> U(56)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of the given keys; repeated keys count once."""
    keys = np.unique(keys.astype(U))
    n = max(2, len(keys))
    segment = 1 << min(18, int(np.log(n) / np.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    seed = 0
    while True:
        segments = max(1, -(-int(n * factor) // segment) - 2)
        table = np.zeros((segments + 2) * segment, np.uint8)
        slots, prints = _slots(keys, seed, segment, segments * segment)
        order = _peel(slots, len(table))
        if order is not None:
            break
        seed, factor = seed + 1, factor * 1.02
    for which, slot in reversed(order):
        # keys freed in one step share none of their free slots
        others = table[slots[0, which]] ^ table[slots[1, which]] ^ table[slots[2, which]]
        table[slot] = prints[which] ^ others ^ table[slot]
    header = np.array([(seed, segment, segments * segment)], HEADER)
    return header.tobytes() + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Steps of keys, each with a slot that no key left over uses; None if some keys block each other."""
    n = slots.shape[1]
    counts = np.bincount(slots.ravel(), minlength=size)
    members = np.zeros(size, np.int64)  # XOR of the keys in a slot names the last one left
    for row in slots:
        np.bitwise_xor.at(members, row, np.arange(n))
    steps, done = [], 0
    free = np.flatnonzero(counts == 1)
    while len(free):
        which, at = np.unique(members[free], return_index=True)
        steps.append((which, free[at]))
        done += len(which)
        touched = slots[:, which]
        np.subtract.at(counts, touched.ravel(), 1)
        np.bitwise_xor.at(members, touched.ravel(), np.tile(which, 3))
        free = np.unique(touched)
        free = free[counts[free] == 1]
    return steps if done == n else None


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Per key: False if it is surely not in the filter."""
    head = np.frombuffer(filter_bytes, HEADER, 1)[0]
    table = np.frombuffer(filter_bytes, np.uint8, offset=HEADER.itemsize)
    slots, prints = _slots(keys.astype(U), int(head["seed"]), int(head["segment"]), int(head["starts"]))
    return (table[slots[0]] ^ table[slots[1]] ^ table[slots[2]]) == prints
