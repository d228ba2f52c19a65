"""Static binary-fuse filters over 64-bit keys: about 9 bits a key, one false positive in 256, no false negative.

Each key has one slot in each of three neighbouring segments; the filter stores bytes so that the three XOR to the
key's fingerprint. Keys are placed by peeling: slots hit by a single remaining key are taken off in waves, and
the bytes are then filled in the reverse order.
"""

from __future__ import annotations

import math

import numpy as np

from sidelined.llm.words import mix

_LOW = np.uint64(0xFFFFFFFF)


def _layout(n: int) -> tuple[int, int]:
    """Segment length and number of start segments for ``n`` keys."""
    if n < 2:
        return 4, 1
    length = 1 << int(math.floor(math.log(n) / math.log(3.33) + 2.25))
    spread = max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(n))
    return length, max(1, math.ceil(n * spread / length) - 2)


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(keys ^ mix(np.array([seed], dtype=np.uint64)))
    first = ((h >> np.uint64(32)) * np.uint64(length * segments)) >> np.uint64(32)
    inside = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ ((h >> np.uint64(18)) & inside)
    third = (first + np.uint64(2 * length)) ^ (h & inside)
    return np.stack([first, second, third]).astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """Seed, segment length, start segments and table of a filter that holds ``keys``."""
    keys = np.unique(keys)
    length, segments = _layout(len(keys))
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, length, segments)
        size = (segments + 2) * length
        count = np.bincount(slots.ravel(), minlength=size)
        total = np.zeros(size, dtype=np.int64)  # sum of the key numbers in a slot: the key itself once one is left
        np.add.at(total, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        waves, left = [], len(keys)
        single = np.flatnonzero(count == 1)
        while len(single):
            taken, at = np.unique(total[single], return_index=True)
            waves.append((taken, single[at]))
            left -= len(taken)
            touched = slots[:, taken].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(total, touched, np.tile(taken, 3))
            touched = np.unique(touched)
            single = touched[count[touched] == 1]
        if not left:
            table = np.zeros(size, dtype=np.uint8)
            for taken, own in reversed(waves):
                a, b, c = slots[:, taken]
                table[own] = 0
                table[own] = prints[taken] ^ table[a] ^ table[b] ^ table[c]
            return seed, length, segments, table.tobytes()
    raise ValueError("no seed places these keys")


def contains(keys: np.ndarray, seed: int, length: int, segments: int, table: bytes) -> np.ndarray:
    """Whether each key may be in the filter; always true for keys that it was built from."""
    slots, prints = _slots(keys, seed, length, segments)
    a, b, c = np.frombuffer(table, dtype=np.uint8)[slots]
    return (a ^ b ^ c) == prints
