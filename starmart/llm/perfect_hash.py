"""A minimal perfect hash over fixed keys, with a fingerprint and a count per key.

Each key is a pair of independent 64-bit hashes. Keys are placed level by level (Limasset et
al., "Fast and scalable minimal perfect hashing for massive key sets", SEA 2017): on each level
a key that hits a bit alone keeps it, the others move on to the next, smaller level. The slot of
a key is the number of set bits before its own, so ``n`` keys use the slots 0 to ``n - 1``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starmart.llm.text import mix

# Bits per key on each level: more bits place keys on earlier levels.
SPARE = 2.0
MAX_LEVELS = 200


@dataclass
class CountIndex:
    """``sizes`` and ``bits`` describe the levels, ``before`` the set bits before each word."""

    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    def lookup(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The stored count of each key, 0 for keys that were never stored."""
        out = np.zeros(len(first), self.counts.dtype)
        left, offset = np.arange(len(first)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = _position(first[left], second[left], level, size) + offset
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            slot = self.before[word[hit]] + np.bitwise_count(below)
            found = left[hit]
            same = self.fingerprints[slot] == second[found]
            out[found[same]] = self.counts[slot[same]]
            left, offset = left[~hit], offset + size
            if not len(left):
                break
        return out


def _position(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(first ^ mix(second + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def build(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> CountIndex:
    """Index distinct ``(first, second)`` keys; raises ``ValueError`` when keys repeat."""
    left, sizes, levels, places, offset = np.arange(len(first)), [], [], [], 0
    while len(left):
        if len(sizes) == MAX_LEVELS:
            raise ValueError("keys of a perfect hash must be distinct")
        size = max(64, -(-int(len(left) * SPARE) // 64) * 64)
        at = _position(first[left], second[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        places.append((at[placed] + offset, left[placed]))
        sizes.append(size)
        left, offset = left[~placed], offset + size
    if not sizes:
        empty = np.zeros(0, np.uint64)
        return CountIndex(np.zeros(0, np.int64), empty, np.zeros(0, np.int64), empty, counts)
    bits = np.concatenate(levels)
    held = np.bitwise_count(bits).astype(np.int64)
    at, key = (np.concatenate(x) for x in zip(*places, strict=True))
    by_slot = key[np.argsort(at)]
    return CountIndex(np.array(sizes), bits, np.cumsum(held) - held, second[by_slot], counts[by_slot])
