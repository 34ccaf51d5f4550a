"""Minimal perfect hashing: n keys to the numbers below n, in a few bits per key."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from areastats.llm.hashing import mix

ROOM = 2


@dataclass
class PerfectHash:
    """Levels of bits, one after another: a key's number is the count of bits before its own."""

    bits: np.ndarray
    before: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Give distinct 64-bit keys a number each. Keys that share a place try again one level down."""
        levels, parts = [0], []
        while len(keys):
            size = -(-ROOM * len(keys) // 64) * 64
            place = _places(keys, len(parts), size)
            alone = np.bincount(place, minlength=size) == 1
            parts.append(alone)
            levels.append(levels[-1] + size)
            keys = keys[~alone[place]]
        flags = np.concatenate(parts) if parts else np.zeros(0, bool)
        words = np.packbits(flags, bitorder="little").view(np.uint64)
        counts = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        return cls(words, counts[:-1].astype(np.uint32), np.array(levels, np.int64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1. A key that wasn't built in may get any number."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level in range(len(self.levels) - 1):
            at = self.levels[level] + _places(keys[left], level, int(self.levels[level + 1] - self.levels[level]))
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (self.before[at >> 6] + below)[found]
            left = left[~found]
        return out


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ np.uint64((level + 1) * 0xD1342543DE82EF95 & 0xFFFFFFFFFFFFFFFF)) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits that tell a key that was built in from others."""
    return (mix(keys ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)
