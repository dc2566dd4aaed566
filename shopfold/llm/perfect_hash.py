"""A minimal perfect hash over byte strings, with the keys stored to tell strangers apart."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import xxhash

_MOST_LEVELS = 64


def hashes(keys: Sequence[bytes], seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(key, seed) for key in keys), dtype=np.uint64, count=len(keys))


def _places(hashed: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashed ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) % np.uint64(size)


class PerfectHash:
    """Numbers distinct keys from 0 to their count less one.

    Each level has a bit for about two places a key. A key that has a place to itself
    sets its bit, the others go to the next level; a key's slot is the number of bits
    set before its own.
    """

    def __init__(self, keys: Sequence[bytes]):
        for self.seed in count():  # equal hashes would never part, so another seed is tried
            hashed = left = hashes(keys, self.seed)
            self.sizes, bits = [], []
            while len(left) and len(self.sizes) < _MOST_LEVELS:
                size = -(-2 * len(left) // 64) * 64
                places = _places(left, len(self.sizes), size)
                alone = np.bincount(places.astype(np.int64), minlength=size) == 1
                self.sizes.append(size)
                bits.append(np.packbits(alone, bitorder="little").view("<u8"))
                left = left[~alone[places]]
            if not len(left):
                break
        self.bits = np.concatenate(bits) if bits else np.zeros(0, dtype=np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)]
        ordered = [keys[k] for k in np.argsort(self._slots(hashed))]
        self.ends = np.cumsum([0, *map(len, ordered)])
        self.stored = b"".join(ordered)

    def __len__(self) -> int:
        return len(self.ends) - 1

    def _slots(self, hashed: np.ndarray) -> np.ndarray:
        slots, left, first = np.full(len(hashed), -1), np.arange(len(hashed)), 0
        for level, size in enumerate(self.sizes):
            places = _places(hashed[left], level, size) + np.uint64(first)
            word, bit = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
            there = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[left[there]] = (self.before[word] + below)[there]
            left, first = left[~there], first + size
        return slots

    def find(self, keys: Sequence[bytes]) -> np.ndarray:
        """Slot of each key, -1 for those that are not stored."""
        slots = self._slots(hashes(keys, self.seed))
        starts, ends = self.ends[slots].tolist(), self.ends[slots + 1].tolist()
        same = [self.stored[a:b] == key for key, a, b in zip(keys, starts, ends)]
        return np.where(np.array(same, dtype=bool) & (slots >= 0), slots, -1)

    def keys(self) -> list[bytes]:
        """The stored keys by slot."""
        ends = self.ends.tolist()
        return [self.stored[a:b] for a, b in zip(ends, ends[1:])]
