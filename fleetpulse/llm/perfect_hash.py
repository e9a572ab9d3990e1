"""Minimal perfect hashing of 32-bit keys.

A function over ``n`` known keys gives each its own number below ``n``. Keys are hashed into
a row of bits about as long as their number; those that meet no other key take that bit, and
the rest try again in a row of their own. A key's number is the count of bits set before its
bit. An unknown key gets any number or none, so the keys are kept and compared.
"""

from __future__ import annotations

import numpy as np

from fleetpulse.llm.common import mix64

#: Bits of a row per key that is still without one.
ROOM = 1.6


def _places(keys: np.ndarray, row: int, size: int) -> np.ndarray:
    scrambled = mix64(keys.astype(np.uint64) + np.uint64(row + 1 << 32))
    return ((scrambled >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


class PerfectHash:
    """Numbers the distinct ``keys`` from 0 without gaps."""

    def __init__(self, keys: np.ndarray):
        left, self._starts, rows = np.asarray(keys, dtype=np.uint32), [0], []
        while len(left):
            size = int(len(left) * ROOM) + 1
            places = _places(left, len(rows), size)
            alone = np.bincount(places, minlength=size) == 1
            rows.append(alone)
            self._starts.append(self._starts[-1] + size)
            left = left[~alone[places]]
        self._taken = np.concatenate(rows) if rows else np.zeros(0, dtype=bool)
        self._index()
        self._keys = np.zeros(len(keys), dtype=np.uint32)
        self._keys[self._numbers(np.asarray(keys, dtype=np.uint32))] = keys

    def _index(self) -> None:
        """Bits set before each group of 64; within a group they are counted on demand."""
        padded = np.zeros(-(-len(self._taken) // 64) * 64, dtype=bool)
        padded[: len(self._taken)] = self._taken
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])
        del self._taken

    def __len__(self) -> int:
        return len(self._keys)

    @property
    def keys(self) -> np.ndarray:
        """The keys in the order of their numbers."""
        return self._keys

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, open_keys = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for row, start in enumerate(self._starts[:-1]):
            if not len(open_keys):
                break
            bits = start + _places(keys[open_keys], row, self._starts[row + 1] - start)
            words, shifts = self._words[bits >> 6], (bits & 63).astype(np.uint64)
            taken = (words >> shifts) & np.uint64(1) == 1
            below = np.bitwise_count(words & ((np.uint64(1) << shifts) - np.uint64(1)))
            found[open_keys[taken]] = (self._before[bits >> 6] + below)[taken]
            open_keys = open_keys[~taken]
        return found

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys the function was not made for."""
        keys = np.asarray(keys, dtype=np.uint32)
        found = self._numbers(keys)
        if not len(self):
            return found
        return np.where(self._keys[found] == keys, found, -1)
