"""A hash table from 64-bit keys to numbers that works on whole numpy arrays."""

from __future__ import annotations

import numpy as np


class HashLookup:
    """Maps distinct, well-mixed, non-zero uint64 keys to non-negative numbers; absent keys give -1."""

    def __init__(self, keys: np.ndarray | None = None, values: np.ndarray | None = None):
        self.clear()
        if keys is not None:
            self.add(keys, np.arange(len(keys)) if values is None else values)

    def clear(self) -> None:
        self.count = 0
        self._allot(12)

    def _allot(self, bits: int) -> None:
        self.bits = bits
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.full(1 << bits, -1, np.int64)
        self.probes = 1

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are not in the table yet."""
        self.count += len(keys)
        if self.count > 0.45 * len(self.keys):
            old = self.keys != 0
            keys, values = np.r_[self.keys[old], keys], np.r_[self.values[old], values]
            self._allot(int(np.ceil(np.log2(self.count / 0.3))))
        at, probes = self._home(keys), 0
        while len(keys):
            probes += 1
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & (len(self.keys) - 1)
        self.probes = max(self.probes, probes)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = self._home(keys)
        there = self.keys[at]
        found = np.where(there == keys, self.values[at], -1)
        left = np.flatnonzero((there != keys) & (there != 0))
        at = at[left]
        for _ in range(self.probes - 1):
            if not len(left):
                break
            at = (at + 1) & (len(self.keys) - 1)
            there = self.keys[at]
            hit = there == keys[left]
            found[left[hit]] = self.values[at[hit]]
            go = ~hit & (there != 0)
            left, at = left[go], at[go]
        return found
