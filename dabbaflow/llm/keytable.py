"""A map from 64-bit keys to row numbers that answers many keys at once."""

from __future__ import annotations

import numpy as np


class KeyTable:
    """Numbers distinct keys from 0 in the order in which they are added."""

    def __init__(self, slots: int = 1 << 16):
        self.size = 0
        self._keys, self._rows = np.zeros(slots, np.int64), np.full(slots, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or the free one where it would go."""
        mask = len(self._keys) - 1
        slots = ((keys ^ (keys >> 29)) * 0x9E3779B97F4A7C1 >> 20) & mask
        far = np.flatnonzero((self._keys[slots] != keys) & (self._rows[slots] >= 0))
        while len(far):
            slots[far] = (slots[far] + 1) & mask
            far = far[(self._keys[slots[far]] != keys[far]) & (self._rows[slots[far]] >= 0)]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for an unknown one."""
        slots = self._slots(keys)
        return np.where(self._keys[slots] == keys, self._rows[slots], -1)

    def add(self, keys: np.ndarray) -> None:
        """Adds distinct new keys."""
        if 2 * (self.size + len(keys)) > len(self._keys):
            old, rows = self._keys, self._rows
            self._keys = np.zeros(1 << (2 * (self.size + len(keys))).bit_length(), np.int64)
            self._rows = np.full(len(self._keys), -1, np.int32)
            self._put(old[rows >= 0], rows[rows >= 0])
        self._put(keys, np.arange(self.size, self.size + len(keys), dtype=np.int32))
        self.size += len(keys)

    def _put(self, keys: np.ndarray, rows: np.ndarray) -> None:
        while len(keys):
            slots = self._slots(keys)
            self._rows[slots] = rows  # of two keys for one free slot the last stays
            won = self._rows[slots] == rows
            self._keys[slots[won]] = keys[won]
            keys, rows = keys[~won], rows[~won]
