"""Minimal perfect hashing: n distinct 64-bit keys become the numbers 0 to n - 1.

Keys fall into a table twice their number. Those that are alone at their place are
numbered; the others go on to the next, smaller table. Each number also leads to its
key, so a key that was not there when the hash was built is recognised.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.words import mix


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64(level)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """The numbering of an array of distinct int64 keys; ``keys[i]`` has the number i."""

    def __init__(self, keys: np.ndarray) -> None:
        self._levels: list[np.ndarray] = []
        numbered, left = [np.empty(0, np.int64)], keys
        while len(left):
            size, first = 2 * len(left), sum(map(len, numbered))
            places = _places(left, len(self._levels), size)
            alone = np.bincount(places, minlength=size)[places] == 1
            numbers = np.full(size, -1, np.int32)
            numbers[places[alone]] = np.arange(first, first + np.count_nonzero(alone))
            self._levels.append(numbers)
            numbered.append(left[alone])
            left = left[~alone]
        self.keys = np.concatenate(numbered)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that have none."""
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, numbers in enumerate(self._levels):
            found[open_] = numbers[_places(keys[open_], level, len(numbers))]
            open_ = open_[found[open_] < 0]
        held = found >= 0
        held[held] = self.keys[found[held]] == keys[held]
        return np.where(held, found, -1)
