"""A cuckoo filter: set membership with few false positives, and with removal."""

from __future__ import annotations

import numpy as np

from tessera.llm.words import mix

SLOTS = 4


class CuckooFilter:
    """16-bit fingerprints in buckets of four; zero marks a free slot.

    Each key has two possible buckets, and a fingerprint can move between them without
    its key. The caller fills a larger filter when a key finds no room.
    """

    def __init__(self, buckets: np.ndarray) -> None:
        self.buckets = buckets.reshape(-1, SLOTS)

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct 64-bit keys, at most about 80 % full."""
        size = 1 << max(2, int(np.ceil(np.log2(max(1, len(keys)) / SLOTS / 0.8))))
        while True:
            made = cls(np.zeros((size, SLOTS), np.uint16))
            if all(map(made.insert, *made._places(keys))):
                return made
            size *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix(keys)
        marks = (mixed >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        return (mixed & np.uint64(len(self.buckets) - 1)).astype(np.int64), marks

    def _other(self, bucket, mark):
        return (bucket ^ (mark.astype(np.int64) * 0x5BD1E995)) & (len(self.buckets) - 1)

    def insert(self, bucket: int, mark: np.uint16) -> bool:
        """Add a fingerprint, moving others to their second bucket; false if full."""
        for step in range(500):
            for place in (bucket, self._other(bucket, mark)):
                free = np.flatnonzero(self.buckets[place] == 0)
                if len(free):
                    self.buckets[place, free[0]] = mark
                    return True
            slot = step % SLOTS
            self.buckets[place, slot], mark = mark, self.buckets[place, slot]
            bucket = self._other(place, mark)
        return False

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; false if there was no room, after which the filter must be rebuilt."""
        return all(map(self.insert, *self._places(keys)))

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        for bucket, mark in zip(*self._places(keys)):
            for place in (bucket, self._other(bucket, mark)):
                held = np.flatnonzero(self.buckets[place] == mark)
                if len(held):
                    self.buckets[place, held[0]] = 0
                    break

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False for keys that were certainly never added."""
        bucket, mark = self._places(keys)
        first = (self.buckets[bucket] == mark[:, None]).any(1)
        return first | (self.buckets[self._other(bucket, mark)] == mark[:, None]).any(1)
