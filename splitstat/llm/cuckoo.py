"""A cuckoo filter over 64-bit keys whose every step works on whole arrays."""

from __future__ import annotations

import numpy as np

from splitstat.llm.text import mix

SLOTS = 4
_TRIES = 500


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each key has two buckets.

    ``contains`` never misses a key that is in and errs on about one key in
    8,000 that is not.  Keys may be inserted and deleted in any number, as long
    as a key is deleted no more often than it was inserted.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for ``keys`` keys."""
        size = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / SLOTS / 0.8))))
        return cls(np.zeros((size, SLOTS), np.uint16))

    @classmethod
    def loads(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dumps(self) -> bytes:
        return self.buckets.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return prints, (keys & np.uint64(len(self.buckets) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.buckets) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first = self._places(keys)
        second = self._other(prints, first)
        return ((self.buckets[first] == prints[:, None]) | (self.buckets[second] == prints[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert all keys; if they don't fit, change nothing and return False."""
        before = self.buckets.copy()
        prints, at = self._places(keys)
        random = np.random.default_rng(len(keys))
        for _ in range(_TRIES):
            if not len(prints):
                return True
            # One print a bucket and round.  It takes a free slot, or that of
            # another print, which then goes to its own second bucket.
            chosen = np.unique(at, return_index=True)[1]
            bucket, new = at[chosen], prints[chosen]
            free = self.buckets[bucket] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), random.integers(0, SLOTS, len(chosen)))
            old = self.buckets[bucket, slot]
            self.buckets[bucket, slot] = new
            out = old > 0
            waiting = np.ones(len(prints), bool)
            waiting[chosen] = False
            at = np.concatenate([self._other(prints[waiting], at[waiting]), self._other(old[out], bucket[out])])
            prints = np.concatenate([prints[waiting], old[out]])
        self.buckets = before
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Take each key out once."""
        prints, at = self._places(keys)
        for _ in range(2):
            left = np.ones(len(prints), bool)
            todo = np.arange(len(prints))
            while len(todo):
                chosen = todo[np.unique(at[todo], return_index=True)[1]]
                same = self.buckets[at[chosen]] == prints[chosen, None]
                found = same.any(axis=1)
                self.buckets[at[chosen[found]], same[found].argmax(axis=1)] = 0
                left[chosen[found]] = False
                todo = np.setdiff1d(todo, chosen, assume_unique=True)
            # What was not in its first bucket is in the second.
            prints, at = prints[left], self._other(prints[left], at[left])
