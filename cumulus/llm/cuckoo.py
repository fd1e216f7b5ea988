"""A cuckoo filter: a compact set of digests that allows deletion and answers "maybe" or "no"."""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4
MOVES = 500
#: Digests are 16 bytes; the first eight choose the bucket, the next two are what a slot keeps.
PARTS = np.dtype([("bucket", "<u8"), ("mark", "<u2"), ("rest", "V6")])


class CuckooFilter:
    """A table of buckets of four 16-bit marks, 0 for a free slot.

    A digest may lie in two buckets; either is found from the other and the
    mark alone, so a mark can move to make room without its digest.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, n_keys: int) -> CuckooFilter:
        """An empty filter that is half full with ``n_keys``, so that later insertions find room."""
        buckets = 1 << max(0, 2 * n_keys // SLOTS - 1).bit_length()
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    def _places(self, digests: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = np.frombuffer(b"".join(digests), dtype=PARTS)
        marks = np.maximum(parts["mark"], 1)
        first = (parts["bucket"] % np.uint64(len(self.table))).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ (np.int64(mark) * 0x5BD1E995 % len(self.table))

    def contains(self, digests: list[bytes]) -> np.ndarray:
        marks, first, second = self._places(digests)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, digests: list[bytes]) -> None:
        """Adds each digest once more; inserting one twice takes two deletions to undo."""
        pick = random.Random(len(digests))
        for mark, bucket, other in zip(*self._places(digests)):
            if self.table[bucket].all():
                bucket = other
            for _ in range(MOVES):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                slot = pick.randrange(SLOTS)
                self.table[bucket, slot], mark = mark, self.table[bucket, slot]
                bucket = self._other(bucket, mark)
            else:
                raise OverflowError("the filter is full; build a larger one from the exact table")

    def delete(self, digests: list[bytes]) -> None:
        """Takes each digest out once; only for digests that were inserted."""
        for mark, first, second in zip(*self._places(digests)):
            for bucket in (first, second):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
