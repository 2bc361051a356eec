"""A cuckoo filter over stored keys.

The filter holds a 16-bit fingerprint and the position of the key for each live
key, in buckets of four.  Fingerprints only suggest a match, so every hit is
verified against the stored key.  Keys can be deleted, and a filter that has no
room left is built anew, twice as large, from the keys it stores.
"""

from __future__ import annotations

from array import array

SLOTS = 4
MAX_MOVES = 200
_EMPTY = 0


class CuckooIndex:
    """Maps live keys to positions in :attr:`keys`.

    Keys are ``bytes`` of at least 18 that are already well mixed, such as
    digests.
    """

    def __init__(self, buckets: int = 64):
        self.keys: list[bytes | None] = []
        self.live = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        """``buckets`` must be a power of two."""
        self._mask = buckets - 1
        self._marks = array("H", bytes(2 * SLOTS * buckets))
        self._at = array("L", bytes(array("L").itemsize * SLOTS * buckets))

    @staticmethod
    def _mark(key: bytes) -> int:
        return int.from_bytes(key[-2:], "little") or 1

    def _homes(self, key: bytes) -> tuple[int, int, int]:
        mark = self._mark(key)
        first = int.from_bytes(key[8:16], "little") & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        """The second home of a mark that stands in ``bucket``, and back again."""
        return (bucket ^ (mark * 0x5BD1E995)) & self._mask

    def _slot(self, key: bytes) -> int:
        mark, first, second = self._homes(key)
        for bucket in (first, second):
            for slot in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
                if self._marks[slot] == mark and self.keys[self._at[slot]] == key:
                    return slot
        return -1

    def find(self, key: bytes) -> int:
        """Position of a live key, or -1."""
        slot = self._slot(key)
        return -1 if slot < 0 else self._at[slot]

    def insert(self, key: bytes) -> int:
        """Position of ``key``, which becomes live if it is not yet."""
        at = self.find(key)
        if at < 0:
            at = len(self.keys)
            self.keys.append(key)
            self.live += 1
            if not self._place(key, at):
                self._grow()
        return at

    def delete(self, key: bytes) -> int:
        """Position that ``key`` had, or -1 when it was not live."""
        slot = self._slot(key)
        if slot < 0:
            return -1
        at = self._at[slot]
        self._marks[slot] = _EMPTY
        self.keys[at] = None
        self.live -= 1
        return at

    def _place(self, key: bytes, at: int) -> bool:
        mark, first, second = self._homes(key)
        for bucket in (first, second):
            for slot in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
                if self._marks[slot] == _EMPTY:
                    self._marks[slot], self._at[slot] = mark, at
                    return True
        bucket = second
        for move in range(MAX_MOVES):
            slot = SLOTS * bucket + move % SLOTS
            self._marks[slot], mark = mark, self._marks[slot]
            self._at[slot], at = at, self._at[slot]
            bucket = self._other(bucket, mark)
            for slot in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
                if self._marks[slot] == _EMPTY:
                    self._marks[slot], self._at[slot] = mark, at
                    return True
        return False

    def _grow(self) -> None:
        """Build the filter anew from the stored keys, larger until all fit."""
        buckets = self._mask + 1
        while True:
            buckets *= 2
            self._clear(buckets)
            if all(self._place(key, at) for at, key in enumerate(self.keys) if key is not None):
                return
