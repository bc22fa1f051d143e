"""A cuckoo filter over 64-bit hashes that grows, forgets and is probed a batch at a time."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 200
FIRST_BUCKETS = 256
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """Tables of 16-bit fingerprints, each twice the size of the one before; the last takes new entries.

    A hash that was inserted is always found. One that wasn't is found with a chance of about 8 / 65,536 per table,
    so a caller confirms what the filter lets through. ``delete`` takes out one earlier ``insert`` of the hash, and never
    another hash.
    """

    def __init__(self, tables: list[bytes] | None = None) -> None:
        self.tables = [np.frombuffer(t, "<u2").reshape(-1, SLOTS).copy() for t in tables or []]

    def dump(self) -> list[bytes]:
        return [t.astype("<u2").tobytes() for t in self.tables]

    @staticmethod
    def _marks(hashes: np.ndarray) -> np.ndarray:
        return np.maximum(hashes >> np.uint64(48), np.uint64(1))

    @staticmethod
    def _places(hashes: np.ndarray, marks: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(buckets - 1)
        first = hashes & mask
        return first, first ^ (((marks * _SPREAD) >> np.uint64(20)) & mask)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.astype(np.uint64)
        marks, found = self._marks(hashes), np.zeros(len(hashes), bool)
        for table in self.tables:
            for place in self._places(hashes, marks, len(table)):
                found |= (table[place] == marks[:, None]).any(axis=1)
        return found

    def insert(self, hashes: np.ndarray) -> None:
        hashes = hashes.astype(np.uint64)
        marks = self._marks(hashes)
        if not self.tables:
            self.tables.append(np.zeros((FIRST_BUCKETS, SLOTS), "<u2"))
        at = self._fill(self.tables[-1], hashes, marks)
        while at < len(hashes):
            self.tables.append(np.zeros((2 * len(self.tables[-1]), SLOTS), "<u2"))
            at += self._fill(self.tables[-1], hashes[at:], marks[at:])

    def _fill(self, table: np.ndarray, hashes: np.ndarray, marks: np.ndarray) -> int:
        """Put in hashes until one finds no place; how many went in."""
        buckets = len(table)
        steps = (((np.arange(65_536, dtype=np.uint64) * _SPREAD) >> np.uint64(20)) & np.uint64(buckets - 1)).tolist()
        rows = table.tolist()
        room, done = int(buckets * SLOTS * 0.9) - int(np.count_nonzero(table)), 0
        for place, mark in zip((hashes & np.uint64(buckets - 1)).tolist(), marks.tolist(), strict=True):
            if done >= room or not self._put(rows, steps, place, mark):
                break
            done += 1
        table[:] = rows
        return done

    @staticmethod
    def _put(rows: list[list[int]], steps: list[int], place: int, mark: int) -> bool:
        moved = []
        for kick in range(KICKS):
            for at in (place, place ^ steps[mark]):
                if 0 in rows[at]:
                    rows[at][rows[at].index(0)] = mark
                    return True
            slot = kick % SLOTS
            moved.append((place, slot))
            rows[place][slot], mark = mark, rows[place][slot]
            place ^= steps[mark]
        for at, slot in reversed(moved):  # no place: put everything back
            rows[at][slot], mark = mark, rows[at][slot]
        return False

    def delete(self, hashes: np.ndarray) -> None:
        hashes = hashes.astype(np.uint64)
        marks = self._marks(hashes)
        places = [self._places(hashes, marks, len(table)) for table in self.tables]
        found = np.array(
            [np.logical_or(*((table[p] == marks[:, None]).any(axis=1) for p in at)) for table, at in zip(self.tables, places, strict=True)]
        ).reshape(len(self.tables), len(hashes))
        # a mark that several tables hold may be another hash's in all but one of them: it stays, and lets a little more through
        for i in np.flatnonzero(found.sum(axis=0) == 1):
            n = int(np.argmax(found[:, i]))
            for place in (places[n][0][i], places[n][1][i]):
                slots = np.flatnonzero(self.tables[n][place] == marks[i])
                if len(slots):
                    self.tables[n][place, slots[0]] = 0
                    break
