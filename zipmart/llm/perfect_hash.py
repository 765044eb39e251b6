"""Minimal perfect hashing of one shard of keys, vectorised.

Each level is a bit array; a key that is alone at its place there is settled,
the others go on to the next level.  A key's index is the number of set bits
before its own, so n keys get the indices 0 to n-1 and a few bits each.
"""

from __future__ import annotations

import numpy as np

from zipmart.llm.wordhash import mix

_SPREAD = 1.7  # places per key on each level


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0xA0761D6478BD642F % (1 << 64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps each of the distinct 64-bit keys that it was built from to its own index."""

    def __init__(self, levels: list[np.ndarray]):
        self._levels = levels
        self._before, count = [], 0
        for taken in levels:
            ranks = np.cumsum(taken, dtype=np.int64) - taken + count
            self._before.append(ranks.astype(np.uint32))
            count += int(taken.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            places = _places(keys, len(levels), max(int(len(keys) * _SPREAD), 1))
            hits = np.bincount(places, minlength=max(int(len(keys) * _SPREAD), 1))
            levels.append(hits == 1)
            keys = keys[hits[places] != 1]
        return cls(levels)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Indices of ``keys``; -1 or any index for keys that were not in the build."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_rows = np.arange(len(keys))
        for level, taken in enumerate(self._levels):
            places = _places(keys[open_rows], level, len(taken))
            settled = taken[places]
            out[open_rows[settled]] = self._before[level][places[settled]]
            open_rows = open_rows[~settled]
        return out

    def to_bytes(self) -> tuple[bytes, list[int]]:
        return b"".join(np.packbits(x).tobytes() for x in self._levels), [len(x) for x in self._levels]

    @classmethod
    def from_bytes(cls, data: bytes, sizes: list[int]) -> PerfectHash:
        levels, at = [], 0
        for size in sizes:
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels)
