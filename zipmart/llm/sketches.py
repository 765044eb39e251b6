"""Shingle sets and similarity sketches of documents.

A sketch has a fixed number of coordinates; two sets agree in each coordinate
with a probability equal to their Jaccard similarity.  It is filled in rounds:
each round hashes every element to one coordinate and keeps the smallest value
seen there, and values of earlier rounds beat those of later ones.  After as
many rounds as there are coordinates, a second series of rounds aims all
elements at one coordinate each, so that even a one-element set fills them all.
Most sets are full after a few rounds, so the cost is near one hash an element.
"""

from __future__ import annotations

import numpy as np

from zipmart.llm.wordhash import mix

_ROUND_SHIFT = np.uint64(54)  # the upper ten bits of a value hold its round


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Each row's sorted distinct shingle hashes; a row of fewer words gives one shingle."""
    rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(0x9FB21C651E98DF25) + words[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin >= width:
            sets.append(np.unique(rolled[begin : end - width + 1]))
        elif end > begin:
            whole = np.uint64(end - begin)
            for word in words[begin:end]:
                whole = mix(np.array([whole]) * np.uint64(0x9FB21C651E98DF25) + word)[0]
            sets.append(np.array([whole], dtype=np.uint64))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def sketch_sets(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Sketches of several sets, one row of ``size`` values each (empty sets: all ones)."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    flat = np.full(len(sets) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    elements = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    base = np.repeat(np.arange(len(sets), dtype=np.int64) * size, sizes)
    for step in range(2 * size):
        if not len(elements):
            break
        hashed = mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = (hashed % np.uint64(size)).astype(np.int64) if step < size else step - size
        value = (np.uint64(step) << _ROUND_SHIFT) | (mix(hashed) >> np.uint64(10))
        np.minimum.at(flat, base + place, value)
        full = (flat.reshape(-1, size) != np.iinfo(np.uint64).max).all(axis=1)
        keep = ~full[base // size]
        elements, base = elements[keep], base[keep]
    return flat.reshape(-1, size)
