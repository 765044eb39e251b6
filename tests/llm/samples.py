"""Small invented documents with copies, near copies and odd rows, made up for these tests."""

from __future__ import annotations

import random

WORDS = "sun roof panel grid meter cable Watt inverter the of and to a in is Über señal 日本 x1 42".split()


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", str(rng.randint(0, 60))]) for _ in range(size))


def documents(seed: int = 5, groups: int = 25) -> list[tuple[int, str | None]]:
    """Groups of a text, its copies and copies with a few words changed; plus null, empty and blank texts."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", "   \n\t ", "one", "one", "ONE two", "one two", "a" * 3000, "\n\n", "é" * 50]
    for _ in range(groups):
        words = sentence(rng, rng.choice([5, 30, 80])).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randint(0, 3))
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


def smallest_reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """Smallest ID that each ID reaches, by repeated relaxation."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            if (found[a], found[b]) != (low, low):
                found[a] = found[b] = low
                changed = True
    return found
