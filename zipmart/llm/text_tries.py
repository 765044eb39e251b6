"""Compressed radix tries over whole texts, and texts dealt into ranges by adaptive prefixes."""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a text that its range is chosen by; texts with equal ones are told apart by a checksum.
PREFIX_BYTES = 64
_SAMPLES_PER_RANGE = 50


class Node:
    """A node reached over ``label``; ``smallest`` is the least ID of the texts that end here."""

    __slots__ = ("label", "children", "smallest")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.smallest: int | None = None


class TextTrie:
    """Texts that share their beginnings; nodes with one child are merged into longer labels."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.volume = 0

    def insert(self, text: bytes, text_id: int) -> Node:
        """Add a text and return its terminal node, which holds the smallest ID inserted with the same text."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.volume += len(child.label)
            elif not text.startswith(child.label, at):
                child = self._split(node, child, _shared(child.label, text, at))
            node, at = child, at + len(child.label)
        if node.smallest is None or text_id < node.smallest:
            node.smallest = text_id
        return node

    @staticmethod
    def _split(parent: Node, child: Node, length: int) -> Node:
        """Put a node after the first ``length`` bytes of the child's label."""
        upper = parent.children[child.label[0]] = Node(child.label[:length])
        child.label = child.label[length:]
        upper.children[child.label[0]] = child
        return upper


def _shared(label: bytes, text: bytes, at: int) -> int:
    """Length of the longest start of ``label`` that stands in ``text`` at ``at``."""
    low, high = 0, len(label)
    while low + 1 < high:
        middle = (low + high) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle
    return low


def range_bounds(texts: DataFrame, ranges: int) -> list[bytes]:
    """``ranges - 1`` prefixes that cut the sorted ``text`` column into parts of about equal rows.

    They adapt to the texts: many bounds fall where many texts begin alike.
    They come from a sample of about 50 prefixes per range and only decide where
    a text is handled, never what becomes of it.
    """
    fraction = min(1.0, _SAMPLES_PER_RANGE * ranges / max(texts.count(), 1))
    prefix = F.substring(F.coalesce("text", F.lit("")).cast("binary"), 1, PREFIX_BYTES).alias("prefix")
    sample = sorted(bytes(r.prefix) for r in texts.select(prefix).sample(fraction, seed=0).collect())
    return [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []


def range_of(text: bytes, bounds: list[bytes]) -> int:
    """The range of a text; a prefix that fills several ranges is spread over them by a checksum of the whole text."""
    prefix = text[:PREFIX_BYTES]
    first, last = bisect_left(bounds, prefix), bisect_right(bounds, prefix)
    return first + zlib.crc32(text) % (last - first + 1)
