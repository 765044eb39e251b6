"""SentencePiece encoding of giant texts in independent parts, by a max-plus scan.

The pieces of a text are the only ones of which every two neighbours stay apart
when encoded as a pair.  So a path through the text weighs 0 if all neighbours
may meet and minus infinity if not.  A text is cut into parts.  Where a cut
lies before a word, nothing carries over.  Where it lies within unbroken text,
its states are the pieces that could end at it or reach over it.  Each part
yields the weights from every state at its start to every state at its end;
these matrices, combined in order, fix the state at each cut, and each part
then traces its own pieces back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: A cut after which no earlier character matters: before the first space or a line break.
_WORD_START = re.compile("[^ ▁][ ▁]|\n")

#: A piece, and how many of its characters lie behind the cut.
State = tuple[str, int]


class PieceScan:
    """Parts of texts, their transfer matrices and their pieces under one model."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._ids = {}
        for k in range(processor.get_piece_size()):
            if not (processor.is_byte(k) or processor.is_control(k) or processor.is_unknown(k)):
                self._ids[processor.id_to_piece(k).replace("▁", " ")] = k
        self._beginnings = {piece[:n] for piece in self._ids for n in range(1, len(piece) + 1)}
        self.longest = max(map(len, self._ids))
        self._may_meet = lru_cache(1 << 20)(self._stay_apart)

    def ids(self, piece: str) -> list[int]:
        """The ID of a piece; a character without one has an ID for each byte."""
        known = self._ids.get(piece)
        return [known] if known is not None else [self._processor.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]

    def _stay_apart(self, left: str, right: str) -> bool:
        # The line break keeps both from the space that the encoder puts first.
        return self._processor.encode(f"\n{left}{right}")[2:] == self.ids(left) + self.ids(right)

    def split(self, text: str, size: int) -> Iterator[tuple[str, str, str]]:
        """Parts of ``size`` to three times as many characters, each with what surrounds it.

        The surroundings are empty at the ends of the text and at cuts before words.
        The space that encoding puts before a text is part of the first one.
        """
        text = " " + text.replace("▁", " ")
        start, before = 0, ""
        while start < len(text):
            end, after = start + size, ""
            if end + size >= len(text):
                end = len(text)
            elif word := _WORD_START.search(text, end, end + size):
                end = word.end() - 1
            else:
                after = text[end : end + self.longest - 1]
            yield before, text[start:end], after
            start, before = end, text[end - self.longest : end] if after else ""

    def states(self, before: str, after: str) -> list[State | None]:
        """Pieces that could end at a cut or reach over it; only ``None`` where nothing carries over."""
        if not before or not after:
            return [None]
        before, after = before[-self.longest :], after[: self.longest - 1]
        found = []
        for start in range(len(before)):
            for over in range(len(after) + 1):
                piece = before[start:] + after[:over]
                if piece in self._ids or len(piece) == 1:
                    found.append((piece, over))
        return found

    def _walk(self, text: str, size: int, entry: State | None, like: list[str | None] | None = None) -> list[str | None]:
        """The piece that ends at each position on the path from ``entry``, if there is one.

        Pieces start within the first ``size`` characters.  Once the path has run along
        an earlier one for the length of a piece, the rest is taken from that.
        """
        piece, at = entry or ("", 0)
        last: list[str | None] = [None] * (len(text) + 1)
        last[at] = piece
        same = 0
        for i in range(at, size):
            left = last[i]
            if like is not None:
                same = same + 1 if left == like[i] else 0
                if same > self.longest:
                    return last[:i] + like[i:]
            if left is None:
                continue
            for n in range(1, self.longest + 1):
                right = text[i : i + n]
                if n > 1 and right not in self._beginnings or i + n > len(text):
                    break
                if (n == 1 or right in self._ids) and (not left or self._may_meet(left, right)):
                    last[i + n] = right
        return last

    def transfer(self, before: str, text: str, after: str) -> np.ndarray:
        """Weights from each state at the part's start to each at its end: 0, or minus infinity if no path leads there."""
        entries, exits = self.states(before, text), self.states(text, after)
        weights = np.full((len(entries), len(exits)), -np.inf, np.float32)
        if entries == exits == [None]:
            return np.zeros((1, 1), np.float32)
        path = None
        for row, entry in enumerate(entries):
            path = self._walk(text + after, len(text), entry, path)
            for column, leave in enumerate(exits):
                piece, over = leave or (path[len(text)], 0)
                if piece is not None and path[len(text) + over] == piece:
                    weights[row, column] = 0
        return weights

    def trace(self, before: str, text: str, after: str, entry: int, leave: int) -> list[int]:
        """IDs of the pieces that start in a part, given its states by their places in :meth:`states`."""
        if not before and not after:
            # The encoder's own first space stands for the one that the part begins with.
            bare = int(text.startswith("\n"))
            return self._processor.encode(text[1 - bare :])[bare:] or self.ids(" ")
        start, end = self.states(before, text)[entry], self.states(text, after)[leave]
        path = self._walk(text + after, len(text), start)
        at, first = len(text) + (end[1] if end else 0), start[1] if start else 0
        pieces = []
        while at > first:
            pieces.append(path[at])
            at -= len(path[at])
        return [k for piece in reversed(pieces) for k in self.ids(piece)]


def join_parts(matrices: list[np.ndarray]) -> list[tuple[int, int]]:
    """The states at the start and end of each part on the best path through all of them."""
    reached = [np.zeros(1, np.float32)]
    for weights in matrices:
        reached.append((reached[-1][:, None] + weights).max(axis=0))
    leave, found = 0, []
    for weights, best in zip(reversed(matrices), reversed(reached[:-1]), strict=True):
        entry = int(np.argmax(best + weights[:, leave]))
        found.append((entry, leave))
        leave = entry
    return found[::-1]


def _matrices_joined(group: pa.Table) -> pa.Table:
    group = group.sort_by("part")
    sizes = zip(group["entries"].to_pylist(), group["weights"], strict=True)
    entry, leave = zip(*join_parts([w.values.to_numpy().reshape(n, -1) for n, w in sizes]), strict=True)
    columns = [group["text_key"], group["part"], pa.array(entry, pa.int32()), pa.array(leave, pa.int32())]
    return pa.table(columns, names=["text_key", "part", "entry", "leave"])


def encode_in_parts(texts: DataFrame, model: Broadcast[bytes], size: int) -> DataFrame:
    """``text_key`` (SHA-256) and ``token_ids`` of each different ``text``, none of them null.

    Parts of about ``size`` characters are encoded by different tasks.  What is gathered per
    text is one small matrix a part, and in the end its IDs.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = PieceScan(model.value)
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                key = sha256(text.encode()).hexdigest()
                for part, around in enumerate(scan.split(text, size)):
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (key, part, *around)], ["text_key", "part", "before", "text", "after"])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = PieceScan(model.value)
        for batch in batches:
            weights = [scan.transfer(*around) for around in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            flat = pa.array([w.ravel() for w in weights], pa.list_(pa.float32()))
            entries = pa.array([len(w) for w in weights], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], entries, flat], ["text_key", "part", "entries", "weights"])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = PieceScan(model.value)
        for batch in batches:
            ids = [scan.trace(*row) for row in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(ids, pa.list_(pa.int32()))], ["text_key", "part", "ids"])

    keys = "text_key string, part long"
    parts = texts.select("text").mapInArrow(split, f"{keys}, before string, text string, after string").distinct()
    matrices = parts.mapInArrow(transfer, f"{keys}, entries int, weights array<float>")
    path = matrices.groupBy("text_key").applyInArrow(_matrices_joined, f"{keys}, entry int, leave int")
    traced = parts.join(path, ["text_key", "part"]).mapInArrow(trace, f"{keys}, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("part", "ids")))
    return traced.groupBy("text_key").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("token_ids"))
