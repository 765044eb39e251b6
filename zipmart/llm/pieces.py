"""SentencePiece encoding and decoding of whole documents.

A piece never holds a space after another character, nor a line break beside
one, so a text falls apart into independent units: a word with the spaces or
the line break before it.  Each distinct unit
is encoded once per task and reused.  Giant texts are encoded by several tasks
at once (see :mod:`zipmart.llm.piece_scan`).  The IDs equal those of encoding
the text as one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from zipmart.llm.piece_scan import encode_in_parts
from zipmart.llm.wordhash import hash_spans, text_chunks

_SPACE, _LINE_BREAK = 0x20, 0x0A
_REMEMBERED = 400_000  # units whose IDs a worker keeps
_DECODED_AT_ONCE = 400_000  # IDs
#: Texts of more than twice as many characters are encoded in parts of about this size.
PART_CHARS = 1 << 15


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start : start + length]`` over all pairs."""
    total = np.cumsum(lengths)
    return values[np.repeat(starts - total + lengths, lengths) + np.arange(total[-1] if len(total) else 0)]


class PieceCodec:
    """Encodes and decodes with one SentencePiece model, remembering the units it has seen."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._space = self._processor.piece_to_id("▁")
        self._forget()
        pieces = []
        for k in range(self._processor.get_piece_size()):
            piece = self._processor.id_to_piece(k)
            if self._processor.is_byte(k):
                pieces.append(bytes([int(piece[1:-1], 16)]))
            elif self._processor.is_control(k) or self._processor.is_unknown(k):
                pieces.append(b"")
            else:
                pieces.append(piece.replace("▁", " ").encode())
        self._piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._piece_sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        self._piece_starts = np.cumsum(self._piece_sizes) - self._piece_sizes

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)  # sorted
        self._starts = self._sizes = np.empty(0, np.int64)
        self._ids = np.empty(0, np.int32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, bare: np.ndarray) -> None:
        """Encode the distinct units that are not remembered yet."""
        if len(self._hashes) > _REMEMBERED:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != hashes[inside]
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        encoded = self._processor.encode(texts, num_threads=1)
        encoded = [ids or [self._space] for ids in encoded]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        begin = len(self._ids) + np.cumsum(sizes) - sizes + bare[new]
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum()))])
        self._hashes = np.insert(self._hashes, at[new], hashes[new])
        self._starts = np.insert(self._starts, at[new], begin)
        self._sizes = np.insert(self._sizes, at[new], sizes - bare[new])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token IDs of the texts of a chunk, and where each text's IDs begin (with the end)."""
        space = data == _SPACE
        first = np.zeros(len(data) + 1, dtype=bool)
        first[offsets] = True
        cut = first[:-1].copy()
        line_break = data == _LINE_BREAK
        word = space[1:] & ~space[:-1]
        # The character that pieces write for a space joins with the spaces behind it.
        after_sign = [m.end() for m in re.finditer("▁".encode(), data.tobytes())]
        word[np.array([at for at in after_sign if at < len(data)], np.int64) - 1] = False
        cut[1:] |= word | line_break[1:]
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        # The encoder puts a space before each unit, which stands for the unit's first one.
        # Before a line break inside a text there is none, so its ID is dropped.
        inner = ~first[starts]
        bare = inner & line_break[starts]
        content = starts + (inner & ~bare)
        hashes = hash_spans(data, content, ends) ^ bare.astype(np.uint64)
        hashes, rows, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, hashes, content[rows], ends[rows], bare[rows])
        at = np.searchsorted(self._hashes, hashes)[inverse]
        lengths = self._sizes[at]
        ids = gather(self._ids, self._starts[at], lengths)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of several ID sequences, and where each begins (with the end)."""
        lengths = self._piece_sizes[ids]
        data = gather(self._piece_bytes, self._piece_starts[ids], lengths)
        offsets = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        # The space that encoding put before the text goes.
        lead = offsets[:-1][np.diff(offsets) > 0]
        lead = lead[data[lead] == _SPACE]
        keep = np.ones(len(data), dtype=bool)
        keep[lead] = False
        return data[keep], offsets - np.searchsorted(lead, offsets)


def _others(df: DataFrame, own: tuple[str, ...]) -> list[str]:
    return [f"`{c}`" for c in df.columns if c.lower() not in own]


def _with(df: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*df.schema, StructField(name, kind)])


def encode_documents(documents: DataFrame, model: bytes, part_chars: int = PART_CHARS) -> DataFrame:
    """Add ``token_ids``, the IDs of the whole ``text`` under a SentencePiece model file's content.

    Null and empty texts have no IDs.  An input column named ``token_ids`` is replaced.
    Texts of more than twice ``part_chars`` characters are dealt out in parts.
    """
    model = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0)):
                ids, bounds = codec.encode(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "token_ids"])

    texts = documents.select(F.col("text").cast("string").alias("text"), *_others(documents, ("text", "token_ids")))
    giant = F.coalesce(F.char_length("text") > 2 * part_chars, F.lit(False))
    encoded = texts.where(~giant).mapInArrow(run, _with(texts, "token_ids", ArrayType(IntegerType())))
    giants = texts.where(giant)
    rows = giants.select(F.struct("*").alias("row"), F.sha2("text", 256).alias("text_key"))
    encoded = encoded.union(rows.join(encode_in_parts(giants, model, part_chars), "text_key").select("row.*", "token_ids"))
    return encoded.select(*[f"`{c}`" for c in documents.columns if c.lower() != "token_ids"], "token_ids")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for (empty for null)."""
    model = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            ends = np.cumsum(batch.column(0).value_lengths().fill_null(0).to_numpy())
            row = 0
            while row < len(batch):
                done = ends[row - 1] if row else 0
                end = max(int(np.searchsorted(ends, done + _DECODED_AT_ONCE, side="right")), row + 1)
                part = batch.slice(row, end - row)
                data, offsets = codec.decode(part.column(0).flatten().to_numpy(), np.concatenate([[0], ends[row:end] - done]))
                buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
                texts = pa.LargeStringArray.from_buffers(len(part), *buffers).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])
                row = end

    ids = encoded.select("token_ids", *_others(encoded, ("token_ids", "decoded")))
    return ids.mapInArrow(run, _with(ids, "decoded", StringType())).select(*_others(encoded, ("decoded",)), "decoded")
