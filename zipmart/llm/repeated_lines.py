"""Removal of lines that many documents share.

The hashes of repeated lines are split into shards.  Each shard gets a minimal
perfect hash, which indexes compact arrays: a fingerprint, the number of
documents and the largest document ID.  Documents then look their lines up in
these arrays while they are scanned, so neither lines nor texts are shuffled
for the removal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.llm.perfect_hash import PerfectHash
from zipmart.llm.storage import Scratch

#: Line hashes per shard, and shards that executors hold at a time (about 25 bytes a line).
SHARD_LINES = 1 << 18
SHARDS_AT_ONCE = 16

_BLANKS = " \t\n\r\x0b\x0c"
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _line_hashes(lines: list[str], min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the lines that are long enough, and their 128-bit hashes as two columns."""
    at, digests = [], []
    for k, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(_BLANKS)
            if len(key) >= min_chars:
                at.append(k)
                digests.append(hashlib.blake2b(key.encode().translate(_LOWER), digest_size=16).digest())
    return np.array(at, dtype=np.int64), np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _long_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                if text is None or len(text) < min_chars:
                    continue
                hashes = np.unique(_line_hashes(text.split("\n"), min_chars)[1].view(np.int64), axis=0)
                if len(hashes):
                    columns = [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(np.full(len(hashes), doc_id))]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "fingerprint", "doc_id"])

    return run


def _build_shard(key: tuple, lines: pa.Table) -> pa.Table:
    lines = lines.combine_chunks()
    keys, rows = np.unique(lines["key"].to_numpy().view(np.uint64), return_index=True)
    perfect = PerfectHash.build(keys)
    order = np.empty(len(keys), dtype=np.int64)
    order[perfect.index(keys)] = rows
    bits, sizes = perfect.to_bytes()
    arrays = [lines[c].to_numpy()[order].astype(t).tobytes() for c, t in (("fingerprint", "i8"), ("documents", "u4"), ("last", "i8"))]
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "bits": [bits], "sizes": pa.array([sizes], pa.list_(pa.int32())),
                     "fingerprints": [arrays[0]], "documents": [arrays[1]], "last": [arrays[2]]})


def line_index(documents: DataFrame, scratch: Scratch, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Perfect-hash shards over all lines that occur in at least ``min_documents`` documents."""
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = ids.where("doc_id is not null").mapInArrow(_long_lines(min_chars), "key long, fingerprint long, doc_id long")
    repeated = scratch.store(
        lines.distinct()
        .groupBy("key", "fingerprint")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
        .where(F.col("documents") >= min_documents),
        "repeated-lines",
    )
    shards = max(-(-repeated.count() // SHARD_LINES), 1)
    schema = "shard int, bits binary, sizes array<int>, fingerprints binary, documents binary, last binary"
    sharded = repeated.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
    return scratch.store(sharded.groupBy("shard").applyInArrow(_build_shard, schema), "line-index")


def _drop_lines(index: Broadcast, shards: int, min_chars: int, min_documents: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {
            r["shard"]: (PerfectHash.from_bytes(r["bits"], r["sizes"]), np.frombuffer(r["fingerprints"], np.uint64),
                         np.frombuffer(r["documents"], np.uint32), np.frombuffer(r["last"], np.int64))
            for r in index.value
        }

        def repeated(doc_id: int | None, hashes: np.ndarray) -> np.ndarray:
            drop = np.zeros(len(hashes), dtype=bool)
            shard = hashes[:, 0].view(np.int64) % shards if shards > 1 else np.zeros(len(hashes), np.int64)
            for number, (perfect, fingerprints, documents, last) in tables.items():
                rows = np.flatnonzero(shard == number)
                at = perfect.index(hashes[rows, 0])
                rows, at = rows[at >= 0], at[at >= 0]
                known = (fingerprints[at] == hashes[rows, 1]) & (documents[at] >= min_documents)
                drop[rows] = known & (last[at] != (-1 if doc_id is None else doc_id))
            return drop

        for batch in batches:
            kept, dropped = [], []
            documents = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            parts = [(text or "").split("\n") for _, text in documents]
            found = [_line_hashes(lines, min_chars) for lines in parts]
            for (doc_id, text), lines, (at, hashes) in zip(documents, parts, found, strict=True):
                gone = set(at[repeated(doc_id, hashes)].tolist()) if len(at) else ()
                kept.append("\n".join(line for k, line in enumerate(lines) if k not in gone) if gone else text or "")
                dropped.append(len(gone))
            total = pa.array(batch.column(3).to_numpy() + np.array(dropped, dtype=np.int64))
            columns = [batch.column(0), pa.array(kept, pa.string()), batch.column(2), total, *batch.columns[4:]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return run


def drop_repeated_lines(
    documents: DataFrame, scratch: Scratch, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop each line that ``min_documents`` or more documents hold, but for the largest ``doc_id``.

    Lines are compared without surrounding white space and with A-Z as a-z;
    only those of at least ``min_chars`` characters count.  Returns the input's
    columns with the remaining text in ``text`` (never null), plus ``n_lines``
    and ``n_dropped``; input columns of these two names are replaced.

    A null or empty text is one empty line.  A row without ``doc_id`` does not
    count as a document and keeps no repeated line.  Rows that repeat a
    ``doc_id`` are one document.  The index is read in groups of shards of
    bounded size, one scan of the documents for each group.
    """
    index = line_index(documents, scratch, min_chars, min_documents)
    shards = index.count()
    n_shards = max((index.agg(F.max("shard")).first()[0] or 0) + 1, 1)
    rest = [c for c in documents.columns if c.lower() not in ("doc_id", "text", "n_lines", "n_dropped")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    result = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_dropped"), *[F.col(f"`{c}`") for c in rest],
    )
    for first in range(0, n_shards if shards else 0, SHARDS_AT_ONCE):
        if first:
            result = scratch.store(result, "fewer-lines", keep=True)
        group = [r.asDict() for r in index.where(F.col("shard").between(first, first + SHARDS_AT_ONCE - 1)).collect()]
        held = scratch.spark.sparkContext.broadcast(group)
        result = result.mapInArrow(_drop_lines(held, n_shards, min_chars, min_documents), result.schema)
    return result
