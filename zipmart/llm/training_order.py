"""Token shards in a shuffled, reproducible training order.

Token IDs are packed into sequences of equal length.  A keyed permutation gives
every sequence its own slot in the training order; runs of slots form shards.
Each shard is one file of fixed-length records, so a reader finds any slot by
arithmetic and can resume anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipmart.llm.storage import Scratch
from zipmart.llm.wordhash import mix

_ROUNDS = 4
#: Two zero bytes end each record: the text writer needs a separator, and this one reads as a token.
_SEPARATOR = "\0\0"


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Slots of the given sequence numbers under a keyed permutation of ``0 .. total - 1``.

    A four-round Feistel network permutes the next even number of bits; results
    that are too large go through it again until they fall below ``total``.
    """
    half = np.uint64(max((max(total - 1, 1).bit_length() + 1) // 2, 1))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in range(_ROUNDS):
            salt = np.uint64((key * _ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def _packed(length: int, end: int):
    """Join the documents of a task, each closed by ``end``, and cut them into sequences."""

    def rows(ids: np.ndarray, first: int) -> pa.RecordBatch:
        ids = ids.reshape(-1, length)
        tokens = pa.array([x.tobytes() for x in ids], pa.binary())
        part = np.full(len(ids), TaskContext.get().partitionId())
        return pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.arange(first, first + len(ids))), tokens], ["part", "place", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, done = np.empty(0, np.uint16), 0
        for batch in batches:
            lists = batch.column(0)
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            ids = lists.flatten().to_numpy()
            if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << 16:
                raise ValueError("token IDs must lie between 0 and 65,535 to fit into 16 bits")
            ids = ids.astype(np.uint16)
            ids = np.concatenate([rest, np.insert(ids, np.cumsum(sizes), end)])
            full = len(ids) // length * length
            if full:
                yield rows(ids[:full], done)
            rest, done = ids[full:], done + full // length
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), end, np.uint16)]), done)

    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Undo the compression that sequences travel in."""
    for batch in batches:
        tokens = [zlib.decompress(x.as_py()) for x in batch.column("tokens")]
        yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.binary())], ["tokens"])


def write_training_order(
    encoded: DataFrame, path: str, scratch: Scratch, key: int = 0, length: int = 1024, end: int = 2, per_shard: int = 8192
) -> DataFrame:
    """Write the ``token_ids`` of all rows to ``path`` as shards of 16-bit records in training order.

    A record is ``length`` little-endian token IDs (below 65,536) and one zero.
    Shard k is the k-th file by name and holds the slots from ``k * per_shard``.
    Returns one row per sequence: ``slot``, ``shard``, ``byte_offset`` in the
    shard's file and ``checksum``, the CRC-32 of its IDs.

    Documents follow each other in a sequence, each closed by ``end``; null and
    empty ones are their ``end`` alone.  Only a task's last sequence is padded,
    with ``end``.  Without rows there is no record.
    """
    sequences = encoded.select("token_ids").mapInArrow(_packed(length, end), "part long, place long, tokens binary")
    sequences = scratch.store(sequences.withColumn("checksum", F.crc32("tokens")), "sequences", compression="zstd")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task that wrote sequences.
    parts = sequences.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    total = sequences.count()

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, column = pa.array(permuted(batch.column(0).to_numpy(), total, key)), batch.column(1)
            if batch.schema.names[1] == "tokens":  # a quarter smaller than as Spark's shuffle packs them
                column = pa.array([zlib.compress(x.as_py()) for x in column], pa.binary())
            yield pa.RecordBatch.from_arrays([slot, column], ["slot", batch.schema.names[1]])

    numbered = sequences.join(F.broadcast(parts), "part").withColumn("slot", F.col("first") + F.col("place"))
    placed = numbered.select("slot", "tokens").mapInArrow(slots, "slot long, tokens binary")
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    (
        placed.repartitionById(max(-(-total // per_shard), 1), shard)
        .sortWithinPartitions("slot")
        .mapInArrow(_unpacked, "tokens binary")
        .select(F.col("tokens").cast("string").alias("value"))
        .write.option("lineSep", _SEPARATOR).option("compression", "none").text(path)
    )
    listed = numbered.select("slot", "checksum").mapInArrow(slots, "slot long, checksum long")
    listed = listed.select("slot", shard.alias("shard"), (F.col("slot") % per_shard * 2 * (length + 1)).alias("byte_offset"), "checksum")
    return scratch.store(listed, "training-order", keep=True)
