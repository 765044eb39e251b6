"""Near-duplicate embedding vectors by cosine similarity within a label.

Vectors are scaled to unit length and rounded to 8-bit integers with one scale
per vector.  Blocks of a label are compared as integer matrix products, and a
bound on each vector's rounding error shows which pairs can reach the
threshold.  Only those are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.llm.components import connected_components
from zipmart.llm.storage import Scratch

#: Vectors in a block; two blocks are compared at a time.
BLOCK_VECTORS = 2048


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, scales and the exact length of each vector's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose cosine is at least ``threshold``, ascending by left row.

    With x = q + e for both vectors, x.y differs from q.q' by at most
    |e| |y| + |q| |e'|, where |y| = 1 and |q| <= 1 + |e|.
    """
    unit_left = left / np.linalg.norm(left, axis=1, keepdims=True)
    unit_right = right / np.linalg.norm(right, axis=1, keepdims=True)
    codes_left, scale_left, error_left = quantise(unit_left)
    codes_right, scale_right, error_right = quantise(unit_right)
    # Products of 8-bit codes are whole numbers that single precision holds exactly up to 1,040 terms.
    exact = np.float32 if left.shape[1] <= 1040 else np.float64
    products = codes_left.astype(exact) @ codes_right.astype(exact).T
    reach = products * scale_left[:, None] * scale_right + error_left[:, None] + (1 + error_left[:, None]) * error_right
    rows, columns = np.nonzero(reach >= threshold - 1e-9)
    keep = np.empty(len(rows), dtype=bool)
    for first in range(0, len(rows), 1 << 16):
        part = slice(first, first + (1 << 16))
        a, b = left[rows[part]], right[columns[part]]
        keep[part] = np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b)) >= threshold
    return rows[keep], columns[keep]


def _smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``ids`` that each row reaches over the links between rows ``a`` and ``b``."""
    reached = ids.copy()
    while True:
        before = reached.copy()
        np.minimum.at(reached, a, before[b])
        np.minimum.at(reached, b, reached[a])
        if (reached == before).all():
            return reached


def _compare(threshold: float):
    """For a pair of blocks: how many vectors each one is linked with, and the smallest that it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, others = np.array(pair["ids"]), np.array(pair["other_ids"])
                left = np.frombuffer(pair["vectors"], np.float64).reshape(len(ids), -1)
                right = np.frombuffer(pair["other_vectors"], np.float64).reshape(len(others), -1)
                a, b = linked_pairs(left, right, threshold)
                if pair["block"] == pair["other_block"]:
                    a, b = a[a != b], b[a != b]
                    counts = np.bincount(a, np.array(pair["other_copies"])[b], len(ids))
                else:
                    to_left = np.bincount(a, np.array(pair["other_copies"])[b], len(ids))
                    to_right = np.bincount(b, np.array(pair["copies"])[a], len(others))
                    counts, b = np.concatenate([to_left, to_right]), b + len(ids)
                    ids = np.concatenate([ids, others])
                reached, found = _smallest_reachable(ids, a, b), counts > 0
                columns = [ids[found], counts[found].astype(np.int64), reached[found]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "n", "reached"])

    return run


def _packed(key: tuple, block: pa.Table) -> pa.Table:
    vectors = block["vector"].combine_chunks()
    vectors = vectors.flatten().to_numpy().astype(np.float64).tobytes()
    fixed = {n: pa.array([k.as_py()], t) for n, k, t in zip(("label", "dimensions", "block"), key, (pa.string(), pa.int32(), pa.int32()), strict=True)}
    return pa.table({**fixed, "ids": pa.array([block["id"].to_pylist()], pa.list_(pa.int64())),
                     "copies": pa.array([block["copies"].to_pylist()], pa.list_(pa.int64())), "vectors": pa.array([vectors], pa.binary())})


def similar_vectors(embeddings: DataFrame, scratch: Scratch, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``.  Returns one
    row per input row: ``vec_id``, ``n_links`` (other vectors linked with it),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept``.

    Rows with a null label, and vectors that are null, empty, all zero or hold
    a null or non-finite number, link with nothing; nor do vectors of different
    length.  Equal vectors are compared once and counted as often as they occur.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = scratch.store(
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector")).withColumn("usable", usable),
        "vectors",
    )
    distinct = scratch.store(
        rows.where("usable").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("dimensions", F.size("vector")),
        "distinct-vectors",
    )
    blocks = distinct.groupBy("label", "dimensions").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    blocks = scratch.store(blocks, "label-sizes")
    placed = distinct.join(blocks, ["label", "dimensions"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    schema = "label string, dimensions int, block int, ids array<long>, copies array<long>, vectors binary"
    packed = placed.select("label", "dimensions", "block", "id", "copies", "vector").groupBy("label", "dimensions", "block").applyInArrow(_packed, schema)
    packed = scratch.store(packed, "blocks").join(blocks, ["label", "dimensions"])
    other = packed.select("label", "dimensions", F.explode(F.sequence(F.lit(0), "block")).alias("block"), F.col("block").alias("other_block"),
                          F.col("ids").alias("other_ids"), F.col("copies").alias("other_copies"), F.col("vectors").alias("other_vectors"))
    own = packed.withColumn("other_block", F.explode(F.sequence("block", F.col("blocks") - 1))).drop("blocks")
    pairs = own.join(other, ["label", "dimensions", "block", "other_block"]).drop("label", "dimensions")
    found = scratch.store(pairs.mapInArrow(_compare(threshold), "id long, n long, reached long"), "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")), scratch)
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    merged = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "vector", F.lit(True).alias("usable"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    result = rows.join(merged, ["label", "vector", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return scratch.store(result, "similar-vectors", keep=True).withColumn("kept", F.col("vec_id") == F.col("component_id"))
