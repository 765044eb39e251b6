"""Hard negatives for contrastive training: vectors of other labels that score close to a true neighbour.

Scores are exact integer inner products of scaled vectors, found by table lookup.
For every eight dimensions of an anchor, a table holds the sums of all 256
subsets.  A candidate is cut into bit planes, whose bytes are the subsets to look
up; shifting and adding the planes gives the whole product.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components are scaled by this and rounded down.
SCALE = 256
#: Scaled components are cut to this size, so that scores fit into 64 bits.
LARGEST = 1 << 25
#: Candidates that one task holds, unless more tasks are idle.
BLOCK = 65536
_SMALLEST_BLOCK = 2048
_ANCHORS_AT_ONCE = 128
_CANDIDATES_AT_ONCE = 2048

# --------------------------------------------------------------------------- scores


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each eight dimensions, by (group of dimensions, subset, anchor)."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit : bit + 1]
    return sums


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of two's-complement ``values`` as bytes, by (plane, group of eight dimensions, row); the last is the sign."""
    size = int(max(values.max(initial=0), -1 - values.min(initial=0)))
    planes = [np.packbits((values >> p) & 1 != 0, axis=1, bitorder="little").T for p in range(size.bit_length() + 1)]
    return np.ascontiguousarray(planes)


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Scores by (row, anchor)."""
    scores = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for first in range(0, len(scores), _CANDIDATES_AT_ONCE):
        part = slice(first, first + _CANDIDATES_AT_ONCE)
        for p, plane in enumerate(planes):
            found = sums[0][plane[0, part]]
            for table, subsets in zip(sums[1:], plane[1:]):
                found += table[subsets[part]]
            scores[part] += (found << p) * (-1 if p == len(planes) - 1 else 1)
    return scores


def _scaled(vectors: pa.Array) -> np.ndarray:
    """Integer rows of equal length, a multiple of eight; short vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(-(-int(sizes.max(initial=0)) // 8), 1) * 8), np.int64)
    scaled = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.clip(scaled, -LARGEST, LARGEST)
    return out


class _Candidates:
    """The candidates of one task, by ascending ID; of rows that repeat an ID, the first by label and vector."""

    def __init__(self, rows: pa.Table):
        ids, labels, values = rows["id"].to_numpy(), rows["label"].to_numpy(), _scaled(rows["vector"].combine_chunks())
        order = np.lexsort((*values.T[::-1], labels, ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
        self.ids, self.labels = ids[order], labels[order]
        self.planes = bit_planes(values[order])
        self.groups = self.planes.shape[1]

    def scores(self, anchors: np.ndarray, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        shared = min(self.groups, anchors.shape[1] // 8)
        anchors = anchors[:, : 8 * shared]
        bound = int(np.abs(anchors).sum(axis=1).max(initial=0)) << len(self.planes)
        return inner_products(self.planes[:, :shared, rows], subset_sums(anchors.astype(np.int32 if bound < 1 << 31 else np.int64)))


# --------------------------------------------------------------------------- search


def _scan(search, names: list[str]):
    """Gather the candidates of a task, which come first, then search them for each batch of anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, candidates = [], None
        for batch in batches:
            is_anchor = batch.column("is_anchor").to_numpy(zero_copy_only=False)
            first = int(np.searchsorted(is_anchor, True))
            if first:
                held.append(batch.slice(0, first))
            anchors = batch.slice(first)
            if not len(anchors) or not held:
                continue
            candidates = candidates or _Candidates(pa.Table.from_batches(held))
            for start in range(0, len(anchors), _ANCHORS_AT_ONCE):
                rows = list(search(candidates, anchors.slice(start, _ANCHORS_AT_ONCE)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows)], names)

    return run


def _best_of_own_label(most: int):
    def search(candidates: _Candidates, anchors: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        ids, labels, values = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _scaled(anchors["vector"])
        for label in np.unique(labels):
            own, rows = np.flatnonzero(labels == label), np.flatnonzero(candidates.labels == label)
            scores = candidates.scores(values[own], rows)
            best = np.argsort(-scores, axis=0, kind="stable")[: most + 1]
            for column, anchor in enumerate(ids[own]):
                found = best[:, column][candidates.ids[rows[best[:, column]]] != anchor][:most]
                yield np.full(len(found), anchor), candidates.ids[rows[found]], scores[found, column]

    return search


def _best_in_windows(most: int, low: int, high: int):
    def search(candidates: _Candidates, anchors: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        scores = candidates.scores(_scaled(anchors["vector"]))
        rows = zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist())
        for column, (anchor, label, positives) in enumerate(rows):
            wanted = [p["score"] for p in positives]
            own = 100 * scores[:, column].astype(np.int64)
            near = np.flatnonzero((candidates.labels != label) & (own >= low * min(wanted)) & (own <= high * max(wanted)))
            near = near[np.argsort(-own[near], kind="stable")]
            for positive in positives:
                score = positive["score"]
                found = near[(own[near] >= low * score) & (own[near] <= high * score)][:most]
                size = len(found)
                yield np.full(size, anchor), np.full(size, positive["id"]), np.full(size, score), candidates.ids[found], scores[found, column]

    return search


def _first(found: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
    """The ``most`` best rows per key with their ``rank``; Spark cuts each task's rows down before it shuffles them."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(other))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """The best-scoring rows of other labels for each anchor and each of its positives.

    ``vectors`` has an integer ``vec_id``, an integer ``label`` and ``embedding``;
    ``is_anchor`` picks the anchors.  An anchor's positives are the ``positives``
    other rows of its label with the highest scores.  A negative's score lies
    between ``low`` and ``high`` percent of the positive's.  Ties go to the smaller
    ID.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, at most ``negatives`` ranks per pair.

    Rows with a null ID, label, vector or component, or a component that is not
    finite, take no part.  A shorter vector counts as if it ended in zeros.  Of
    rows that repeat an ID one counts.  Every anchor meets every row: candidates
    are dealt into blocks by ID, and the anchors are sent to each block.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor")
    )
    total, tasks = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-total // BLOCK), min(tasks, -(-total // _SMALLEST_BLOCK)), 1)
    candidates = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_anchor"), "id", "label", "vector")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def search(anchors: DataFrame, run, schema: str) -> DataFrame:
        sent = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_anchor"), "*")
        dealt = candidates.unionByName(sent, allowMissingColumns=True).repartitionById(blocks, "block").sortWithinPartitions("is_anchor")
        return dealt.mapInArrow(_scan(run, [c.split()[0] for c in schema.split(", ")]), schema)

    own = search(anchors, _best_of_own_label(positives), "anchor_id long, id long, score long")
    own = _first(own, ["anchor_id"], "score", "id", positives)
    wanted = own.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = search(
        anchors.join(wanted, "id"),
        _best_in_windows(negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    best = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
