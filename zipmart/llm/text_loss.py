"""How much more a document resembles a target collection than the whole corpus.

Two word-pair models, one of the target and one of all documents, share a
vocabulary: every word that occurs, and the boundary that leads each text.  A
document's score is the mean, over its words, of the target model's loss less
the background model's.  Low scores mark text like the target.

All words and word pairs are counted, however rare.  No task holds all counts:
documents are dealt into parts, and a part sends each of its distinct words and
pairs once, with its own counts, to the bucket of hashes that they fall in.
There the counts are added up, and each part gets back the totals of what it
sent.  So a frequent pair costs a bucket one entry a part, not one a document.
Words and pairs are told apart by 63 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.llm.storage import Scratch
from zipmart.llm.wordhash import CHUNK_BYTES, SPACED_WORD, hash_words, mix, text_chunks

#: Text in a part, which bounds a task's memory; the number of parts and of buckets grows with the corpus.
PART_BYTES = 1 << 24
_LEAST_BITS = 6  # 64 parts at least, for small inputs to use all cores
_PRIOR = 5.0  # weight of the single-word estimate, in words
_BOUNDARY = np.uint64(0)
_WORD = np.uint64(1)  # lowest bit of a key: set for words, clear for pairs
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "part int, bucket int, keys binary, background binary, target binary"
_TOTALS = "part int, bucket int, background binary, target binary, words array<long>"


def _packed(values: np.ndarray) -> bytes:
    """The values' lowest bytes, then their second bytes and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel() for x in column]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them."""
    distinct, at = np.unique(values, return_inverse=True)
    return distinct, at.astype(np.int32)


class _Words:
    """The words of some texts, each text led by a boundary, and the distinct keys of words and pairs.

    ``keys`` is sorted; ``at`` has each word's place in it, and ``pairs_at``
    that of the pair ending at each word in ``ends``, which are all but boundaries.
    """

    def __init__(self, chunks: Iterable[tuple[int, np.ndarray, np.ndarray]]):
        rows, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for _, data, offsets in chunks:
            words, bounds = hash_words(data, offsets, SPACED_WORD)
            rows.append(np.insert(words, bounds[:-1], _BOUNDARY))
            sizes.append(np.diff(bounds))
        row, self.sizes = np.concatenate(rows), np.concatenate(sizes)
        is_word = np.ones(len(row), dtype=bool)
        is_word[np.cumsum(self.sizes + 1) - self.sizes - 1] = False
        self.ends = np.flatnonzero(is_word)
        pairs = mix(row[self.ends - 1] * _FACTOR + row[self.ends]) & ~_WORD
        # Words and pairs are sorted one after the other, as sorting takes several times their memory.
        words, at = _distinct(row | _WORD)
        pairs, pairs_at = _distinct(pairs)
        keys = np.concatenate([words, pairs])
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int32)
        place[order] = np.arange(len(keys), dtype=np.int32)
        self.keys, self.at, self.pairs_at = keys[order], place[at], place[len(words) :][pairs_at]

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen texts."""
        counts = np.bincount(self.at[np.repeat(chosen, self.sizes + 1)], minlength=len(self.keys))
        counts += np.bincount(self.pairs_at[np.repeat(chosen, self.sizes)], minlength=len(self.keys))
        return counts.astype(np.uint32)


def _documents(rows: pa.Table) -> tuple[pa.ChunkedArray, _Words]:
    """IDs and words of a part's documents."""
    texts = rows.filter(pc.invert(rows["is_mark"]))
    return texts["doc_id"], _Words(chunk for texts in texts["text"].chunks for chunk in text_chunks(texts))


def _bucket_rows(part: int, bits: int, words: _Words, background: np.ndarray, target: np.ndarray) -> pa.Table:
    """One row for every bucket, also for those that get no keys."""
    n = 1 << bits
    cuts = np.searchsorted(words.keys, np.arange(1, n, dtype=np.uint64) << np.uint64(64 - bits))
    columns = [pa.array([_packed(x) for x in np.split(values, cuts)], pa.binary()) for values in (words.keys, background, target)]
    return pa.table([np.full(n, part, np.int32), np.arange(n, dtype=np.int32), *columns], ["part", "bucket", "keys", "background", "target"])


def _count_documents(bits: int):
    """Count a part's words and pairs, in all its documents and in those marked as target."""

    def run(rows: pa.Table) -> pa.Table:
        ids, words = _documents(rows)
        chosen = pc.is_in(ids, rows.filter(rows["is_mark"])["doc_id"], skip_nulls=True).to_numpy()
        return _bucket_rows(rows["part"][0].as_py(), bits, words, words.count(np.ones_like(chosen)), words.count(chosen))

    return run


def _count_target(bits: int):
    """Count texts that are no documents; as part -1 they get nothing back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = text_chunks(batch.column(0))
            while some := list(islice(chunks, PART_BYTES // CHUNK_BYTES)):
                words = _Words(some)
                counts = words.count(np.ones(len(words.sizes), dtype=bool))
                yield from _bucket_rows(-1, bits, words, np.zeros_like(counts), counts).to_batches()

    return run


def _add_up(rows: pa.Table) -> pa.Table:
    """Totals of one bucket's keys, sent back to each part in the order of its keys.

    ``words`` has the bucket's distinct words, and how often words of it occur in all documents and in the target.
    """
    sent = _unpacked(rows["keys"], np.uint64)
    keys, at = np.unique(np.concatenate(sent), return_inverse=True)
    totals = [
        np.bincount(at, np.concatenate(_unpacked(rows[name], np.uint32)), len(keys)).astype(np.int64) for name in ("background", "target")
    ]
    is_word = (keys & _WORD).astype(bool)
    words = [int(is_word.sum()), *(int(total[is_word].sum()) for total in totals)]
    own = np.split(at, np.cumsum([len(x) for x in sent])[:-1])
    back = [(part, places) for part, places in zip(rows["part"].to_pylist(), own, strict=True) if part >= 0]
    columns = [
        pa.array([part for part, _ in back], pa.int32()),
        pa.array([rows["bucket"][0].as_py()] * len(back), pa.int32()),
        *(pa.array([_packed(total[places]) for _, places in back], pa.binary()) for total in totals),
        pa.array([words] * len(back), pa.list_(pa.int64())),
    ]
    return pa.table(columns, ["part", "bucket", "background", "target", "words"])


def _score(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """Mean losses of a part's documents."""
    ids, words = _documents(rows)
    totals = totals.sort_by("bucket")
    distinct, of_all, of_target = np.sum(totals["words"].to_pylist(), axis=0)
    n, means = words.sizes, []
    for name, size in (("target", of_target), ("background", of_all)):
        counts = np.concatenate(_unpacked(totals[name], np.int64))
        single = (counts[words.at[words.ends]] + 1) / (size + distinct)
        before = counts[words.at[words.ends - 1]]
        losses = np.log(before + _PRIOR) - np.log(counts[words.pairs_at] + _PRIOR * single)
        means.append(np.bincount(np.repeat(np.arange(len(n)), n), losses, len(n)) / np.maximum(n, 1))
    return pa.table([ids, n, *means], ["doc_id", "n_words", "target_loss", "background_loss"])


def target_likeness(documents: DataFrame, target: DataFrame, scratch: Scratch, members: DataFrame | None = None) -> DataFrame:
    """Cross-entropy difference of every document between ``target`` and all of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``, ``target`` a ``text``.  With
    ``members`` only the rows of ``target`` whose ``doc_id`` it holds count; if
    ``target`` is ``documents`` itself, they are marked where they are counted.

    Returns ``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` (mean
    per word) and ``score``, their difference.  Texts without words have losses
    and a score of 0.  With an empty target its model finds all words equally likely.
    """
    doc_id, text = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    texts = documents.select(doc_id, text, F.lit(False).alias("is_mark"))
    others, marks = None, scratch.spark.createDataFrame([], "doc_id long")
    if members is None:
        others = target.select(text)
    elif target is documents:
        marks = members.select(doc_id).where("doc_id is not null")
    else:
        others = target.join(members.select("doc_id"), "doc_id", "left_semi").select(text)
    n_bytes = sum(x.agg(F.sum(F.octet_length("text"))).first()[0] or 0 for x in (texts, others) if x is not None)
    bits = max(_LEAST_BITS, (n_bytes // PART_BYTES).bit_length())

    # Texts without an ID are dealt by their content.
    part = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1 << bits)).cast("int").alias("part")
    rows = texts.unionByName(marks.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_mark")))
    dealt = rows.select(part, "doc_id", "text", "is_mark").repartition("part")
    counts = dealt.groupBy("part").applyInArrow(_count_documents(bits), _COUNTS)
    if others is not None:
        counts = counts.unionByName(others.mapInArrow(_count_target(bits), _COUNTS))
    totals = counts.groupBy("bucket").applyInArrow(_add_up, _TOTALS)
    scored = dealt.groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(
        _score, "doc_id long, n_words long, target_loss double, background_loss double"
    )
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
