"""Search for benchmark passages in training documents through a positional index.

The index is stored in segments of about a megabyte of text.  A segment lists
its distinct words and, for each word, every position in its documents.  Test
phrases are looked up a segment at a time: the positions of a phrase's rarest
word, moved back by the word's place in the phrase, are where it could start,
and each further word, from rare to frequent, must have a position that fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipmart.llm.storage import Scratch
from zipmart.llm.wordhash import ALNUM_WORD, hash_words, text_chunks

#: Phrases that executors hold at a time.
PHRASES_AT_ONCE = 200_000

_SEGMENT = "doc_ids array<long>, bounds array<int>, words binary, starts binary, positions binary"
_MATCHES = "segment long, row long, doc_id long, n_words long, spans array<array<long>>, item_ids array<long>"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            hashes, bounds = hash_words(data, offsets, ALNUM_WORD)
            order = np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else order
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([batch.column(0).slice(row, len(offsets) - 1).to_pylist()], pa.list_(pa.int64())),
                    pa.array([bounds.astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([ordered[starts].tobytes()], pa.binary()),
                    pa.array([starts.astype(np.int32).tobytes()], pa.binary()),
                    pa.array([order.astype(np.int32).tobytes()], pa.binary()),
                ],
                ["doc_ids", "bounds", "words", "starts", "positions"],
            )


def positional_index(documents: DataFrame) -> DataFrame:
    """Index segments of all documents (``doc_id``, ``text``); a null text has no words."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_segments, _SEGMENT)


def _phrase_blocks(items: DataFrame, width: int) -> Iterator[dict[str, np.ndarray]]:
    """The items' word windows in blocks: word hashes (one row a window), lengths, item numbers."""
    rows, lengths, owners, ids, held = [], [], [], [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("string")).toLocalIterator():
        for _, data, offsets in text_chunks(pa.array([text], pa.string())):
            words, _ = hash_words(data, offsets, ALNUM_WORD)
            if not len(words):
                continue
            length = min(width, len(words))
            windows = np.zeros((len(words) - length + 1, width), dtype=np.uint64)
            windows[:, :length] = np.lib.stride_tricks.sliding_window_view(words, length)
            rows.append(windows)
            lengths.append(np.full(len(windows), length))
            owners.append(np.full(len(windows), len(ids)))
            ids.append(item_id)
            held += len(windows)
        if held >= PHRASES_AT_ONCE:
            yield {"words": np.concatenate(rows), "lengths": np.concatenate(lengths), "owners": np.concatenate(owners), "ids": ids}
            rows, lengths, owners, ids, held = [], [], [], [], 0
    rows.append(np.zeros((0, width), dtype=np.uint64))
    lengths.append(np.empty(0, np.int64))
    owners.append(np.empty(0, np.int64))
    yield {"words": np.concatenate(rows), "lengths": np.concatenate(lengths), "owners": np.concatenate(owners), "ids": ids}


def find_phrases(
    segment: dict[str, np.ndarray], words: np.ndarray, lengths: np.ndarray, slack: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All matches of the phrases in a segment: phrase number, first and last word position.

    With ``slack`` 0 a match is exact.  Otherwise each word may stand up to
    ``slack`` places from where an exact match around the rarest word has it.
    """
    known, starts, positions, bounds = (segment[k] for k in ("words", "starts", "positions", "bounds"))
    none = np.empty(0, np.int64)
    if not len(known) or not len(words):
        return none, none, none
    counts = np.diff(np.append(starts, len(positions)))
    used = np.arange(words.shape[1]) < lengths[:, None]
    term = np.minimum(np.searchsorted(known, words), len(known) - 1)
    there = (known[term] == words) | ~used
    alive = np.flatnonzero(there.all(axis=1))
    term, used = term[alive], used[alive]
    frequency = np.where(used, counts[term], np.iinfo(np.int64).max)
    order = np.argsort(frequency, axis=1, kind="stable")
    rarest = order[:, 0]
    row = np.arange(len(alive))
    first_term = term[row, rarest]
    size = counts[first_term]
    phrase = np.repeat(row, size)
    at = np.repeat(starts[first_term] - np.cumsum(size) + size, size) + np.arange(size.sum())
    begin = positions[at].astype(np.int64) - rarest[phrase]
    low = high = positions[at].astype(np.int64)
    # One sorted array of (word, position) answers every "is this word there?".
    postings = (np.repeat(np.arange(len(known), dtype=np.int64), counts) << 32) | positions
    for step in range(1, words.shape[1]):
        column = order[phrase, step]
        asked = used[phrase, column]
        wanted = begin + column
        base = term[phrase, column].astype(np.int64) << 32
        found = np.minimum(np.searchsorted(postings, base | np.maximum(wanted - slack, 0)), len(postings) - 1)
        place = postings[found] - base
        keep = ~asked | ((place >= wanted - slack) & (place <= wanted + slack))
        place = np.where(asked, place, low)
        phrase, begin, low, high = phrase[keep], begin[keep], np.minimum(low, place)[keep], np.maximum(high, place)[keep]
    inside = np.searchsorted(bounds, low, "right") == np.searchsorted(bounds, high, "right")
    return alive[phrase[inside]], low[inside], high[inside]


def _search(block: Broadcast, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        for batch in batches:
            for row in batch.to_pylist():
                segment = {
                    "words": np.frombuffer(row["words"], np.uint64),
                    "starts": np.frombuffer(row["starts"], np.int32).astype(np.int64),
                    "positions": np.frombuffer(row["positions"], np.int32),
                    "bounds": np.array(row["bounds"], dtype=np.int64),
                }
                phrase, low, high = find_phrases(segment, phrases["words"], phrases["lengths"], slack)
                bounds, n = segment["bounds"], len(row["doc_ids"])
                items: list[list] = [[] for _ in range(n)]
                spans: list[list] = [[] for _ in range(n)]
                documents = np.searchsorted(bounds, low, "right") - 1
                found = np.unique(np.stack([documents, phrases["owners"][phrase]]), axis=1)
                for document, owner in found.T.tolist():
                    items[document].append(phrases["ids"][owner])
                for document, a, b in np.unique(np.stack([documents, low, high]), axis=1).T.tolist():
                    a, b = a - int(bounds[document]), b - int(bounds[document]) + 1
                    if spans[document] and a <= spans[document][-1][1]:
                        spans[document][-1][1] = max(b, spans[document][-1][1])
                    else:
                        spans[document].append([a, b])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, row["segment"])),
                        pa.array(np.arange(n)),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.diff(bounds)),
                        pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                        pa.array(items, pa.list_(pa.int64())),
                    ],
                    ["segment", "row", "doc_id", "n_words", "spans", "item_ids"],
                )

    return run


def contaminated_documents(
    documents: DataFrame, items: DataFrame, scratch: Scratch, width: int = 13, slack: int = 0
) -> DataFrame:
    """Mark the words of each document that lie inside a passage of a benchmark item.

    A passage is any ``width`` consecutive words of an item (``item_id``,
    ``text``), or all words of a shorter one; ``slack`` also accepts matches
    whose words moved by so many places.  Returns one row per document:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside matches), ``spans``
    (their ``[first word, end)`` ranges) and ``item_ids`` (items that match).

    Texts without words match nothing; so does an item without words.  Items
    with a null ``item_id`` mark words but are not listed.  Items that share an
    ID are listed once.  Repeated rows of a document give one row each.
    """
    index = positional_index(documents).withColumn("segment", F.monotonically_increasing_id())
    index = scratch.store(index, "positional-index")
    found = []
    for block in _phrase_blocks(items, width):
        search = _search(scratch.spark.sparkContext.broadcast(block), slack)
        found.append(scratch.store(index.mapInArrow(search, _MATCHES), "matches", keep=True))
    result = found[0]
    if len(found) > 1:
        result = (
            reduce(DataFrame.union, found)
            .groupBy("segment", "row", "doc_id", "n_words")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("item_ids")).alias("item_ids"))
            .withColumn("spans", _merged(F.array_sort("spans")))
        )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return result.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", F.array_distinct(F.array_compact("item_ids")).alias("item_ids"))


def _merged(spans: Column) -> Column:
    """Join sorted ranges that touch or overlap."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.array(last[0], F.greatest(last[1], span[1]))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))[1] >= span[0]), joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<array<long>>"), add)
