"""Near-duplicate documents by sketches of their word shingles.

Documents are linked when the Jaccard similarity of their shingle sets reaches
a threshold.  Sketches (see ``sketches``) are cut into bands; documents that
agree in a whole band share a bucket and become candidates.  Every link is
confirmed on the full sets.

No bucket is expanded into its pairs.  Each member is first compared with two
members of its bucket, the smallest and one chosen by hash, which joins nearly
every group of copies.  Only buckets whose other members still belong to
several groups are then compared in full, in blocks of bounded size, leaving
out the members of the bucket's largest group among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.llm.components import connected_components
from zipmart.llm.sketches import shingle_sets, sketch_sets
from zipmart.llm.storage import Scratch
from zipmart.llm.wordhash import SPACED_WORD, hash_words, mix, text_chunks

#: Shingle hashes that one block of a bucket may hold.
BLOCK_SHINGLES = 400_000


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _sketched(width: int, bands: int, rows: int):
    size = bands * rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                sets = shingle_sets(*hash_words(data, offsets, SPACED_WORD), width)
                sketch = sketch_sets(sets, size)
                keys = np.zeros((len(sets), bands), dtype=np.uint64)
                for band in range(bands):
                    keys[:, band] = band
                    for k in range(rows):
                        keys[:, band] = mix(keys[:, band] * np.uint64(31) + sketch[:, band * rows + k])
                # Two independent sums over the distinct shingles identify a set.
                low = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                high = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(low.view(np.int64)),
                        pa.array(high.view(np.int64)),
                        pa.array([k.tobytes() if len(s) else None for k, s in zip(keys, sets, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_low", "set_high", "bands"],
                )

    return run


def _band_keys(bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
            ids = np.repeat(batch.column(0).to_numpy(), bands)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["bucket", "id"])

    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                sets = shingle_sets(*hash_words(data, offsets, SPACED_WORD), width)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), _list_array(sets)], ["id", "shingles"])

    return run


def _links_in_block(percent: int):
    """Compare the rows marked ``odd`` with all others of a block; yields confirmed links."""

    def run(key: tuple, block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        groups = block["component_id"].to_numpy()
        odd = block["odd"].to_numpy(zero_copy_only=False)
        shingles = block["shingles"].combine_chunks()
        shingles = shingles.chunk(0) if isinstance(shingles, pa.ChunkedArray) else shingles
        sizes = np.diff(shingles.offsets.to_numpy())
        flat = shingles.flatten().to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(flat, kind="stable")
        flat_sorted, owner_sorted = flat[order], owner[order]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        left, right = [], []
        for k in np.flatnonzero(odd):
            own = flat[bounds[k] : bounds[k + 1]]
            first = np.searchsorted(flat_sorted, own, "left")
            counts = np.searchsorted(flat_sorted, own, "right") - first
            at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owner_sorted[at], minlength=len(ids))
            found = (100 * shared >= percent * (sizes + sizes[k] - shared)) & (groups != groups[k])
            left.append(np.full(int(found.sum()), ids[k]))
            right.append(ids[found])
        none = np.empty(0, np.int64)
        return pa.table({"a": np.concatenate([none, *left]), "b": np.concatenate([none, *right])})

    return run


def near_duplicates(
    documents: DataFrame, scratch: Scratch, width: int = 3, percent: int = 85, bands: int = 25, rows: int = 5
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest ``doc_id`` reachable by links) and ``kept``.

    A document of fewer than ``width`` words has one shingle, its whole word
    sequence.  Null, empty and blank texts have none and link with nothing.
    Equal sets are one group whatever their number.  Repeated rows of a
    ``doc_id`` give one row each.  With the default 25 bands of 5 coordinates,
    a pair at similarity 0.85 shares no bucket once in two million pairs.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = scratch.store(
        texts.mapInArrow(
            _sketched(width, bands, rows), "doc_id long, n_shingles long, set_low long, set_high long, bands binary"
        ),
        "sketches",
    )
    same_set = ["n_shingles", "set_low", "set_high"]
    distinct = scratch.store(
        sketched.where("bands is not null").groupBy(*same_set, "bands").agg(F.min("doc_id").alias("id")), "distinct-sets"
    )
    entries = distinct.select("id", "bands").mapInArrow(_band_keys(bands), "bucket long, id long")
    hubs = scratch.store(
        entries.groupBy("bucket")
        .agg(F.min("id").alias("low"), F.min(F.xxhash64("id", "bucket")).alias("pick"), F.count("*").alias("members"))
        .where("members > 1"),
        "buckets",
    )
    shared = scratch.store(entries.join(hubs, "bucket"), "bucket-members")
    picked = shared.where(F.xxhash64("id", "bucket") == F.col("pick")).select("bucket", F.col("id").alias("other"))
    stars = shared.join(scratch.store(picked, "picked"), "bucket").select("bucket", "id", "low", "other", "members")
    stars = scratch.store(stars, "stars")
    pairs = (
        stars.select("id", F.explode(F.array("low", "other")).alias("hub"))
        .where("id != hub")
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        .distinct()
    )
    pairs = scratch.store(pairs, "pairs")
    wanted = stars.select("id").distinct()
    sets = scratch.store(
        texts.withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi").mapInArrow(_shingles(width), "id long, shingles array<long>")
        .dropDuplicates(["id"]),
        "shingles",
    )
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    links = scratch.store(
        pairs.join(left, "a").join(right, "b").where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b"),
        "confirmed",
    )
    groups = scratch.store(connected_components(links, scratch), "groups")
    links = links.union(_remaining_links(stars, groups, sets, scratch, percent))
    groups = scratch.store(connected_components(links, scratch), "groups", keep=True)
    of_set = distinct.join(groups, "id", "left").select(*same_set, F.coalesce("component_id", "id").alias("component_id"))
    result = sketched.drop("bands").join(of_set, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return scratch.store(result, "near-duplicates", keep=True).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _remaining_links(stars: DataFrame, groups: DataFrame, sets: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Links between bucket members of different groups that no comparison with a hub covered."""
    members = (
        stars.where("members > 2 and id != low and id != other")
        .select("bucket", "id")
        .join(groups, "id", "left")
        .select("bucket", "id", F.coalesce("component_id", "id").alias("component_id"))
    )
    members = scratch.store(members, "open-members")
    main = (
        members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("component_id", F.struct("count", "component_id")).alias("main"), F.count("*").alias("n"), F.sum("count").alias("members"))
        .where("n > 1")
        .drop("n")
    )
    sized = scratch.store(members.join(scratch.store(main, "open-buckets"), "bucket"), "open-members")
    # Blocks are sized for the mean set; a group of copies has sets of like size.
    mean = sets.agg(F.avg(F.size("shingles"))).first()[0] or 1.0
    per_block = max(int(BLOCK_SHINGLES / mean), 1)
    blocks = F.ceil(F.col("members") / per_block).cast("int")
    place = F.pmod(F.xxhash64("id"), blocks).cast("int")
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    is_odd = F.col("component_id") != F.col("main")
    columns = ["bucket", "id", "component_id"]
    odd = sized.where(is_odd).select(*columns, place.alias("row"), every.alias("column"), F.lit(True).alias("odd"))
    rest = sized.select(*columns, place.alias("column"), blocks.alias("blocks"), F.lit(False).alias("odd"))
    odd_rows = odd.select("bucket", "row").distinct()
    rest = rest.join(odd_rows, "bucket").select(*columns, "row", "column", "odd")
    tiles = odd.unionByName(rest)
    return (
        tiles.join(sets, "id")
        .groupBy("bucket", "row", "column")
        .applyInArrow(_links_in_block(percent), "a long, b long")
        .where("a != b")
    )
