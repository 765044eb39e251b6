"""Distribution of documents over a fixed number of shards of near-equal size.

Documents with equal texts are one group and stay together.  Groups are packed
by best fit, largest first: each enters the shard with the least room that
still holds it, and the common capacity is the smallest for which the given
number of shards is enough.

Groups too small to matter one by one are gathered into parcels by the hash of
their text, so the packing handles a bounded number of items at any data size.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.llm.storage import Scratch
from zipmart.operators.indexing import dense_index

#: Parcels per shard; a group larger than a parcel's mean size is packed on its own.
PARCELS_PER_SHARD = 250


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item; ``sizes`` descend.  Bins open as needed, none exceeds ``capacity``."""
    room: list[tuple[int, int]] = []  # sorted by remaining capacity
    bins, opened = [], 0
    for size in sizes:
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number, opened = capacity, opened, opened + 1
        insort(room, (left - size, number))
        bins.append(number)
    return bins


def pack(sizes: list[int], shards: int) -> list[int]:
    """Best-fit-decreasing assignment to at most ``shards`` bins at the least capacity found."""
    order = sorted(range(len(sizes)), key=lambda k: (-sizes[k], k))
    ordered = [sizes[k] for k in order]
    low = max(ordered[0] if ordered else 0, -(-sum(ordered) // shards))
    high = low + (ordered[0] if ordered else 0)  # a bin is only opened when all others are above high - largest
    chosen = best_fit(ordered, high)
    while low < high:
        middle = (low + high) // 2
        trial = best_fit(ordered, middle)
        if max(trial, default=0) < shards:
            high, chosen = middle, trial
        else:
            low = middle + 1
    bins = [0] * len(sizes)
    for k, number in zip(order, chosen, strict=True):
        bins[k] = number
    return bins


def assign_shards(documents: DataFrame, scratch: Scratch, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Give every document a shard and a gapless slot in it.

    A document's size is the UTF-8 length of ``text`` plus ``overhead`` bytes.
    Returns ``doc_id``, ``size``, ``shard`` (0 to ``shards - 1``) and ``slot``
    (from 0 in order of ``doc_id``).  Null texts form one group of their own,
    apart from empty ones.  Repeated rows get a slot each.
    """
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(overhead)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), F.md5(text).alias("digest"),
                            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
    rows = scratch.store(rows, "sizes")
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    parcels = shards * PARCELS_PER_SHARD
    limit = (total or 0) // parcels
    parcel = F.pmod(F.xxhash64(F.coalesce("digest", F.lit(""))), F.lit(parcels)).cast("string")
    groups = scratch.store(
        rows.groupBy("digest").agg(F.sum("size").alias("size"))
        .withColumn("item", F.when(F.col("size") > limit, F.coalesce("digest", F.lit("null"))).otherwise(parcel)),
        "groups",
    )
    # Fewer than ``parcels`` groups exceed the mean, so at most twice as many items arrive here.
    items = groups.groupBy("item").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "item").collect()
    bins = pack([r["size"] for r in items], shards)
    where = scratch.spark.createDataFrame([(r["item"], b) for r, b in zip(items, bins, strict=True)], "item string, shard int")
    large = groups.where(F.col("size") > limit).select(F.coalesce("digest", F.lit("null")).alias("large"))
    placed = (
        rows.join(F.broadcast(large), F.coalesce("digest", F.lit("null")) == F.col("large"), "left")
        .withColumn("item", F.coalesce("large", parcel))
        .join(F.broadcast(where), "item")
        .select("doc_id", "size", "text_crc32", "shard")
    )
    numbered = scratch.store(dense_index(placed, ["shard", "doc_id"], "position"), "shards", keep=True)
    first = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
