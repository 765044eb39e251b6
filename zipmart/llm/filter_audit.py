"""How text filters overlap: what each removes, in every order of applying them.

Five filters are audited: (A) fewer than 50 words, (B) too few different words,
(C) too many capitals, (D) special characters, (E) the same text as a document
with a smaller ID.  The first four look at one text.  For the last one, texts are
dealt out by adaptive prefixes and inserted whole into compressed tries whose
terminals hold the smallest ID.  Each document so becomes a mask of the filters
that it fails, and counts of masks answer all 120 orders at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipmart.llm.text_tries import TextTrie, range_bounds, range_of

FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_ALL = range(1 << len(FILTERS))

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_INNER_BYTES = bytes(range(0x80, 0xC0))  # all bytes of a character but its first
_SPECIAL = b"#$%&*|"

#: Text bytes that one task holds in a trie: while it combines copies, and as the aim for a range of texts.
TRIE_BYTES = 32 << 20


def failed_text_filters(text: bytes) -> int:
    """Mask of the filters A to D that a UTF-8 text fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * capitals > 5 * len(text.translate(None, _INNER_BYTES)),
        len(text.translate(None, _SPECIAL)) < len(text),
    )
    return sum(1 << i for i, x in enumerate(failed) if x)


def _combine_copies(bounds: list[bytes]):
    """Judge each text and give it its range; texts with a smaller ID seen in the same task are settled as copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        for batch in batches:
            failed, ranges, texts = [], [], []
            for text_id, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                text = text.as_py()
                mask, place, sent = failed_text_filters(text), 0, None
                if text_id is not None:
                    if trie.insert(text, text_id).smallest < text_id:
                        mask |= _COPY
                    else:
                        place, sent = range_of(text, bounds), text
                failed.append(mask), ranges.append(place), texts.append(sent)
                if trie.volume > TRIE_BYTES:
                    trie = TextTrie()
            columns = [batch.column(0), batch.column(1), pa.array(failed, pa.int32()), pa.array(ranges, pa.int32()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failed", "range", "text"])

    return run


def _flag_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert all texts of a range, then mark those whose terminal holds a smaller ID than theirs."""
    trie, waiting = TextTrie(), []
    names = ["doc_id", "part", "failed"]
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(3)
        ends = [trie.insert(text.as_py(), text_id) if text.is_valid else None for text_id, text in zip(ids, texts)]
        waiting.append((batch.select(names), ends))
    for batch, ends in waiting:
        ids, failed = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        flagged = [f | _COPY if end is not None and end.smallest < i else f for i, f, end in zip(ids, failed, ends)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(flagged, pa.int32())], names)


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """Each document's ``doc_id`` (long), ``part`` (the column of this name; null is '') and ``failed``, its mask of filters.

    Bit i stands for the i-th letter of ``FILTERS``.  A null text is empty.  Rows
    that repeat an ID are no copies of each other, and a row with a null ID is
    neither a copy nor makes another row one.  A text that many documents share
    leaves a task once or a few times, not once per document.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(volume / TRIE_BYTES))
    judged = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _combine_copies(range_bounds(rows, ranges)), "doc_id long, part string, failed int, range int, text binary"
    )
    # Settled rows need no trie and stay spread.
    place = F.when(F.col("text").isNull(), F.pmod(F.xxhash64("doc_id"), F.lit(ranges)).cast("int")).otherwise(F.col("range"))
    return judged.repartitionById(ranges, place).select("doc_id", "part", "failed", "text").mapInArrow(
        _flag_copies, "doc_id long, part string, failed int"
    )


def _passing(measure: str) -> list[Column]:
    """For each set of filters, the sum of ``measure`` over the masks that fail none of it."""
    return [F.sum(F.when(F.col("failed").bitwiseAND(s) == 0, F.col(measure)).otherwise(0)) for s in _ALL]


def _removed_in_all_orders(letter: int) -> Column:
    """What a filter removes, summed over all orders: each set of filters before it occurs in so many of them."""
    bit, others = 1 << letter, len(FILTERS) - 1
    terms = []
    for s in _ALL:
        if not s & bit:
            orders = math.factorial(s.bit_count()) * math.factorial(others - s.bit_count())
            terms.append(orders * (F.col("rows")[s] - F.col("rows")[s | bit]))
    return sum(terms[1:], terms[0])


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Effect of every filter at every place of every order, for each value of the column ``part``.

    ``labels`` gives ``quality`` and ``toxic`` (0 or 1) for some ``doc_id``; an ID
    listed more than once counts as good or toxic if one of its rows says so.
    Returns, per part, order and step: documents ``kept`` after the step, those
    ``removed`` by it, ``redundant`` ones that fail the filter but were gone
    already, ``unique_fails`` that fail no other filter, the good and the toxic
    ones among the removed, and ``shapley``, what the filter removes summed over
    all orders.  Without documents there are no rows.
    """
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    masks = failed_filters(docs, part).join(flags, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("rows"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    )
    passing = masks.groupBy("part").agg(*[F.array(*_passing(m)).alias(m) for m in ("rows", "good", "toxic")])
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = (
        passing.withColumn("shapleys", F.array(*[_removed_in_all_orders(i) for i in range(len(FILTERS))]))
        .withColumn("filter_order", F.explode(orders))
        .select("*", F.posexplode(F.split("filter_order", "")).alias("place", "letter"))
    )
    earlier = F.substring("filter_order", F.lit(1), F.col("place"))
    before = sum((F.when(F.contains(earlier, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(FILTERS)), F.lit(0))
    steps = steps.withColumn("before", before).withColumn("index", F.instr(F.lit(FILTERS), F.col("letter")) - 1)
    steps = steps.withColumn("bit", F.expr("shiftleft(1, index)")).withColumn("after", F.col("before") + F.col("bit"))

    def removed(measure: str) -> Column:
        return F.col(measure)[F.col("before")] - F.col(measure)[F.col("after")]

    rows, everything = F.col("rows"), len(_ALL) - 1
    return steps.select(
        "part",
        "filter_order",
        (F.col("place") + 1).alias("step"),
        rows[F.col("after")].alias("kept"),
        removed("rows").alias("removed"),
        (rows[0] - rows[F.col("bit")] - removed("rows")).alias("redundant"),
        (rows[everything - F.col("bit")] - rows[everything]).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
        F.col("shapleys")[F.col("index")].alias("shapley"),
    )
