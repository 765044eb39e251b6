"""Hard negatives against plain products of every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from zipmart.llm.hard_negatives import bit_planes, hard_negatives, inner_products, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, block string, id int"


def test_lookups_give_the_whole_product():
    rnd = np.random.default_rng(0)
    for size in (1, 5, 300, 1 << 25):
        anchors, rows = rnd.integers(-size, size, (70, 24)), rnd.integers(-size, size, (3000, 24))
        assert (inner_products(bit_planes(rows), subset_sums(anchors)) == rows @ anchors.T).all()


def by_hand(rows: dict[int, tuple[int, list[int]]], anchors: list[int]) -> set[tuple]:
    out = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, i) for n, i, other in scored if other != label and 30 * -positive <= 100 * -n <= 90 * -positive]
            out |= {(anchor, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(near[:10], 1)}
    return out


def test_negatives_equal_a_search_over_all_pairs(spark):
    """Ties, rows without neighbours, short and repeated rows, nulls, infinities and clashing column names."""
    rnd = np.random.default_rng(4)
    vectors = [(i, rnd.integers(-2, 4, 10 if i % 9 else 7) / 16, int(i % 4)) for i in range(400)]
    rows = [(i, [float(x) for x in v], label, "x", 1) for i, v, label in vectors]
    odd = [
        (None, [1.0], 1, "x", 1), (1000, None, 1, "x", 1), (1020, [1.0], None, "x", 1), (1040, [1.0, None], 1, "x", 1),
        (1060, [math.nan], 1, "x", 1), (1080, [math.inf], 1, "x", 1), (1100, [1.0], 77, "x", 1), (2000, [], 2, "x", 1), rows[20], rows[21],
    ]
    found = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0)
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in vectors} | {1100: (77, [256]), 2000: (2, [])}
    expected = by_hand(usable, [i for i in usable if i % 20 == 0])
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) > 500 and set(got) == expected


def test_no_rows_and_huge_components(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()
    huge = [(1, [1e30] * 4, 0, "x", 1), (2, [1e30] * 4, 0, "x", 1), (3, [1e30, 1e30, 0.0, 0.0], 1, "x", 1)]
    rows = hard_negatives(spark.createDataFrame(huge, SCHEMA), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 1, 3, 1 << 52, 1 << 51)]
