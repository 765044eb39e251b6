"""Near-duplicate documents, similar vectors and repeated lines against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, smallest_reachable
from zipmart.llm import near_duplicates as near
from zipmart.llm import repeated_lines
from zipmart.llm.components import connected_components
from zipmart.llm.near_duplicates import near_duplicates
from zipmart.llm.perfect_hash import PerfectHash
from zipmart.llm.repeated_lines import drop_repeated_lines
from zipmart.llm.similar_vectors import linked_pairs, similar_vectors
from zipmart.llm.sketches import sketch_sets
from zipmart.llm.storage import Scratch

DOCUMENTS = "doc_id long, text string"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    return {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 400_000), (5, 80, 400_000), (3, 85, 100)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    rows = documents()
    sets = {i: shingles(t, width) for i, t in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(list(sets), links)
    frame = spark.createDataFrame([(*r, "x") for r in rows], DOCUMENTS + ", component_id string")
    with Scratch(spark) as scratch:
        got = near_duplicates(frame, scratch, width, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_links_between_members_that_no_hub_covers(spark):
    """A chain of texts, each near only its neighbours, is one group."""
    words = [f"w{k}" for k in range(260)]
    rows = [(k, " ".join(words[4 * k : 4 * k + 100])) for k in range(40)]
    with Scratch(spark) as scratch:
        got = near_duplicates(spark.createDataFrame(rows, DOCUMENTS), scratch).collect()
    assert {r.component_id for r in got} == {0}


def test_links_in_a_bucket_of_three_with_one_hub(spark):
    stars = spark.createDataFrame([(7, k, 1, 1, 3) for k in (1, 2, 3)], "bucket long, id long, low long, other long, members long")
    sets = spark.createDataFrame([(1, [5, 6]), (2, [1, 2, 3]), (3, [1, 2, 3])], "id long, shingles array<long>")
    groups = spark.createDataFrame([], "id long, component_id long")
    with Scratch(spark) as scratch:
        found = near._remaining_links(stars, groups, sets, scratch, 85).collect()
    assert {(min(r), max(r)) for r in found} == {(2, 3)}


def test_near_duplicates_of_nothing(spark):
    with Scratch(spark) as scratch:
        assert near_duplicates(spark.createDataFrame([], DOCUMENTS), scratch).count() == 0


def test_sketches_fill_and_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 1200, dtype=np.uint64)
    left, right = sketch_sets([values[:1000], values[200:]], 1000)
    assert abs((left == right).mean() - 800 / 1200) < 0.06
    one = sketch_sets([values[:1]], 125)
    assert (one != np.iinfo(np.uint64).max).all()


def test_components_of_paths_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (300, 200), (200, 300), (300, 250)]
    ids = sorted({i for pair in links for i in pair if i != 7 or True})
    expected = smallest_reachable(ids, links)
    with Scratch(spark) as scratch:
        got = connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()
    assert {r.id: r.component_id for r in got} == expected


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 8))
    rows = []
    for k in range(150):
        vector = base[k % 12] + rng.normal(size=8) * rng.choice([0, 0.05, 0.12, 0.3])
        rows.append((k, [float(x) for x in vector], k % 3 if k % 17 else None))
    rows += [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, [1.0, None], 1), (204, [], 1), (205, [1.0, 2.0], 1)]

    def good(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    links = []
    for a, va, la in rows:
        for b, vb, lb in rows:
            if a < b and la is not None and la == lb and good(va) and good(vb) and len(va) == len(vb):
                if np.dot(va, vb) / np.linalg.norm(va) / np.linalg.norm(vb) >= 0.98:
                    links.append((a, b))
    expected = smallest_reachable([r[0] for r in rows], links)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    with Scratch(spark) as scratch:
        got = {r.vec_id: r for r in similar_vectors(frame, scratch).collect()}
    assert {k: r.component_id for k, r in got.items()} == expected
    assert {k: r.n_links for k, r in got.items()} == {i: sum(i in pair for pair in links) for i in expected}


def test_quantised_search_loses_no_pair_at_the_threshold():
    rng = np.random.default_rng(2)
    left = rng.normal(size=(300, 16))
    right = left + rng.normal(size=(300, 16)) * 0.2
    cosine = (left @ right.T) / np.linalg.norm(left, axis=1)[:, None] / np.linalg.norm(right, axis=1)
    found = set(zip(*(x.tolist() for x in linked_pairs(left, right, 0.98)), strict=True))
    assert found == set(zip(*(x.tolist() for x in np.nonzero(cosine >= 0.98)), strict=True))


def test_perfect_hash_gives_each_key_its_own_index():
    keys = np.unique(np.random.default_rng(4).integers(0, 1 << 63, 5000, dtype=np.uint64))
    perfect = PerfectHash.from_bytes(*PerfectHash.build(keys).to_bytes())
    assert sorted(perfect.index(keys).tolist()) == list(range(len(keys)))


@pytest.mark.parametrize("shard_lines", [1 << 18, 2])
def test_repeated_lines_match_brute_force(spark, monkeypatch, shard_lines):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(repeated_lines, "SHARDS_AT_ONCE", 2)
    notices = ["Copyright 2020 of the solar panel company, all rights kept " + str(k) for k in range(6)]
    rows = [(k, t) for k, t in documents(seed=8, groups=4)]
    for k in range(60, 90):
        lines = [f"line {k}", "\t" + notices[k % 6].upper() + "  " if k % 2 else notices[k % 6], notices[k % 4], "short", "x" * 39, "y" * 40]
        rows.append((k, "\n".join(lines)))

    def key(line):
        return lower(line.strip(" \t\n\r\x0b\x0c"))

    holders: dict[str, set[int]] = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    expected = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    frame = spark.createDataFrame([(*r, 1.5) for r in rows], DOCUMENTS + ", n_dropped double").withColumn("lang", F.lit("en"))
    with Scratch(spark) as scratch:
        result = drop_repeated_lines(frame, scratch)
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in result.collect()}
    assert got == expected and "lang" in result.columns
    with Scratch(spark) as scratch:
        assert drop_repeated_lines(frame.limit(0), scratch).count() == 0
