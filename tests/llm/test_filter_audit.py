"""Filter interactions against a count over every order, and tries against a plain dictionary."""

from __future__ import annotations

import os
import random

from tests.compare import assert_same_rows
from tests.conftest import data_root
from zipmart.llm import jobs
from zipmart.llm.filter_audit import audit_filters, failed_filters
from zipmart.llm.text_tries import PREFIX_BYTES, TextTrie, range_of


def test_audit_matches_a_count_over_all_orders(spark):
    folder = os.path.join(data_root(), "odd")
    assert assert_same_rows(jobs.filter_interactions(spark, folder), folder, jobs.FILTER_INTERACTIONS) > 0


def test_trie_holds_the_smallest_id_of_each_text():
    rnd = random.Random(3)
    texts = ["".join(rnd.choices("ab", k=rnd.randrange(12))).encode() * rnd.choice((1, 30)) for _ in range(4000)]
    ids = rnd.sample(range(10**6), len(texts))
    trie, smallest = TextTrie(), {}
    ends = [trie.insert(t, i) for t, i in zip(texts, ids)]
    for t, i in zip(texts, ids):
        smallest[t] = min(i, smallest.get(t, i))
    assert [e.smallest for e in ends] == [smallest[t] for t in texts]


def test_a_prefix_that_fills_several_ranges_is_spread_over_them():
    shared = b"x" * PREFIX_BYTES
    bounds = [b"a", shared, shared, shared, b"y"]
    places = {range_of(shared + b"%d" % i, bounds) for i in range(100)}
    assert places == {1, 2, 3, 4}
    assert (range_of(b"", bounds), range_of(b"b", bounds), range_of(b"z", bounds), range_of(b"z", [])) == (0, 1, 5, 0)


def test_odd_rows(spark):
    """Null, empty and very long texts, repeated rows and IDs, null IDs and parts, columns with clashing names."""
    long = "word " * 300_000
    rows = [
        (5, long, "s", 1), (7, long, "s", 1), (7, long, None, 1), (3, None, "s", 1), (4, "", "s", 1),
        (9, "A#", "s", 1), (9, "A#", "s", 1), (None, "A#", "s", 1), (None, "zz", "s", 1), (1, "zz", "s", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, failed int").repartition(4)
    masks = sorted(failed_filters(docs).collect(), key=lambda r: (r.doc_id or 0, r.part, r.failed))
    A, B, C, D, E = 1, 2, 4, 8, 16
    assert [(r.doc_id, r.part, r.failed) for r in masks] == [
        (None, "s", A), (None, "s", A | C | D), (1, "s", A), (3, "s", A), (4, "s", A | E), (5, "s", B),
        (7, "", B | E), (7, "s", B | E), (9, "s", A | C | D), (9, "s", A | C | D),
    ]
    labels = spark.createDataFrame([(7, 1, 0), (7, None, 1)], "doc_id long, quality int, toxic int")
    first = audit_filters(docs, labels).where("part = '' and filter_order = 'EBACD'").orderBy("step").collect()
    assert [tuple(r)[2:] for r in first][:2] == [(1, 0, 1, 0, 0, 1, 1, 60), (2, 0, 0, 1, 0, 0, 0, 60)]
    assert audit_filters(docs.limit(0), labels).isEmpty()
    assert audit_filters(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").isEmpty()
