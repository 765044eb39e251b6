"""Contamination, quality, encoding, page text, training order, likeness and shards."""

from __future__ import annotations

import math
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import documents, sentence
from zipmart.llm import contamination, text_loss
from zipmart.llm.contamination import contaminated_documents
from zipmart.llm.jobs import piece_model
from zipmart.llm.page_text import extract_pages, main_text
from zipmart.llm.pieces import PieceCodec, decode_documents, encode_documents
from zipmart.llm.quality import keep_good, score_quality
from zipmart.llm.shards import assign_shards, best_fit, pack
from zipmart.llm.storage import Scratch
from zipmart.llm.text_loss import target_likeness
from zipmart.llm.training_order import permuted, write_training_order
from zipmart.llm.wordhash import text_chunks
from zipmart.session import work_path

DOCUMENTS = "doc_id long, text string"


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("at_once", [200_000, 20])
def test_contamination_matches_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(contamination, "PHRASES_AT_ONCE", at_once)
    rng = random.Random(2)
    items = [(k, sentence(rng, size)) for k, size in enumerate([40, 13, 12, 5, 1, 20])] + [(9, None), (10, " .. "), (3, "panel grid"), (None, "sun sun")]
    rows = documents(seed=3, groups=8)
    for k in range(100, 130):
        item = (items[k % 6][1]).split()
        a = rng.randint(0, max(len(item) - 14, 0))
        rows.append((k, sentence(rng, 6) + "; " + ", ".join(item[a : a + rng.choice([12, 13, 18, 40])]).upper() + "! " + sentence(rng, 5)))
    expected = {}
    for i, text in rows:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            size = min(13, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(item_id)
        expected[i] = (len(words), len(hit), found - {None})
    with Scratch(spark) as scratch:
        got = contaminated_documents(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string"), scratch)
        got = {r.doc_id: (r.n_words, r.n_hit, set(r.item_ids)) for r in got.collect()}
    assert got == expected


def test_contamination_with_moved_words_and_without_items(spark):
    frame = spark.createDataFrame([(1, "the red big house on a hill"), (2, "house red"), (3, None)], DOCUMENTS)
    item = spark.createDataFrame([(7, "red house on hill")], "item_id long, text string")
    with Scratch(spark) as scratch:
        near = {r.doc_id: r.n_hit for r in contaminated_documents(frame, item, scratch, slack=2).collect()}
        none = contaminated_documents(frame, item.limit(0), scratch).collect()
    assert near == {1: 6, 2: 0, 3: 0}
    assert {(r.doc_id, r.n_words, r.n_hit) for r in none} == {(1, 7, 0), (2, 2, 0), (3, 0, 0)}


def test_quality_learns_from_labels(spark):
    rng = random.Random(6)
    rows = [(k, sentence(rng, rng.randint(5, 90)) if k % 3 else re.sub(" ", "!!! ", sentence(rng, rng.randint(5, 90)).upper())) for k in range(300)]
    frame = spark.createDataFrame([*rows, (900, None), (901, "")], DOCUMENTS)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(150)] + [(160, None)], "doc_id long, quality int")
    with Scratch(spark) as scratch:
        scores = {r.doc_id: r.score for r in score_quality(frame, labels, scratch).collect()}
        right = [(scores[k] >= 0.7) == (k % 3 > 0) for k in range(150, 300)]
        kept = {r.doc_id for r in keep_good(frame, labels, scratch).collect()}
        unlabelled = score_quality(frame, labels.limit(0), scratch).collect()
    assert np.mean(right) > 0.97 and all(0 <= s <= 1 for s in scores.values())
    assert kept == {k for k, s in scores.items() if s >= 0.7}
    assert {round(r.score, 6) for r in unlabelled} == {0.5}


def test_pieces_equal_the_reference_encoder_and_decode_back():
    model = piece_model()
    library, codec = SentencePieceProcessor(model_proto=model), PieceCodec(model)
    rng = random.Random(1)
    texts = ["", " ", "  ", "a ", "  a  b ", "\n", "a\n b", "é中🙂 Ａ", "x" * 5000, "a\r\n\tb \n "]
    texts += ["".join(rng.choice(" ab\nthé中e.") for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    for row, data, offsets in text_chunks(pa.array(texts)):
        ids, bounds = codec.encode(data, offsets)
        back, ends = codec.decode(ids, bounds)
        for k in range(len(offsets) - 1):
            assert ids[bounds[k] : bounds[k + 1]].tolist() == library.encode(texts[row + k])
            assert back[ends[k] : ends[k + 1]].tobytes().decode() == texts[row + k]


def test_encoded_documents_keep_their_columns(spark):
    frame = spark.createDataFrame([(i, t, 0) for i, t in documents()], DOCUMENTS + ", Token_IDs int")
    decoded = decode_documents(encode_documents(frame, piece_model()), piece_model())
    assert decoded.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert all(r.decoded == (r.text or "") for r in decoded.collect())


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body class="ad-free"><header>Site name</header>
<nav><ul><li><a href=/>Home</a><li>About</ul></nav><div class="cookie-notice">We use cookies on this page.</div>
%s<h1>The  title</h1><script>var x = "<p>no</p>";</script><p>The cat of the house and the dog in the garden went to see a film &amp; came&nbsp;home.<br>Late.
<p>Yes.<!-- <p>gone</p> --><p><b>Bold</b> end%s<div id="comments"><p>I think that the film was the best of all that I have seen in the last year.</p></div>
<aside>More</aside><form><p>Your name</p></form><footer>&copy; 2020</footer>"""  # an invented page


@pytest.mark.parametrize(("before", "after"), [("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>"), ("<article>", "")])
def test_main_text_of_a_page(before, after):
    blocks = ["The title", "The cat of the house and the dog in the garden went to see a film & came home. Late.", "Yes.", "Bold end"]
    assert main_text(PAGE % (before, after)) == "\n\n".join(blocks)


def test_main_text_outside_of_articles_and_links_inside():
    body = "It was the best of the days that we had in the town, and all of us went to see the river and the old bridge."
    links = "<ul><li><a href=1>One more story</a><li><a href=2>And one more</a></ul>"
    teaser = "<article><h2><a href=3>A teaser</a></h2><p>Read it now</p></article>"
    assert main_text(f"<h1>Title</h1><p>{body}</p><p>Short.</p><p>{body}</p>{teaser}{teaser}{teaser}<a href=4>All</a>") == f"Title\n\n{body}\n\nShort.\n\n{body}"
    assert main_text(f"<article><h1>Title</h1>{links}<p>{body}</p>{links}<p>Buy two</p>{links}</article>") == f"Title\n\n{body}"
    assert main_text("<div>Start</div><main><p>Only a few words</main>") == "Only a few words"


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="content has-sidebar">', '<div class="layout no-sidebar">', '<div class="post comments-open">', '<div class="post category-social">',
        '<main class="page-with-nav">', '<main class="widget">', '<div class="social"><h1>Title</h1>',
    ],
)
def test_layout_names_take_no_text_from_the_article(opening):
    """An invented page: names of its layout around the text, and a real sidebar and comments behind it."""
    body = "It was the best of the days that we had in the town, and all of us went to see the river and the old bridge."
    others = f"<div class=sidebar><p>{body} Aside.</p></div><div id=comments><article class=comment><p>{body} Nice.</p></article></div>"
    text = main_text(f"<nav>Start</nav>{opening}<p>{body}</p></{opening[1:].split(' ')[0]}>{others}")
    assert text.removeprefix("Title\n\n") == body


@pytest.mark.parametrize("tags", ["<div>" * 20000 + "</b>" * 20000, "<div class=ad>" * 20000, "<div><svg>" * 20000 + "</b>" * 20000])
def test_unclosed_tags_take_time_in_proportion(tags):
    started = time.process_time()
    main_text(tags + "x")
    assert time.process_time() - started < 3


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<html><head><title>t</title><meta charset=utf-8><body><p>Some text", "Some text"),
        ("<head><title>t</title><style>p{}</style><p>Some text", "Some text"),
        ("<head><noscript><link href=a></head><p>Some text", "Some text"),
        ('<p>Some <svg class="icon" viewBox="0 0 1 1"/>text</p><p>More</p>', "Some text\n\nMore"),
        ("<p>Some <math/>text</p><p>More</p>", "Some text\n\nMore"),
        ("<p>Some text<svg><path d=a><g></p><p>More</p><svg><text>no</text></svg>", "Some text\n\nMore"),
        ("<p>Some text <svg><path d=a><p>More", "Some text\n\nMore"),
        ("<p>Some <svg><title/><g><path/></g><foreignObject><div>no</div></foreignObject></svg>text", "Some text"),
        ("<div><button>no</div>Some text<select><option>no<option>no</select>", "Some text"),
        ("<div>Some <noscript><div>no</div><img></noscript>text</div>", "Some text"),
    ],
)
def test_left_out_elements_end_without_their_end_tag(html, text):
    assert main_text(html) == text


def test_pages_with_odd_markup(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>a < b"), (4, "u", "<!-- open"), (5, "u", "plain \n text"), (6, "u", "</div></p><p>x")]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("a < b", 5), 4: ("", 0), 5: ("plain text", 10), 6: ("x", 1)}


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_permutation_covers_every_slot_once(total):
    slots = permuted(np.arange(total), total, key=9)
    assert sorted(slots.tolist()) == list(range(total))
    assert total < 17 or slots.tolist() != permuted(np.arange(total), total, key=10).tolist()


def test_training_shards_hold_every_token_at_its_slot(spark):
    rows = [(k, [k % 900 + 3] * (k % 40)) for k in range(300)] + [(300, None)]
    frame = spark.createDataFrame(rows, "doc_id long, token_ids array<int>").repartition(3)
    path = work_path(spark, "test-shards")
    with Scratch(spark) as scratch:
        listed = write_training_order(frame, path, scratch, key=1, length=16, per_shard=100).collect()
    files = sorted(Path(path.removeprefix("file:")).glob("part-*"))
    shards = [np.fromfile(f, np.uint16).reshape(-1, 17) for f in files]
    assert [len(s) for s in shards[:-1]] == [100] * (len(shards) - 1) and sum(map(len, shards)) == len(listed)
    assert sorted(r.slot for r in listed) == list(range(len(listed)))
    for r in listed:
        record = shards[r.shard][r.byte_offset // 34]
        assert record[16] == 0 and zlib.crc32(record[:16].tobytes()) == r.checksum
    tokens = np.concatenate([s[:, :16].ravel() for s in shards])
    assert sorted(tokens[tokens != 2].tolist()) == sorted(t for _, ids in rows for t in ids or [])


def test_token_ids_beyond_16_bits_are_an_error(spark):
    with Scratch(spark) as scratch, pytest.raises(Exception, match="fit into 16 bits"):
        write_training_order(spark.createDataFrame([([1, 70_000],)], "token_ids array<int>"), work_path(spark, "shards"), scratch)


def test_likeness_prefers_text_like_the_target(spark):
    rng = random.Random(4)
    other = "mar sol luz agua viento casa norte".split()
    rows = [(k, sentence(rng, 60) if k % 2 else " ".join(rng.choice(other) for _ in range(60))) for k in range(120)]
    frame = spark.createDataFrame([*rows, (500, None)], DOCUMENTS)
    target = spark.createDataFrame([(sentence(rng, 80),) for _ in range(40)], "text string")
    with Scratch(spark) as scratch:
        scores = {r.doc_id: r.score for r in target_likeness(frame, target, scratch).collect()}
        blind = target_likeness(frame, target.limit(0), scratch).collect()
    assert max(scores[k] for k in range(1, 120, 2)) < min(scores[k] for k in range(0, 120, 2))
    assert scores[500] == 0 and len(blind) == 121


def test_likeness_to_chosen_documents_equals_that_to_their_texts(spark):
    rng = random.Random(5)
    rows = [(k, sentence(rng, rng.randint(1, 40))) for k in range(60)] + [(60, None), (61, "")]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    chosen = frame.where("doc_id % 3 = 0")
    with Scratch(spark) as scratch:
        by_text = {r.doc_id: tuple(r) for r in target_likeness(frame, chosen, scratch).collect()}
        by_id = {r.doc_id: tuple(r) for r in target_likeness(frame, frame, scratch, members=chosen.select("doc_id")).collect()}
    assert by_id == by_text and len(by_id) == 62


def test_likeness_sorts_words_within_bounded_memory():
    texts = pa.array([" ".join(f"w{(i * 7919 + j * j) % 50021}" for j in range(1000)) for i in range(500)])
    chunks = list(text_chunks(texts))
    tracemalloc.start()
    words = text_loss._Words(chunks)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words.sizes.sum() == 500_000
    assert peak < 150 * 500_000


def test_likeness_counts_every_word_and_pair(spark):
    rng = random.Random(8)
    rows = [(k, " ".join(f"rare{k}x{i} {rng.choice('abc')}" for i in range(700))) for k in range(100)]
    rows += [(k, sentence(rng, rng.randint(1, 40)).lower()) for k in range(100, 160)] + [(160, None), (161, " "), (162, "a"), (162, "a b")]
    chosen = {k for k, _ in rows if k % 3 == 0}
    single, pair = [Counter(), Counter()], [Counter(), Counter()]
    for k, text in rows:
        words = ["", *(text or "").split()]
        for model in range(1 + (k in chosen)):
            single[model].update(words)
            pair[model].update(zip(words, words[1:]))
    expected = []
    for k, text in rows:
        words = ["", *(text or "").split()]
        losses = []
        for one, two in zip(single, pair):
            size = one.total() + len(single[0])
            p = [(two[a, b] + 5 * (one[b] + 1) / size) / (one[a] + 5) for a, b in zip(words, words[1:])]
            losses.append(-sum(map(math.log, p)) / max(len(p), 1))
        expected.append((k, len(words) - 1, losses[1], losses[0], losses[1] - losses[0]))
    frame = spark.createDataFrame(rows, DOCUMENTS)
    with Scratch(spark) as scratch:
        got = target_likeness(frame, frame, scratch, members=spark.createDataFrame([(k,) for k in chosen], "doc_id long")).collect()
    assert len(single[0]) > 1 << 16
    assert np.allclose(sorted(map(tuple, got)), sorted(expected))


def test_best_fit_takes_the_tightest_bin():
    assert best_fit([7, 5, 3, 2], 10) == [0, 1, 0, 1]
    assert best_fit([6, 6, 4, 4], 10) == [0, 1, 0, 1] or best_fit([6, 6, 4, 4], 10) == [0, 1, 1, 0]
    sizes = [random.Random(k).randint(1, 50) for k in range(500)]
    loads = np.bincount(pack(sizes, 7), sizes, 7)
    assert loads.sum() == sum(sizes) and loads.max() - loads.min() <= 7


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(7)
    rows = [(k, sentence(rng, rng.randint(1, 60))) for k in range(1500)]
    rows += [(k, "the same text") for k in range(1500, 1600)] + [(1600, None), (1601, ""), (1602, None)]
    with Scratch(spark) as scratch:
        got = assign_shards(spark.createDataFrame(rows, DOCUMENTS), scratch, shards=5).collect()
        assert assign_shards(spark.createDataFrame([], DOCUMENTS), scratch).count() == 0
    texts, loads, slots = dict(rows), [0] * 5, {}
    shard_of: dict[str | None, set[int]] = {}
    for r in got:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
        loads[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        shard_of.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(got) == len(rows) and all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads) - min(loads) < 0.01 * sum(loads) / 5
