"""Credential search: patterns against a plain search, formats on held-out credentials made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from zipmart.llm import jobs
from zipmart.llm.secrets import BY_FORMAT, KINDS, find_secrets, infer_format, labelled_words, learn_formats, pattern_spans

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)


def plain_search(text: str) -> list[tuple[int, int, str]]:
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda x: (x[0], x[2]))]


def made_up_text(rnd: random.Random) -> str:
    """Fragments around which the patterns could go wrong, in random order."""
    parts = ["token", "=", ": ", "'", '"', "AKIA", "A", "Z9", "0123456789abcdef", "password", "é", "İ", "ſecret", "api_key", "API", "key", "\n"]
    return "".join(rnd.choice(parts) for _ in range(rnd.randrange(40)))


def test_patterns_equal_a_plain_search():
    rnd = random.Random(5)
    for _ in range(5000):
        text = made_up_text(rnd)
        spans, others = pattern_spans(text)
        assert [s[:3] for s in spans] == plain_search(text)
        long = [m.span() for m in re.finditer("[A-Za-z0-9+/_.=-]{16,}", text)]
        assert [w.span() for w in others] == [(a, b) for a, b in long if not any(s[0] < b and s[1] > a for s in spans)]


def made_up_key(rnd: random.Random) -> str:
    """A credential format made up for the test: a fixed prefix, capitals and digits, a checksum of digits."""
    return "zk_" + "".join(rnd.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24)) + "-" + "".join(rnd.choices("0123456789", k=4))


def test_formats_find_held_out_credentials_without_their_context(spark):
    rnd = random.Random(1)
    syllables = ["inter", "na", "tion", "al", "ver", "ein", "heit", "lich", "ment", "co", "un", "ter"]

    def word() -> str:
        return "".join(rnd.choices(syllables, k=7))

    rows = [(i, f"{word()} api_key = '{made_up_key(rnd)}' {word()} {word()}") for i in range(300)]
    formats = learn_formats(labelled_words(spark.createDataFrame(rows, "doc_id long, text string")))
    new = [(i, f"{word()} {made_up_key(rnd)} {word()}") for i in range(200)]
    found = find_secrets(spark.createDataFrame(new, "doc_id long, text string"), formats).collect()
    texts = dict(new)
    for row in found:
        words = [texts[row.doc_id][s.start : s.end] for s in row.spans]
        assert words == [texts[row.doc_id].split(" ")[1]] and row.spans[0].kind == BY_FORMAT


def test_states_merge_into_a_loop():
    """Random digits of many lengths need one state, while a fixed first letter keeps its own."""
    rnd = random.Random(2)
    digits = ["".join(rnd.choices("0123456789", k=rnd.randint(10, 30))) for _ in range(500)]
    assert len(infer_format(digits).moves) < 8
    lettered = infer_format(["K" + d for d in digits])
    assert lettered.log_likelihood("K123456789012345") > lettered.log_likelihood("1K23456789012345") + 5


def test_odd_rows(spark, scratch_dir):
    """Null, empty, very long and repeated texts, a null ID, extra columns; then a corpus without rows."""
    long = "secret: 'Zq8+/x.Y_0==-1a' " + "ab " * 400_000 + "AKIA" + "Q" * 14
    rows = [(1, None, 1), (2, "", 2), (None, "AKIA" + "1" * 14, 3), (4, long, 4), (5, "é token=abcdefghijkl", 5), (5, "é token=abcdefghijkl", 5)]
    schema = "doc_id long, text string, spans int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    found = jobs.secrets_in_documents(spark, scratch_dir)
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    out = {r.doc_id: r for r in found.collect()}
    assert found.count() == 6
    assert (out[1].spans, out[2].spans, out[1].base_sha256) == ("", "", hashlib.sha256(b"").hexdigest())
    assert (out[None].n_access, out[4].n_assign, out[4].n_access, out[4].n_hex) == (1, 1, 1, 0)
    assert out[5].spans == "assign:2:20" and out[5].base_sha256 == hashlib.sha256(b"assign:2:20").hexdigest()
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert jobs.secrets_in_documents(spark, f"{scratch_dir}/none").isEmpty()
