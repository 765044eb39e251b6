"""What the corpus jobs report, on documents made up for the test, and the whole pipeline."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from zipmart.llm import jobs

SHARED = "This line stands in many of the documents of the test."
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen"
TEXTS = {
    **{k: f"  {SHARED.upper() if k % 2 else SHARED}\nown {k}" for k in range(1, 6)},
    6: f"Before. {PASSAGE.title()}! After.",
    7: PASSAGE + " word" * 500,
    8: None,
    9: "",
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture()
def folder(spark, scratch_dir) -> str:
    documents = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    items = [(20, PASSAGE), (3, PASSAGE), (4, "nowhere to be found"), (5, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    labels = [(k, k % 2, 0) for k in TEXTS]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_contamination_lists_items_and_needs_a_twentieth_of_the_words(spark, folder):
    found = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, folder).collect()}
    assert set(found) == set(TEXTS)
    assert found[6] == (15, 13, 2, digest("20,3"), True)
    assert found[7] == (513, 13, 2, digest("20,3"), False)
    assert found[8] == found[9] == (0, 0, 0, digest(""), False)


def test_repeated_lines_stay_in_the_last_document_only(spark, folder):
    found = {r.doc_id: tuple(r)[1:] for r in jobs.documents_without_repeated_lines(spark, folder).collect()}
    for k in range(1, 5):
        assert found[k] == (2, 1, digest(f"own {k}"))
    for k in range(5, 10):
        assert found[k] == ((TEXTS[k] or "").count("\n") + 1, 0, digest(TEXTS[k] or ""))


def test_quality_holds_out_a_quarter_and_judges_by_the_score(spark, folder):
    found = jobs.document_quality(spark, folder).collect()
    assert {r.doc_id for r in found} == set(TEXTS)
    for r in found:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_shards_have_gapless_slots_and_checksums(spark, folder):
    found = jobs.document_shards(spark, folder).collect()
    slots = {}
    for r in found:
        text = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 16, crc32(text), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == len(TEXTS) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_encoding_reports_tokens_and_restores_every_text(spark, folder):
    found = jobs.encoded_documents(spark, folder).collect()
    assert len(found) == len(TEXTS) and all(r.restored and r.n_tokens == len(r.token_ids) for r in found)


def test_pipeline_encodes_what_it_keeps(spark, sf0001):
    library = SentencePieceProcessor(model_proto=jobs.piece_model())
    source = {r.doc_id: r.text for r in jobs.read(spark, sf0001, "documents").collect()}
    kept = corpus_pipeline.run(spark, sf0001)
    assert kept.columns == [*jobs.read(spark, sf0001, "documents").columns, "token_ids"]
    kept = kept.collect()
    assert 0 < len(kept) < len(source) and len({r.doc_id for r in kept}) == len(kept)
    for r in kept:
        assert r.token_ids == library.encode(r.text) and r.n_chars == len(r.text)
        assert set(r.text.split("\n")) <= set((source[r.doc_id] or "").split("\n"))
