"""Encoding texts in parts gives the pieces of encoding them whole."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

from zipmart.llm.jobs import piece_model
from zipmart.llm.piece_scan import PieceScan, join_parts
from zipmart.llm.pieces import encode_documents

WORDS = "the internationalisation of tree running combination 漢字 abab xxxx ==== 0000 function return".split()


def invented_text(rng: random.Random, kind: int) -> str:
    """Random letters, words without spaces, one character over and over, or odd characters."""
    if kind == 0:
        return "".join(rng.choice("abcdethinrso") for _ in range(rng.randint(40, 300)))
    if kind == 1:
        return "".join(rng.choice(WORDS) for _ in range(rng.randint(5, 60)))
    if kind == 2:
        return rng.choice("x=-0 a.*#\n") * rng.randint(1, 300)
    return "".join(rng.choice([" ", "\n", "the", "a", "é", "中", "🙂", "  ", "ing", "▁", "\t"]) for _ in range(rng.randint(0, 200)))


@pytest.mark.parametrize("size", [20, 33, 64])
def test_parts_cut_anywhere_give_the_pieces_of_the_whole(size):
    scan, library = PieceScan(piece_model()), SentencePieceProcessor(model_proto=piece_model())
    rng = random.Random(size)
    within_words = 0
    for k in range(600):
        text = invented_text(rng, k % 4)
        parts = list(scan.split(text, size))
        path = join_parts([scan.transfer(*part) for part in parts])
        within_words += sum(bool(after) for _, _, after in parts)
        if text:
            assert [i for part, ends in zip(parts, path, strict=True) for i in scan.trace(*part, *ends)] == library.encode(text), text
    assert within_words > 500


def test_giant_documents_are_encoded_by_several_tasks(spark):
    library, rng = SentencePieceProcessor(model_proto=piece_model()), random.Random(2)
    texts = ["x" * 1000, *[invented_text(rng, k % 4) for k in range(80)], "", None]
    rows = [(k % 70 if k % 9 else None, text, "kept") for k, text in enumerate(texts * 2)]  # repeated texts, IDs and null IDs
    frame = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    encoded = encode_documents(frame, piece_model(), part_chars=25)
    assert encoded.columns == ["doc_id", "text", "text_key", "token_ids"]
    found = sorted((tuple(r) for r in encoded.collect()), key=repr)
    assert found == sorted(((*row, library.encode(row[1] or "")) for row in rows), key=repr)
