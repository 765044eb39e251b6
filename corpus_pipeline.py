"""Preparation of a training corpus: filter, clean, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept, and the folder with the other tables (``labels``,
``benchmark``), and returns documents with the same columns; the last one adds
their token IDs.  ``run`` applies them all to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmart.llm.contamination import contaminated_documents
from zipmart.llm.jobs import is_contaminated, is_held_out, piece_model, read
from zipmart.llm.near_duplicates import near_duplicates
from zipmart.llm.pieces import encode_documents
from zipmart.llm.quality import keep_good
from zipmart.llm.repeated_lines import drop_repeated_lines
from zipmart.llm.storage import Scratch


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ID is not listed.

    The list grows with the corpus, so it is never sent whole to every task: both sides are dealt out by ID.
    """
    return docs.join(ids.select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents that the quality classifier scores below 0.7."""
    with Scratch(spark) as scratch:
        return keep_good(docs, read(spark, source_dir, "labels").where(~is_held_out()), scratch)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop long lines that five or more documents share from all but one; ``n_chars`` follows the text."""
    with Scratch(spark) as scratch:
        kept = drop_repeated_lines(docs, scratch)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 % or more."""
    with Scratch(spark) as scratch:
        groups = near_duplicates(docs, scratch, width=5, percent=80, bands=30)
    return _without(docs, groups.where("not kept"))


def remove_contaminated_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents of which a twentieth or more repeats benchmark passages."""
    with Scratch(spark) as scratch:
        found = contaminated_documents(docs, read(spark, source_dir, "benchmark"), scratch)
    return _without(docs, found.where(is_contaminated()))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add each document's SentencePiece IDs."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_contaminated_documents),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``<source_dir>/documents.parquet``; each result is written before the next reads it."""
    docs = read(spark, source_dir, "documents")
    scratch = Scratch(spark)
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, source_dir), name.replace(" ", "-"), keep=True)
    return docs
