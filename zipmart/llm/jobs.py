"""The corpus jobs over stored tables, each taking (spark, source_dir).

A job reads ``<source_dir>/<table>.parquet``, applies one operator of this
package with its production settings, and reports the outcome per row.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmart.llm.contamination import contaminated_documents
from zipmart.llm.filter_audit import audit_filters
from zipmart.llm.near_duplicates import near_duplicates
from zipmart.llm.page_text import extract_pages
from zipmart.llm.pieces import decode_documents, encode_documents
from zipmart.llm.quality import score_quality
from zipmart.llm.repeated_lines import drop_repeated_lines
from zipmart.llm.secrets import BY_FORMAT, KINDS, find_secrets, labelled_words, learn_formats
from zipmart.llm.shards import assign_shards
from zipmart.llm.similar_vectors import similar_vectors
from zipmart.llm.storage import Scratch
from zipmart.llm.text_loss import target_likeness
from zipmart.llm.training_order import write_training_order
from zipmart.session import work_path

#: A document counts as good from this score on.
GOOD_SCORE = 0.7
#: A document is contaminated if at least one word in so many is part of a benchmark passage.
CLEAN_WORDS = 20

#: The same as :func:`filter_interactions` in DuckDB SQL.
FILTER_INTERACTIONS = files("zipmart.llm").joinpath("filter_audit.sql").read_text()


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def is_held_out() -> Column:
    """The quarter of the documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CLEAN_WORDS * F.col("n_hit") >= F.col("n_words"))


def piece_model(folder: str | None = None) -> bytes:
    """Content of the SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose word triples overlap by 85 % or more; the smallest ID is kept."""
    with Scratch(spark) as scratch:
        return near_duplicates(read(spark, source_dir, "documents"), scratch)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which items."""
    with Scratch(spark) as scratch:
        found = contaminated_documents(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"), scratch)
    listed = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents that are not held out."""
    labels = read(spark, source_dir, "labels").where(~is_held_out())
    with Scratch(spark) as scratch:
        scored = score_quality(read(spark, source_dir, "documents"), labels, scratch)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from each document because many documents share them, and a digest of the rest."""
    with Scratch(spark) as scratch:
        kept = drop_repeated_lines(read(spark, source_dir, "documents"), scratch)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more; the smallest ID is kept."""
    with Scratch(spark) as scratch:
        return similar_vectors(read(spark, source_dir, "embeddings"), scratch)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """40 shards of near-equal size, documents with equal texts kept together."""
    with Scratch(spark) as scratch:
        placed = assign_shards(read(spark, source_dir, "documents"), scratch)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token IDs of every document, and whether decoding them gives its text back."""
    model = piece_model()
    encoded = encode_documents(read(spark, source_dir, "documents").select("doc_id", "text"), model)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decode_documents(encoded, model).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", restored.alias("restored"))


def training_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token sequences in binary shards, listed by their slot in the training order."""
    encoded = encode_documents(read(spark, source_dir, "documents").select("text"), piece_model())
    with Scratch(spark) as scratch:
        return write_training_order(encoded, work_path(spark, "training-shards"), scratch)


def main_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read(spark, source_dir, "pages"))


def likeness_to_good_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more each document resembles those labelled as good than the whole corpus."""
    documents = read(spark, source_dir, "documents")
    good = read(spark, source_dir, "labels").where("quality = 1").select("doc_id")
    with Scratch(spark) as scratch:
        return target_likeness(documents, documents, scratch, members=good)


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials of every document by kind, and where they stand."""
    documents = read(spark, source_dir, "documents")
    with Scratch(spark) as scratch:
        formats = learn_formats(scratch.store(labelled_words(documents), "labelled-words"))
    found = find_secrets(documents, formats)
    known = F.filter("spans", lambda s: s["kind"] != BY_FORMAT)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    return audit_filters(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
