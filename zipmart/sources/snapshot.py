"""Read-through snapshots: reuse a committed result, else compute and commit it.

A snapshot is a Parquet folder written by one Spark job.  Spark's file
committer publishes the files and the ``_SUCCESS`` marker only when the job
commits, so a run stopped half-way leaves no marker and its partial files are
never read; the next run recomputes and overwrites them.  Parquet keeps the
types, so a hit returns exactly what a recompute returns (ZIP text keeps its
leading zeros, nulls stay null).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmart.sources.files import is_committed


def content_key(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present files at ``paths``: it changes when a file is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    named = F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))
    return files.agg(F.sha1(F.concat_ws(",", F.array_sort(F.collect_list(named))))).first()[0][:16]


def read_through_snapshot(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    path: str,
    load: bool = True,
    save: bool = True,
) -> DataFrame:
    """The committed snapshot at ``path`` when ``load`` and one exists; else ``compute()``.

    After a miss with ``save`` the result is written (replacing any partial
    snapshot) and read back, so later readers share the committed copy.
    """
    if load and is_committed(spark, path):
        return spark.read.parquet(path)
    result = compute()
    if not save:
        return result
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
