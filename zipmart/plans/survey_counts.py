"""Counts of the installation survey kept per file, so that new files cost only their own rows.

Everything that the warehouse takes from the survey follows from rows and sums
per ZIP, installer and module manufacturer, and these add up over files.  They
are kept for all ZIPs, active or not, so a changed ZIP directory needs no second
look at the survey.  A file is known by its path, size and time of change: one
that was replaced is counted anew, and one that is gone no longer counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmart.functions import sentinel_as_zero, zip_from_text
from zipmart.schemas import INSTALLS
from zipmart.sinks import loads

FILES = "survey_files"
COUNTS = "survey_counts"
FILE = "survey_file"
COUNT_KEYS = ["zip_code", "installer_name", "module_manufacturer_1"]


def _file() -> Column:
    parts = "_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time")
    return F.concat_ws("|", *parts).alias(FILE)


def list_survey_files(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet files in ``folder`` and below: ``survey_file`` and ``path``.  Their content is not read."""
    options = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true"}
    return spark.read.format("binaryFile").options(**options).load(folder).select(_file(), "path")


def count_survey(installs: DataFrame, *more: Column) -> DataFrame:
    """Rows, battery and feed-in sums (-9999 as 0) and their non-null counts per ZIP, installer and manufacturer."""
    rows = installs.select(
        *more,
        zip_from_text(F.col("zip_code")).alias("zip_code"),
        *COUNT_KEYS[1:],
        sentinel_as_zero(F.col("battery_system")).cast("double").alias("battery"),
        sentinel_as_zero(F.col("feedin_tariff")).alias("feedin"),
    )
    keys = [c for c in rows.columns if c not in ("battery", "feedin")]
    return rows.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        *[f(c).alias(f"{c}_{n}") for c in ("battery", "feedin") for f, n in ((F.sum, "sum"), (F.count, "n"))],
    )


def _known_counts(spark: SparkSession, root: str, files: DataFrame) -> DataFrame | None:
    """Stored counts of those ``files`` that a published load took in.

    If two loads ran at once and both took in a file, the earlier one's counts are used.
    """
    taken, counts = loads.read_history(spark, root, FILES), loads.read_history(spark, root, COUNTS)
    if taken is None or counts is None:
        return None
    first = taken.groupBy(FILE).agg(F.min_by("load", F.struct("number", "load")).alias("load"))
    return counts.drop("number").join(first.join(files, FILE, "left_semi"), [FILE, "load"]).drop("load")


def take_in_new_files(spark: SparkSession, folder: str, root: str, load: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Count the files in ``folder`` that no published load below ``root`` took in, as part of ``load``.

    Returns the counts of earlier files that are still there, and those of the new
    files; either is ``None`` if there are no such files.  The new counts only
    become known to later calls once the load is published.
    """
    files = list_survey_files(spark, folder)
    taken = loads.read_history(spark, root, FILES)
    new = files if taken is None else files.join(taken, FILE, "left_anti")
    paths = [r.path for r in new.select("path").collect()]
    before = _known_counts(spark, root, files)
    if not paths:
        return before, None
    counts = count_survey(spark.read.schema(INSTALLS).parquet(*paths).select("*", _file()), F.col(FILE))
    fresh = loads.write_table(counts, root, COUNTS, load)
    loads.write_table(new.select(FILE), root, FILES, load)
    return before, fresh
