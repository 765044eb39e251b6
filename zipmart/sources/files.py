"""Small filesystem queries through Spark's own file listing.

Paths may be on any Hadoop-supported filesystem (local, HDFS, object stores),
so existence is asked of Spark's file source rather than the local OS.
Resolving a path lists it; no job runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Written by Spark's file committer only after a write job has committed.
SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing file or folder."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds the output of a write job that finished and committed."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def fingerprint(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of change of a file, or of the files directly in a folder.  No job runs."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found))
