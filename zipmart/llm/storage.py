"""Intermediate tables that outlive lost executors.

Steps that are read more than once are written to the session's shared
checkpoint folder and read back, which also cuts their lineage.  A run deletes
the tables that it made once nothing needs them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipmart.session import work_path


class Scratch:
    """Tables of one run; leaving the ``with`` block deletes all that were not kept."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._own: dict[int, str] = {}
        self._frames: list[DataFrame] = []

    def store(self, df: DataFrame, name: str, keep: bool = False, compression: str = "snappy") -> DataFrame:
        """Write ``df`` once and return it as read from the files.

        ``keep`` leaves the files in place for results that are read after the run.
        """
        path = work_path(self.spark, name)
        df.write.option("compression", compression).parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        if not keep:
            self._own[id(stored)] = path
            self._frames.append(stored)
        return stored

    def drop(self, df: DataFrame) -> None:
        """Delete a table of this run before its end."""
        path = self._own.pop(id(df), None)
        if path:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        for df in self._frames:
            self.drop(df)
