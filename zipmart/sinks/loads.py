"""Tables that change together, in a single step.

A load writes each of its tables into a folder of its own below ``root``:
``<root>/<table>/load=<name>``.  Only then does it add one small file to
``<root>/published``, which makes it the current load.  A load that stops
before that leaves the tables of the load before, all together; what it
wrote is never read.  Queries that already run keep reading the files they
started with, which stay in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmart.sources.files import exists

PUBLISHED = "published"


def new_load() -> str:
    """A name for a load; it starts with a letter, so that Spark reads it back as text."""
    return f"n{uuid.uuid4().hex}"


def write_table(df: DataFrame, root: str, table: str, load: str) -> DataFrame:
    """Write one table of a load and return it as stored."""
    path = f"{root}/{table}/load={load}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published_loads(spark: SparkSession, root: str) -> DataFrame:
    """All published loads: ``number``, counted from 1, and ``load``, its name."""
    schema = "number long, load string"
    path = f"{root}/{PUBLISHED}"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def current_load(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and name of the current load; 0 and ``None`` before the first one."""
    last = published_loads(spark, root).agg(F.max(F.struct("number", "load")).alias("last")).first()["last"]
    return tuple(last) if last else (0, None)


def publish(spark: SparkSession, root: str, load: str) -> int:
    """Make ``load`` the current one and return its number.  Its single file appears by one rename."""
    number = current_load(spark, root)[0] + 1
    row = spark.range(0, 1, 1, 1).select(F.lit(number).cast("long").alias("number"))
    row.write.parquet(f"{root}/{PUBLISHED}/load={load}")
    return number


def remove_load(spark: SparkSession, root: str, load: str, tables: list[str]) -> None:
    """Delete a load that the caller made in this run and has since replaced."""
    for table in (PUBLISHED, *tables):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}/load={load}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table as the current load left it; later loads don't change the result."""
    return spark.read.parquet(f"{root}/{table}/load={current_load(spark, root)[1]}")


def read_history(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows that each published load wrote to a table, with its ``number`` and ``load``; ``None`` if none did."""
    if current_load(spark, root)[1] is None or not exists(spark, f"{root}/{table}"):
        return None
    return spark.read.parquet(f"{root}/{table}").join(published_loads(spark, root), "load")


def create_view(spark: SparkSession, view: str, root: str, table: str, columns: list[str]) -> None:
    """A catalog view of ``table`` that always shows the current load; ``view`` is its name as SQL writes it."""
    listed = ", ".join(f"`{c}`" for c in columns)
    current = f"SELECT max(struct(number, load)).load FROM parquet.`{root}/{PUBLISHED}`"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {listed} FROM parquet.`{root}/{table}` WHERE load = ({current})")
