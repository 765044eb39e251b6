"""Reading the six raw sources as DataFrames with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmart import schemas
from zipmart.sources.files import fingerprint

#: What each application last read at a path.
_read: dict[tuple[str, str], tuple] = {}


def _forget_replaced_files(spark: SparkSession, path: str) -> None:
    """Drop what the session cached from the files at ``path`` if they changed since they were last read here."""
    key, found = (spark.sparkContext.applicationId, path), fingerprint(spark, path)
    if _read.get(key) != found:
        spark.catalog.refreshByPath(path)
        _read[key] = found


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table ``<folder>/<name>.parquet`` bound by name to its declared schema.

    Results that the session cached from these files stay; those from earlier files at this path are dropped.
    A declared column that the files lack is an error.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    _forget_replaced_files(spark, path)
    stored, schema = spark.read.parquet(path), schemas.SOURCES.get(name)
    if schema is None:
        return stored
    missing = {c.lower() for c in schema.names} - {c.lower() for c in stored.columns}
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The six raw sources of one warehouse load."""

    zip_directory: DataFrame
    installs: DataFrame
    utility_zips: DataFrame
    utility_sales: DataFrame
    census_zip: DataFrame
    roof_potential: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.SOURCES}


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """All six sources from a folder holding one Parquet table per source."""
    return Sources(**{name: read_table(spark, folder, name) for name in schemas.SOURCES})


def stored_sources(spark: SparkSession, folder: str) -> Sources:
    """All six sources with the columns that their files have, in stored order."""
    return Sources(**{name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in schemas.SOURCES})


def read_catalog_table(spark: SparkSession, table: str, columns: dict[str, Column | str]) -> DataFrame:
    """Chosen and computed columns of a catalog table, e.g. ``{"family_homes": F.col("a") + F.col("b")}``.

    The projection is part of the plan, so the scan reads only the columns used.
    """
    return spark.table(table).select(
        *[(F.col(expr) if isinstance(expr, str) else expr).alias(name) for name, expr in columns.items()]
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A table of an external database read in ``partitions`` parallel range queries on a numeric column."""
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=partitions,
        properties=properties or {},
    )
