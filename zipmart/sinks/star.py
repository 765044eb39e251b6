"""The four star tables in the Spark catalog: lifecycle, staging and loading.

Tables are Parquet catalog tables created from the declared star schemas.
Keys cannot be declared on them, so :mod:`zipmart.operators.quality` checks
them instead.  Every returned count is a lazy aggregate over what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmart.schemas import STAR
from zipmart.sinks.csv import CSV_READ_OPTIONS, restore_empty_strings, write_csv

STAR_TABLES = list(STAR)


def _qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the warehouse database if absent, optionally at an explicit shared location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def database_root(spark: SparkSession, database: str) -> str:
    """The folder of a database."""
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def as_declared(table: str, df: DataFrame) -> DataFrame:
    """A star table with its declared columns and types; other tables stay as they are."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAR.get(table, df.schema).fields])


def drop_tables(spark: SparkSession, database: str) -> None:
    """Drop the four star tables if present."""
    for table in STAR_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(database, table)}")


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the four star tables from their declared schemas if absent."""
    for table, schema in STAR.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_qualified(database, table)} ({columns}) USING parquet")


def reset_tables(spark: SparkSession, database: str) -> None:
    """Drop and recreate the four star tables, leaving them empty."""
    drop_tables(spark, database)
    create_tables(spark, database)


def _row_counts(counts: dict[str, DataFrame], column: str) -> DataFrame:
    parts = [df.agg(F.count("*").alias(column)).select(F.lit(name).alias("table_name"), column) for name, df in counts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_staged(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A staged folder read back with the table's schema, binding fields by position."""
    return restore_empty_strings(
        spark.read.schema(STAR[table])
        .options(**CSV_READ_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )


def stage_star_csv(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Export each star table to ``<root>/<table>`` as CSV with a header, in star column order.

    A rerun replaces the earlier export.  Returns (table_name, rows_written),
    counted from the written folders.
    """
    written = {}
    for table, df in tables.items():
        path = f"{root.rstrip('/')}/{table}"
        write_csv(df.select(*STAR[table].fieldNames()), path, mode="overwrite")
        written[table] = read_staged(spark, path, table)
    return _row_counts(written, "rows_written")


def bulk_load_csv(spark: SparkSession, staged: dict[str, str], database: str) -> DataFrame:
    """Append staged CSV folders to the star tables, binding fields by position.

    Each file's header line is skipped; a field that does not fit its
    column's type fails the load.  Returns (table_name, rows_loaded) after the load.
    """
    for table, path in staged.items():
        read_staged(spark, path, table).write.insertInto(_qualified(database, table))
    return _row_counts({t: spark.table(_qualified(database, t)) for t in staged}, "rows_loaded")


def insert_rows(tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Append rows to existing star tables, binding columns by name rather than position.

    Returns (table_name, rows_after) counted from the tables after the append.
    """
    spark = next(iter(tables.values())).sparkSession
    for table, df in tables.items():
        target = spark.table(_qualified(database, table))
        df.select(*target.columns).write.insertInto(_qualified(database, table))
    return _row_counts({t: spark.table(_qualified(database, t)) for t in tables}, "rows_after")


def insert_rows_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10000
) -> None:
    """Append rows to a table of an external database over JDBC, ``batch_size`` rows per round trip."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties or {})


def replace_tables(tables: dict[str, DataFrame], database: str) -> None:
    """Load built tables in place of the present ones, star tables with their declared columns.

    All data is written under temporary names first.  A failed write so leaves
    the old tables as they were, and readers miss a table only while it is renamed.
    """
    spark = next(iter(tables.values())).sparkSession
    written = {}
    for table, df in tables.items():
        written[table] = f"{table}_{uuid.uuid4().hex[:12]}"
        as_declared(table, df).write.format("parquet").saveAsTable(_qualified(database, written[table]))
    for table, temporary in written.items():
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(database, table)}")
        spark.sql(f"ALTER TABLE {_qualified(database, temporary)} RENAME TO {_qualified(database, table)}")


def table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(_qualified(database, name))
