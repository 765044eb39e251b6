"""Table profiles as distributed aggregates that return small DataFrames.

Each profile is one aggregate pass (or a few unioned into one job); only the
report rows are small, never the data behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipmart.operators.quantiles import exact_quantiles
from zipmart.operators.ranking import sort_small
from zipmart.session import checkpoint_root



def tagged_keys(tables: dict[str, tuple[DataFrame, Column | str]], tag: str = "source", key: str = "key") -> DataFrame:
    """Stack one key column (as text) from several tables, tagged with the table's name."""
    parts = []
    for name, (df, col) in tables.items():
        value = F.col(col) if isinstance(col, str) else col
        parts.append(df.select(F.lit(name).alias(tag), value.cast("string").alias(key)))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def every_subject(stats: DataFrame, tag: str, subjects: list[str]) -> DataFrame:
    """``stats`` with a row of zeros for each subject that had no rows to count, so a lost source shows."""
    names = stats.sparkSession.createDataFrame([(s,) for s in subjects], f"{tag} string")
    return names.join(stats, tag, "left").na.fill(0)


def key_counts(tagged: DataFrame, tag: str = "source", key: str = "key") -> DataFrame:
    """Per tag: rows, distinct non-null keys, null keys and rows whose key repeats."""
    stats = tagged.groupBy(tag).agg(
        F.count("*").alias("rows"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    )
    return stats.withColumn(
        "repeated_key_rows", F.col("rows") - F.col("distinct_keys") - F.col("null_keys")
    )


def approx_key_counts(
    tagged: DataFrame, tag: str = "source", key: str = "key", relative_error: float = 0.01
) -> DataFrame:
    """Per tag: exact rows and a HyperLogLog++ estimate of distinct non-null keys.

    The sketch has a fixed size per group, so the estimate costs one pass and
    a tiny shuffle whatever the data size; ``relative_error`` is its standard error.
    """
    return tagged.groupBy(tag).agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(key, relative_error).cast("double").alias("approx_distinct_keys"),
    )


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of every non-null value of each column, as (column_name, value, rows).

    Values are compared as exact text; ordered by column, then count
    descending, then value.  Map-side partial counting absorbs hot values.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    cells = df.select(pairs.alias("_cell")).select("_cell.column_name", "_cell.value")
    counted = cells.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    return counted.orderBy("column_name", F.col("rows").desc(), "value")


def duplicate_profile(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, distinct whole rows (nulls equal), rows beyond the first copy, distinct non-null keys."""
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_distinct(key).alias("distinct_keys"),
    )


def type_name(dtype: T.DataType) -> str:
    """The SQL type name of a column: string, bigint, double, boolean, timestamp..."""
    return dtype.simpleString()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: table name, type, the table's row count and the column's non-null count."""
    fields = df.schema.fields
    counts = df.agg(F.count("*").alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(type_name(f.dataType)).alias("data_type"),
                    F.col(f"_c{i}").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(F.col("_rows").alias("rows"), entries.alias("_e")).select(
        F.lit(table_name).alias("table_name"),
        "_e.column_name",
        "_e.data_type",
        "rows",
        "_e.non_null",
    )


def long_format(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot numeric columns to (position, column_name, value double), nulls kept."""
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return df.select(cells.alias("_cell")).select("_cell.position", "_cell.column_name", "_cell.value")


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min, exact interpolated quartiles and max per column.

    Quartiles use position ``p * (count - 1)`` with linear interpolation.
    Columns with no value get a row of nulls.
    """
    checkpoint_root(df.sparkSession)
    cells = long_format(df, columns).checkpoint()
    value = F.col("value")
    stats = cells.groupBy("position").agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quartiles = exact_quantiles(cells, "position", "value", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "position int, column_name string")
    return sort_small(names.join(stats, "position", "left").join(quartiles, "position", "left"), "position").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "stddev", "min", "q25", "median", "q75", "max"
    )


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles per column (rank error about ``1 / accuracy`` of the count).

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches map-side, so it scales to any row count.
    """
    cells = long_format(df, columns)
    approx = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    stats = cells.groupBy("position", "column_name").agg(F.count("value").alias("count"), approx.alias("_q"))
    return sort_small(stats, "position").select(
        "column_name",
        "count",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
    )


def describe_columns(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Column metadata of registered tables or views, read from the catalog without scanning rows.

    The result has one row per column (table_name, position from 1,
    column_name, data_type, nullable); it is as small as the schemas.
    """
    rows = []
    for table in tables:
        for position, column in enumerate(spark.catalog.listColumns(table), start=1):
            rows.append((table, position, column.name, column.dataType, column.nullable))
    schema = "table_name string, position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)
