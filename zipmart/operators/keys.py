"""Key validity: the active ZIP set and filters against it.

The active ZIP directory is the gate every source passes through.  It holds one
row per US ZIP code (tens of thousands of rows at any data size), so Spark's
size-checked join planning broadcasts it; the filters are semi and anti joins,
which never duplicate rows of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipmart.functions import zip_from_int

_VALID = "_valid_zip"


def is_active(decommissioned: Column | None = None) -> Column:
    """True for directory rows that are not decommissioned (null counts as active)."""
    flag = decommissioned if decommissioned is not None else F.col("decommissioned")
    # Written as IS NULL OR = false so that Parquet scans can take it as a pushed filter.
    return flag.isNull() | (flag == F.lit(False))


def valid_zip_keys(zip_directory: DataFrame) -> DataFrame:
    """One column ``zip_code``: the five-character text of every active ZIP."""
    return zip_directory.where(is_active()).select(zip_from_int(F.col("zipcode")).alias("zip_code"))


def keep_valid(df: DataFrame, key: str, valid: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals an active ZIP text (left semi join)."""
    gate = valid.select(F.col("zip_code").alias(_VALID))
    return df.join(gate, F.col(key) == F.col(_VALID), "left_semi")


def drop_valid(df: DataFrame, key: str, valid: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or not an active ZIP text (left anti join)."""
    gate = valid.select(F.col("zip_code").alias(_VALID))
    return df.join(gate, F.col(key) == F.col(_VALID), "left_anti")


def flag_valid(df: DataFrame, key: str, valid: DataFrame, flag: str = "is_valid") -> DataFrame:
    """``df`` with a boolean column telling whether ``key`` is an active ZIP text.

    The directory side is reduced to distinct keys first, so the left join
    cannot duplicate rows even if the directory repeats a ZIP.
    """
    gate = valid.select(F.col("zip_code").alias(_VALID)).distinct().withColumn(flag, F.lit(True))
    joined = df.join(gate, F.col(key) == F.col(_VALID), "left").drop(_VALID)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def union_distinct_keys(tables: list[DataFrame], key: str = "zip_code") -> DataFrame:
    """The distinct non-null keys seen in any of the tables (one column ``key``)."""
    stacked = tables[0].select(key)
    for df in tables[1:]:
        stacked = stacked.unionByName(df.select(key))
    return stacked.where(F.col(key).isNotNull()).distinct()


def except_keys(left: DataFrame, right: DataFrame, key: str = "zip_code") -> DataFrame:
    """Distinct non-null keys of ``left`` that ``right`` lacks (``EXCEPT DISTINCT``)."""
    return left.select(key).where(F.col(key).isNotNull()).subtract(right.select(key))
