"""Grouped aggregates with the warehouse's semantics.

Modes follow one rule everywhere: the most frequent non-null value, counting
repeated rows, with ties going to the smallest value in code-point order, and
null for a group with no non-null value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mode(value: str | Column) -> Column:
    """Most frequent non-null value of a group; ties to the smallest value.

    Plans as a hash aggregate with map-side partial counts, so a hot group is
    combined before the shuffle.  Always alias the result.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.mode(col, True)


def ratio_of_sums(numerator: str, denominator: str, scale: float = 1.0) -> Column:
    """``sum(numerator) * scale / sum(denominator)`` with independent null-skipping sums.

    Null when either sum is null or the denominator sums to zero.
    """
    top = F.sum(numerator) * F.lit(scale) if scale != 1.0 else F.sum(numerator)
    return F.try_divide(top.cast("double"), F.sum(denominator).cast("double"))


def duplicate_row_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``duplicate_rows`` = rows beyond the first of each identical group.

    Grouping by every column treats nulls as equal; partial aggregation keeps a
    hot repeated row from landing whole in one task.
    """
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def count_distinct(value: str | Column, include_null: bool = False) -> Column:
    """Distinct values of a group; with ``include_null`` a present null counts as one more value."""
    col = F.col(value) if isinstance(value, str) else value
    distinct = F.count_distinct(col)
    if not include_null:
        return distinct
    return distinct + F.coalesce(F.max(col.isNull().cast("int")), F.lit(0))
