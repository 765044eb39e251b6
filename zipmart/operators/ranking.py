"""Top-k rankings with a total order.

Rankings break ties by their grouping keys ascending, so the same input
always gives the same top rows.  ``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``: each partition keeps only its k best rows before
a single small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, tie_keys: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``tie_keys`` ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_keys]).limit(k)


def with_rank(top: DataFrame, measure: str, tie_keys: list[str], rank_col: str = "rank") -> DataFrame:
    """Number the rows of an already-limited ranking from 1 in ranking order.

    Only for a top-k result: the unpartitioned window sees at most ``k`` rows.
    """
    order: list[Column] = [F.col(measure).desc(), *[F.col(c).asc() for c in tie_keys]]
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview_rows(df: DataFrame, keys: list[str], n: int = 5, last: bool = False) -> DataFrame:
    """The first (or, with ``last``, the final) ``n`` rows in ``keys`` order: a repeatable head or tail."""
    order = [F.col(k).desc() if last else F.col(k).asc() for k in keys]
    return df.orderBy(*order).limit(n)


def stack_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack tables aligning columns by name; a column missing from a table is null there."""
    stacked = frames[0]
    for df in frames[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    return stacked


def sort_small(df: DataFrame, *order: str | Column) -> DataFrame:
    """Order a result known to be small (one row per column, per cohort city) inside one partition.

    Avoids the sampling job and range shuffle of a global sort; only for
    results whose size has a fixed bound.
    """
    return df.coalesce(1).sortWithinPartitions(*order)
