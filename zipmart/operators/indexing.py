"""Dense, ordered row IDs without funnelling the table through one task.

A window with no partition (``row_number() OVER (ORDER BY k)``) sorts the
whole table in a single task.  Instead Spark range-partitions and sorts the
table, each row takes its position inside its partition from
``monotonically_increasing_id``, the partitions' row counts (one small row
per partition) become starting offsets, and ``id = offset + position``.

Both the counts and the positions must come from the same partitioning, so
the sorted table is checkpointed in the session's shared folder.  Its plan is
cut there: clearing Spark's cache or losing an executor cannot sort it anew
with other partition bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipmart.session import checkpoint_root

_TAG = "_row_tag"
_PART = "_row_part"
_OFFSET = "_row_offset"
# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_POSITION_BITS = 33


def dense_index(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str = "id",
    first: int = 0,
) -> DataFrame:
    """``df`` with ``id_col`` numbering its rows ``first, first+1, ...`` in ``order_by`` order.

    Rows that tie on ``order_by`` get distinct IDs in an unspecified order.
    """
    columns = df.columns
    ordered = df.orderBy(*order_by).withColumn(_TAG, F.monotonically_increasing_id())
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=False)
    part = F.shiftright(F.col(_TAG), _POSITION_BITS)
    position = F.col(_TAG).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ordered.groupBy(part.alias(_PART)).agg(F.count("*").alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table: bounded by its partition count.
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    indexed = ordered.join(F.broadcast(offsets), part == F.col(_PART))
    return indexed.select(
        (F.col(_OFFSET) + position + F.lit(first)).cast("long").alias(id_col), *[F.col(c) for c in columns]
    )
