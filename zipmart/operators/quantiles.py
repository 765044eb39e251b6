"""Exact quantiles of groups of any size.

Sorting a group in one task fails once a group outgrows it.  Here equal values
are counted first.  While a group still has too many different values, its
range is cut at approximate quantiles, the rows of each part are counted, and
only the parts that hold a wanted rank go on.  What remains is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipmart.session import checkpoint_root

PARTS = 64


def exact_quantiles(rows: DataFrame, key: str, value: str, shares: dict[str, float], at_once: int = 1_000_000) -> DataFrame:
    """Per ``key``: one column for each of ``shares`` (name to share, 0 to 1).

    A quantile lies at position ``share * (count - 1)`` of the sorted values,
    interpolated between neighbours.  Null values are skipped, NaN is the
    largest value, and keys that are null or have no values are left out.  No
    task sorts more than ``at_once`` different values of a group.
    """
    checkpoint_root(rows.sparkSession)
    known = rows.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    counts = known.groupBy(F.col(key).alias("key"), F.col(value).cast("double").alias("value")).agg(F.count("*").alias("n")).checkpoint()
    totals = counts.groupBy("key").agg(F.sum("n").alias("total"), F.count("*").alias("values"))
    largest = totals.agg(F.max("values")).first()[0] or 0
    counts = counts.join(totals.drop("values"), "key").withColumn("before", F.lit(0).cast("long"))

    places = {name: F.lit(share) * (F.col("total") - 1) for name, share in shares.items()}
    ends = [end(place) for place in places.values() for end in (F.floor, F.ceil)]

    def holds(rank: Column) -> Column:
        """Whether the ``n`` rows that follow the first ``before`` include this rank (from 0)."""
        return (F.col("before") <= rank) & (rank < F.col("before") + F.col("n"))

    while largest > at_once:
        cuts = counts.groupBy("key", "before").agg(
            F.percentile_approx("value", [i / PARTS for i in range(1, PARTS)], 20 * PARTS).alias("cuts")
        )
        parted = counts.join(cuts, ["key", "before"]).withColumn("part", F.expr("size(filter(cuts, c -> c < value))")).drop("cuts")
        lower = Window.partitionBy("key", "start").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parted.withColumnRenamed("before", "start").groupBy("key", "start", "total", "part").agg(F.sum("n").alias("n"))
        parts = parts.withColumn("before", F.col("start") + F.coalesce(F.sum("n").over(lower), F.lit(0)))
        wanted = parts.where(reduce(Column.__or__, map(holds, ends))).select("key", "start", "part", "before")
        counts = parted.withColumnRenamed("before", "start").join(wanted, ["key", "start", "part"]).drop("start", "part").checkpoint()
        largest = counts.groupBy("key", "before").count().agg(F.max("count")).first()[0]

    lower = Window.partitionBy("key", "start").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumnRenamed("before", "start").withColumn("before", F.col("start") + F.coalesce(F.sum("n").over(lower), F.lit(0)))

    def quantile(place: Column) -> Column:
        below, above = [F.max(F.when(holds(end(place)), F.col("value"))) for end in (F.floor, F.ceil)]
        part = F.max(place - F.floor(place))
        return F.when(part == 0, below).otherwise(below + part * (above - below))

    return ranked.groupBy(F.col("key").alias(key)).agg(*[quantile(place).alias(name) for name, place in places.items()])
