"""Connected components of a link table, as a short series of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every linked ID to the smallest ID that its links reach.

    ``links`` has two integer columns, ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns ``id`` and ``component_id``, one row per
    ID that occurs in a link between different IDs.

    Each pass points every node at its smallest neighbour, follows these
    pointers to their ends, and replaces the nodes by those ends.  A pass at
    least halves the nodes that still have links, whatever the graph's shape.
    All steps are joins and aggregates on IDs, so a node with any number of
    links is combined before the shuffle or split by adaptive execution.
    """
    links = scratch.store(links.select("a", "b").where("a != b").distinct(), "links")
    result: DataFrame | None = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("root"))
        to = scratch.store(to, "pointers")
        while True:
            ends = to.select(F.col("id").alias("root"), F.col("root").alias("next"))
            further = scratch.store(
                to.join(ends, "root").select("id", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")),
                "pointers",
            )
            scratch.drop(to)
            to = further.select("id", "root")
            if further.where("moved").isEmpty():
                break
        left = to.select(F.col("id").alias("a"), F.col("root").alias("a_root"))
        right = to.select(F.col("id").alias("b"), F.col("root").alias("b_root"))
        links = scratch.store(
            links.join(left, "a")
            .join(right, "b")
            .where("a_root != b_root")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
            .distinct(),
            "links",
        )
        if result is None:
            result = to
        else:
            step = to.select(F.col("id").alias("root"), F.col("root").alias("next"))
            result = result.join(step, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
        result = scratch.store(result, "components")
    if result is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return result.select("id", F.col("root").alias("component_id"))
