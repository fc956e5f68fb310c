"""Connected components of a link table, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtrail.session import checkpointed


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) per node that a link names; component is its smallest node.

    Every round points each node's larger neighbours at its smallest one, then each node at
    the smallest of its smaller neighbours, until nothing moves.  The links of a group turn
    into a star around its smallest node in a number of rounds that grows with the logarithm
    of its diameter.  A node with very many links is a join key with many rows on one side
    and one on the other, which adaptive execution splits.  Rows with a null end are ignored.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("u != v").distinct())
    edges, state = _settle(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.col("m").alias("v")).where("u != v").distinct()
        edges, after = _settle(small)
        if after == state:
            break
        state = after
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _settle(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write the links, cutting their lineage, and sum them up to tell whether they changed."""
    edges = checkpointed(edges)
    total = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return edges, tuple(total)
