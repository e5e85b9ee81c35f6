"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.session import checkpoint


def _smallest(links: DataFrame, node: str, other: str) -> DataFrame:
    """Each node's smallest neighbour or itself.  Kept on its own, so that a
    join with the links can split the rows of a node with very many."""
    low = F.least(F.col(node), F.min(other)).alias("low")
    return checkpoint(links.groupBy(node).agg(low))


def _all_on_roots(ends: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that hangs on none."""
    sides = ends.select(F.col("hi").alias("node"), F.lit(1).alias("up")).union(ends.select("lo", F.lit(0)))
    nodes = sides.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.filter("up > 1 or up = 1 and least = 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Per ``node`` of ``links`` (a, b: numbers of linked nodes) its ``root``,
    the smallest node it can reach.

    Every step ties nodes to smaller ones, first all larger neighbours of a
    node and then all smaller ones to its smallest neighbour, until each node
    hangs directly on its root.  Roots themselves are not listed.
    """
    ends = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    ends = checkpoint(ends.filter("hi != lo").distinct())
    while not _all_on_roots(ends):
        both = ends.unionByName(ends.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        larger = both.join(_smallest(both, "hi", "lo"), "hi").filter("lo > hi")
        up = checkpoint(larger.select(F.col("lo").alias("hi"), F.col("low").alias("lo")).distinct())
        smaller = up.join(_smallest(up, "hi", "lo"), "hi")
        tied = smaller.select("hi", F.col("low").alias("lo")).unionByName(
            smaller.select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        )
        ends = checkpoint(tied.filter("hi != lo").distinct())
    return ends.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
