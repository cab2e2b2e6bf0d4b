"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Join each row of ``edges`` (u, v) with ``least``, the smallest of u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return edges.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """The component of each node that has an edge: ``node`` and ``component``, its smallest node.

    ``edges`` has the columns u and v, of one type, in any direction and repeated at will.
    Each turn first links every node's larger neighbours to the smallest, then the smaller
    ones. Neighbours are never gathered: a node with millions of them costs a minimum and
    a join. Long chains take a number of turns that grows with the logarithm of their length.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v")).distinct()
        before = state
        both_ways = edges.union(edges.select("v", "u"))
        larger = _linked_to_least(both_ways).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        linked = _linked_to_least(larger)
        smaller = linked.select("u", "least").union(linked.select("v", "least").where("v <> least"))
        edges = smaller.toDF("u", "v").distinct().checkpoint()
