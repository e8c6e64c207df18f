"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesight.session import checkpoint_root


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang every node's larger neighbours, then its smaller ones, on the smallest."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    large = (both.join(least, "a").where("b > a")
             .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(least, "a")
            .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                    F.col("m").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all nodes that
    have links, but for each component's smallest node itself.

    ``links`` has two bigint columns ``a`` and ``b``, in any order and repeated at
    will.  Rounds of star contraction need only joins and minima; their number
    grows with the logarithm of the graph's size.  Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    links, seen = links.toDF("a", "b").where("a <> b"), None
    while True:
        links = _stars(links).checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.toDF("node", "component")
        seen = state
