"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_smallest(links: DataFrame) -> DataFrame:
    """Link every node and its neighbours to the smallest of them, for nodes as ``a`` of (a, b)."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = links.join(least, "a")
    return near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in the links (a, b): component is the smallest node it is connected with.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node around it. The depth
    of the links halves about every round, and no node's neighbours are ever
    gathered in one place. Each round is checkpointed, so plans stay short and
    lost executors cost no more than a round.
    """
    links = links.select("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = to_smallest(both).filter("a > b").distinct()
        links = to_smallest(larger).filter("a > b").distinct().checkpoint()
        # The links settle as stars around the smallest nodes; hashing them tells whether they still move.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
