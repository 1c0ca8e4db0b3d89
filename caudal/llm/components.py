"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours of each node to the smallest one among them and itself.

    With ``larger_only`` each node passes its smallest neighbour to its larger
    neighbours; otherwise to itself and its smaller ones.
    """
    if larger_only:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    met = ends.join(lowest, "a")
    if larger_only:
        return met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (
        met.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.withColumnRenamed("low", "b"))
        .where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of ``links(a, b)``.

    Alternates two rounds that hang nodes on smaller ones until nothing
    changes, which takes about log(n) rounds.  Each round is checkpointed, so a
    lost executor repeats one round at most.  A node with very many neighbours
    is aggregated before the shuffle, and adaptive skew handling splits its join.
    """
    links = links.where("a <> b").checkpoint()
    before = None
    while True:
        links = hang_on_smallest(hang_on_smallest(links, True), False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
