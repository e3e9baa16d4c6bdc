"""Connected components of a graph that is stored as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(pairs: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``pairs(a, b)``: the root is the smallest node it can reach.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Trees flatten
    to stars in a number of rounds that grows with the logarithm of the longest
    path.  Minima are aggregated before the shuffle, so a node with very many
    links is never gathered in one task; each round is checkpointed.
    """
    links = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        near = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(near, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.union(near.select("u", F.col("m").alias("v"))).where("u != v").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
