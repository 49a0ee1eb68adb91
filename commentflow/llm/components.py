"""Connected components of a link table, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node that it can reach.

    Columns: node, component.  Nodes without a link to another node are left
    out.  Alternates two steps until nothing changes: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones; the
    number of rounds grows with the logarithm of the longest chain.  Each round
    is checkpointed, so a lost executor never replays earlier rounds.
    """
    linked = links.where(F.col(a) != F.col(b))
    edges = linked.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
            ).distinct()
        before = state
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(root, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = smaller.select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).where("u > v").distinct().checkpoint()
