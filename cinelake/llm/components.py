"""Connected components of a large graph, worked out by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` with the smallest node that each linked node can reach.

    ``links`` holds pairs ``a, b`` of one comparable type, in any order and repeated at
    will. Every round hangs each node's neighbours on its smallest one, first the larger
    and then the smaller neighbours, until only stars around their roots are left; the
    number of rounds grows with the logarithm of the longest chain. Each round is
    checkpointed, so that a lost executor costs one round. Nodes linked to nothing but
    themselves, and null nodes, are not returned.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, before = edges.distinct().checkpoint(), None
    while before != (state := _state(edges)):
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        hung = larger.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = hung.unionByName(least.select("u", F.col("least").alias("v"))).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.crc32(F.hex("v")))).first())
