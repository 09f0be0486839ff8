"""Connected components of a large, sparse link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each linked node: ``node``, ``root`` (its smallest node).

    ``links`` has two long columns, ``a`` and ``b``; nulls and self-links are
    ignored, nodes without a link don't appear.  Each round hangs a node's
    larger neighbours, then its smaller ones, on the smallest node it sees
    (large-star and small-star steps), which halves long chains.  Minima are
    combined before the shuffle and joins may split hot nodes, so a node with
    very many links never fills one task.
    """
    edges = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        edges = stored(low.select("u", F.col("m").alias("v"))
                       .unionByName(small.where("v <> m")
                                    .select(F.col("v").alias("u"), F.col("m").alias("v")))
                       .distinct())
