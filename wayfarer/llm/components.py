"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import materialize


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) of bigint ids: each linked id as `node`, with the smallest id reachable as `root`.

    In every pass each node hands its larger neighbours, then its smaller ones, to its smallest
    neighbour. Links never become more, and chains halve, so the passes grow with the logarithm of
    the longest chain. Repeated links, links to oneself and links with a null change nothing."""
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
                        "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(links.select("low", "low").distinct())
        before = state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        high = (both.join(least, "node").where("other > node")
                .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())
        least = high.groupBy("node").agg(F.min("other").alias("least"))
        moved = high.join(least, "node").where("other <> least").select(F.col("other").alias("high"), F.col("least").alias("low"))
        links = materialize(moved.union(least).distinct(), "links")
