"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerwatch.llm.common import cut_lineage


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node that it reaches: columns ``node`` and ``root``.

    Alternates two steps until nothing changes: each node passes its smallest neighbour to its
    larger ones, then to its smaller ones. Chains shorten at every turn, so the number of turns
    grows with the logarithm of their length, and a node with many links is only ever reduced to
    a minimum, never gathered. Links with a null end count as none.
    """
    found = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    found, before = cut_lineage(found.filter("high > low").distinct()), None
    while True:
        both = found.union(found.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        outer = both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), "least").distinct()
        least = outer.groupBy("node").agg(F.min("least").alias("to"))
        inner = outer.join(least, "node").select(F.col("least").alias("high"), F.col("to").alias("low"))
        found = cut_lineage(inner.filter("high > low").union(least).toDF("high", "low").distinct())
        state = found.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return found.toDF("node", "root")
        before = state
