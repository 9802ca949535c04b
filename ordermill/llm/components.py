"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Every step links nodes to the smallest node next to them, in turn for larger and for smaller
    neighbours, until only stars are left; that takes about the logarithm of the longest path.
    Only two sums reach the driver.
    """
    both = lambda e: e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    stars, before = links.select("a", "b").filter("a <> b").distinct().checkpoint(), None
    while True:
        ways = both(stars)
        lowest = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = ways.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = moved.union(lowest.select("a", "low")).filter("a <> b").distinct().checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
