"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Smallest node reachable from every linked node: node, root. ``links`` has columns a and b.

    Each round ties every node's larger neighbours to its smallest one, then all its smaller neighbours to that, which
    shortens paths by half or more and never adds links. It ends when a round changes nothing; then every node hangs on
    its root. A node of many links costs partial sums, not one large group.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = scratch.write(f"{name}_0", links)
    mark, step = None, 0
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        step += 1
        after = scratch.write(f"{name}_{step}", small.where("a <> b").distinct())
        scratch.remove(f"{name}_{step - 1}")
        now = after
        # The sum of a hash over all links tells two rounds apart without comparing them row by row.
        seen = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == mark:
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen
