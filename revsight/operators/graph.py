"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.sources.store import kept


def components(links: DataFrame, one: str, other: str) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest of them.  This keeps the components and halves the distances,
    until every node is linked to its component's smallest.  Nodes must not be
    null; nodes without links and links from a node to itself are left out.
    """
    edges = kept(links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct())
    edges = edges.where("high != low")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        # Larger neighbours: the edge's upper end meets the least neighbour of its lower end.
        up = edges.join(least, F.col("low") == F.col("node")).select("high", F.col("least").alias("low"))
        up = up.distinct()
        # Smaller neighbours: all lower ends of a node meet the least of them.
        least = up.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        down = up.join(least, F.col("high") == F.col("node")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        heads = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        edges = kept(down.where("high != low").unionByName(heads).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    lowest = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(lowest)
