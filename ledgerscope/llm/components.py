"""Connected components of a link table, by repeated shuffles that keep only stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.tables import settled


def _towards_lowest(pairs: DataFrame) -> DataFrame:
    """Each pair (high, low) of a node moved to the lowest node that its ``high`` end knows."""
    lowest = pairs.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = pairs.join(lowest, "high")
    return (moved.select(F.col("low").alias("high"), F.col("lowest").alias("low")).where("high != low")
            .union(lowest.select("high", F.col("lowest").alias("low"))).distinct())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node reachable.

    Alternates two steps until nothing changes: every node tells its larger neighbours the lowest
    node it knows, then its smaller ones.  Each round shortens all paths, so the number of rounds
    grows with the logarithm of the longest path.  A hub's links are only ever reduced to a minimum
    or joined, never gathered.
    """
    pairs = settled(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        new_state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if new_state == state:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                pairs.select("low", "low").distinct())
        state = new_state
        both = pairs.union(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        known = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("lowest"))
        larger = both.join(known, "high").where("low > high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        pairs = settled(_towards_lowest(larger.distinct()))
