"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemood.llm.texts import kept


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    lowest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("to"))
    return (both.where("near > node").join(lowest, "node")
            .select(F.col("near").alias("high"), F.col("to").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("to"))
    moved = links.join(lowest, "high").where("low > to").select(F.col("low").alias("high"),
                                                               F.col("to").alias("low"))
    return moved.union(lowest.select("high", F.col("to").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that isn't its own root.

    ``links`` has two integer columns without nulls; direction and repeats
    don't matter. Large and small stars alternate until every node hangs off
    its root, about as often as the logarithm of the longest chain. Each pass
    is written to the shared folder, and only its count and checksum reach the
    driver.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = kept(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                 .where("high > low").distinct(), "links")
    before = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = seen
        stars = kept(_small_star(_large_star(stars)), "links")
