"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from every linked node.

    Links are turned into stars in rounds: first every node hands its larger
    neighbours to its smallest one, then its smaller ones. The number of rounds
    grows with the logarithm of the longest path, and neighbours are only ever
    reduced to their minimum, so a node with very many links is no hot spot.
    Self-links, repeated links and links with a null end add nothing.
    """
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = stored(ends.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        links = stored(_smaller_to_least(_larger_to_least(links)), "component_links")
        reached = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()
        if reached == state:
            break
        state = reached
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _larger_to_least(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    return (
        links.join(least, links["low"] == least["node"])
        .select("high", F.least("low", "least").alias("low"))
        .distinct()
    )


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = links.join(least, links["high"] == least["node"]).where(F.col("low") != F.col("least"))
    return (
        moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
        .distinct()
    )
