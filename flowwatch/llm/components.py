"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs every larger neighbour of a node below its smallest neighbour."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
    return both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs a node and its smaller neighbours below the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("root"))
    down = links.join(least, "high").filter("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return down.union(least.select("high", F.col("root").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, a table of two columns of
    numbers; a component is named by its smallest node.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until
    each node hangs below its component's smallest one. Links stay distributed
    throughout; only their number and a checksum reach the driver."""
    a, b = links.columns
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
        before = now
