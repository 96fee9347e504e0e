"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.session import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Every node ``a`` with the least ``b`` among itself and its partners."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _tidy(links: DataFrame) -> DataFrame:
    return links.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of node numbers.  The partners of a node are never
    gathered: each round finds the least partner of every node by aggregation
    and links the others to it, until each component is a star.
    """
    first, second = links.columns
    edges = stored(_tidy(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_to_least(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _tidy(larger)
        least = _to_least(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
        edges = stored(_tidy(smaller), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct()).groupBy("node").agg(F.min("component").alias("component"))
