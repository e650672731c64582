"""Connected components of a graph given as links, by alternating large-star and small-star.

Large-star points every larger neighbour of a node at the node's smallest neighbour;
small-star does so for the node itself and its smaller neighbours. Each halves the
distance to the smallest node or better, and a graph of stars is its fixed point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm.joins import parts_of, spread_join
from courselake.llm.stored import stored


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each link ``a, b`` with ``m``, the smallest of ``a`` and its neighbours; a node with very many is joined in parts."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), parts_of(links))
    return spread_join(links, smallest, ["a"])


def large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    starred = _with_smallest(down)
    lower = starred.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.unionByName(starred.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` of every node that is not its component's smallest; ``links`` has ``a, b``.

    Links to itself and null ends are left out. The links of each round are
    stored, so a lost executor costs one round at most.
    """
    links = stored(links.filter("a <> b").select("a", "b").distinct())
    while True:
        links = stored(small_star(large_star(links)))
        # Done when every node has one link, and none that is linked to has a link of its own.
        twice = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("a")
        if twice.unionByName(links.select(F.col("b").alias("a")).distinct().join(links.select("a"), "a", "left_semi")).isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
