"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Maps each linked node to the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` of one orderable type.  Each
    round links every node's larger neighbours, then its smaller ones, to the
    smallest node around it, until every component is a star; the number of
    rounds grows with the logarithm of the longest path.  All work is joins and
    partially combined minima, so a node with very many links is no bottleneck.
    Links with a null end and links of a node to itself are ignored.

    Returns node, root (one row per node that has a link).
    """
    links = written(_downward(links), "component-links")
    while True:
        stars = _to_smallest(links, upward=True)
        stars = written(_to_smallest(stars, upward=False), "component-links")
        changed = stars.exceptAll(links).count() + links.exceptAll(stars).count()
        links = stars
        if not changed:
            break
    roots = links.select(F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select(F.col("root").alias("node"), "root"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return (links.filter("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Links neighbours of each node to the smallest node around it: the larger
    neighbours (``upward``), or the smaller ones and the node itself."""
    if upward:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        # Each link hands its larger end to the smallest node around its other end.
        moved = (links.select(F.col("b").alias("a"), F.col("a").alias("up"))
                 .join(least, "a").select(F.col("up").alias("a"), F.col("low").alias("b")))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("low").alias("b")))
    return _downward(moved)
