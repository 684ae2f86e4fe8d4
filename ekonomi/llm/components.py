"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def _mark(df: DataFrame):
    return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected(links: DataFrame) -> DataFrame:
    """Rows ``(id, component)`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable; nodes that are their own
    smallest are left out. Links may repeat, run either way or join a node to
    itself. Every round points the larger neighbours of each node, then the
    smaller ones, at the smallest neighbour, until nothing changes; the number
    of rounds grows with the logarithm of the longest path. A node's links are
    never gathered: minima are aggregated before the shuffle and joined back.
    Each round is stored in the shared folder.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stored(stars, "components")
    before = _mark(stars)
    while before[0]:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(down.union(low).where("a <> b").distinct(), "components")
        after = _mark(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
