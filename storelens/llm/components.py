"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import stored


def _towards_larger(links: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least)


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component.

    ``links`` has two columns of one orderable type; direction, repeats, self
    links and nulls do not matter. Returns (node, root) for every node that has
    a link and is not itself the root. The two star steps alternate until no
    link moves, so the depth shrinks by a constant factor per round. Only
    per-node minima are grouped, never neighbour lists; each round is written
    to the shared work folder.
    """
    a, b = links.columns
    now = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links"
    )

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(now)
    while True:
        now = stored(_towards_smaller(_towards_larger(now).distinct()).distinct(), "links")
        after = state(now)
        if after == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
