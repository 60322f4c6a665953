"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.tables import keep_evenly


def _star(links: DataFrame) -> DataFrame:
    """Join every node's neighbours, and the node, to the smallest node among them."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = both.join(lowest, "a").select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
    own = lowest.select("a", F.col("low").alias("b"))
    return moved.union(own).where("a <> b").distinct()


def connected_components(links: DataFrame, files: int) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    Every pass links each node's neighbourhood to its smallest member, which
    shortens paths like repeated squaring; only per-node minima are grouped, so
    a node with very many links is spread over tasks.  Each pass is written to
    the shared folder, in ``files`` files.  Stops when all nodes hang on nodes that hang on nothing.
    """
    links = keep_evenly(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "links", files)
    while True:
        # Flat stars: each node has one link, and no node is both linked and linked to.
        uneven = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                  .union(links.select("b", F.lit(0), F.lit(1)))
                  .groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                  .where("up > 1 or (up = 1 and down = 1)"))
        if uneven.isEmpty():
            break
        links = keep_evenly(_star(links), "links", files)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
