"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of the undirected ``links`` (``a``, ``b``, long); nodes without links are absent.

    Each round hangs all larger neighbours of a node on its smallest
    neighbour, then all smaller ones; the links turn into stars within a
    number of rounds that grows with the logarithm of the longest chain.
    Aggregates (never lists of neighbours) carry each step, and each round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    edges = settled(_ordered(links), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.first("high")).alias("root"))
        large = _ordered(both.where("low > high").join(least, F.col("high") == F.col("node"))
                         .select(F.col("low").alias("a"), F.col("root").alias("b")))
        roots = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        small = large.join(roots, F.col("high") == F.col("node"))
        after = settled(_ordered(small.select(F.col("low").alias("a"), F.col("root").alias("b"))
                                 .unionByName(small.select(F.col("node").alias("a"), F.col("root").alias("b")))),
                        "links")
        # Stars: every node hangs on exactly one root, and no root hangs on another.
        hung = after.groupBy(F.col("high").alias("node")).agg(F.count("*").alias("n"))
        open_nodes = (hung.where("n > 1").select("node")
                      .unionByName(hung.join(after, F.col("node") == F.col("low"), "left_semi").select("node")))
        if open_nodes.isEmpty():
            root = F.col("low").alias("component")
            return after.select(F.col("high").alias("node"), root).unionByName(
                after.select(F.col("low").alias("node"), root).distinct())
        edges = after


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links as ``low`` < ``high``, without loops."""
    return (links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
            .distinct())
