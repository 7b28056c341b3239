"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of each node at the smallest of them: the larger ones (large), or the smaller ones and the node."""
    turned = edges.select(F.col("hub").alias("node"), F.col("node").alias("hub"))
    around = edges.unionByName(turned) if large else edges
    least = around.groupBy("node").agg(F.least(F.min("hub"), F.col("node")).alias("least"))
    joined = around.join(least, "node")
    if large:
        out = joined.where("hub > node").select(F.col("hub").alias("node"), F.col("least").alias("hub"))
    else:
        out = joined.select(F.explode(F.array("hub", "node")).alias("node"), F.col("least").alias("hub"))
    return out.where("node != hub").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of `edges` (node, hub) but the roots; a root is the smallest node of its component.

    The number of steps grows with the logarithm of the longest chain. No
    node's neighbours are ever collected.
    """
    edges = (edges.where("node != hub").select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub"))
             .distinct().checkpoint())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("hub").alias("root"))
        before = now
        edges = _stars(_stars(edges, large=True), large=False).checkpoint()
