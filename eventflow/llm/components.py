"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable as ``root``, for all nodes of ``links`` (a, b) but the roots.

    Alternates two steps that hang nodes below ever smaller neighbours, until
    only stars are left.  Nodes with very many links are handled by partial
    minima and plain joins, never gathered.  Each round is checkpointed.
    """
    shared_dir(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        stars = _hang_smaller(_hang_larger(stars)).checkpoint()
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour or itself."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("larger"))
    return larger.join(least, "a").select(F.col("larger").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
