"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.texts import settled


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``links`` (``a``, ``b``) but the roots.

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest of them, until every component is a star. Smallest neighbours are
    aggregated before the join, so a node with very many links is no group of
    its own. Only counts reach the driver.
    """
    ordered = lambda frame: frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = settled(ordered(links)), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                         .union(edges.join(least, "a").select("a", F.col("m").alias("b"))))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = settled(ordered(larger.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")))
