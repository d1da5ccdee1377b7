"""Connected components of large graphs, and joins with tables of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sized(small: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a table of short rows for broadcast if it has at most ``rows`` of them; else leave the join to Spark."""
    return F.broadcast(small) if small.limit(rows + 1).count() <= rows else small


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id it is connected with, for every id in ``edges`` (``a``, ``b``).

    Alternates large-star and small-star steps: each links the neighbours of a
    node to the least of them.  The number of rounds grows with the logarithm
    of a component's size, and no step gathers a node's neighbours.  The edges
    given, read several times in the first round, and those of each round are
    kept by ``checkpoint()``.  Loops, repeated and null edges do no harm.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null and a != b").checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
