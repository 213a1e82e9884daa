"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node that
    can be reached.

    Alternating stars: in each round every node's larger neighbours, then its smaller
    ones, are linked to the smallest neighbour instead. The number of rounds grows
    with the logarithm of the longest chain. A node with very many links is reduced
    by partial aggregation, and adaptive execution splits its side of the join."""
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = written(larger.where("a <> b").distinct(), "links")
        smaller = _to_smallest(larger)
        edges = written(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smaller.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Adds to each link (a, b) the smallest of a and all its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))
    return edges.join(least, "a")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
