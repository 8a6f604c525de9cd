"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.tables import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b: long, no nulls, either way round).

    Returns ``node`` and ``component``, the smallest node reachable.  Alternates large-star
    and small-star steps, which hang each node's neighbours on the smallest of them, until
    nothing changes.  Each step is an aggregation and a join, so a node with very many
    neighbours is split like any skewed join key; no group is gathered anywhere.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = cut_lineage(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").selectExpr("b as a", "least as b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").selectExpr("b as a", "least as b")
        edges = cut_lineage(small.union(least).distinct(), "links")
    stars = edges.selectExpr("a as node", "b as component")
    return stars.union(stars.select("component", "component").distinct())
