"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, root), from links (a, b).

    Alternates two steps that hang a node's neighbours on the smallest of
    them, until every node points straight at its root.  Neighbours are never
    gathered: minima are aggregated and joined back, so a node with very many
    links is shared among tasks.  Nodes without links do not appear.
    """
    a, b = F.col("a"), F.col("b")
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.union(edges.select(b, a))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(low, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b"))
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(low, "a").select(F.explode(F.array(F.struct(a, F.col("low").alias("b")), F.struct(b.alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = materialize(moved.select("e.a", "e.b").where(a != b).distinct())
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            break
    return edges.select(a.alias("node"), b.alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and hash sum of the links; equal when a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
