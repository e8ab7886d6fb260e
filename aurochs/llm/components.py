"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from aurochs.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Point every ``dst`` of a ``src`` at the smallest node around it."""
    low = edges.groupBy("src").agg(F.min(F.least("src", "dst")).alias("low"))
    return edges.join(low, "src")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, where the
    component is named by its smallest node.

    Each step moves links to smaller nodes, first from larger neighbours and
    then from smaller ones, so the number of steps grows with the logarithm of
    the longest path.  No node's neighbours meet in one task: they are combined
    before the shuffle.  Every step is stored; links from a node to itself
    are ignored and no links give no rows."""
    edges = stored(links.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = (_to_smallest(both).where(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        small = _to_smallest(large)
        edges = stored(small.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                       .union(small.select("src", F.col("low").alias("dst")))
                       .where(F.col("src") != F.col("dst")).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return roots.union(edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
