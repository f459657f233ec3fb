"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored


def _point_to_least(edges: DataFrame) -> DataFrame:
    """Replace the edges from each ``a`` by edges to its least neighbour, or to ``a`` itself."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return edges.join(least, F.col("a") == F.col("node")).select(
        "a", "b", F.least("a", "least").alias("least")
    )


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of ``edges``.

    ``edges`` has columns ``a`` and ``b``; an edge from a node to itself names a single node.
    Each step hangs larger neighbours, then smaller ones, on the least neighbour, until
    every component is a star. Nodes with many neighbours are reduced before each shuffle.
    """
    now, seen = stored(edges.select("a", "b").distinct(), "edges"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = now.union(now.select("b", "a")).distinct()
        large = _point_to_least(both).where("b >= a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = _point_to_least(down)
        now = stored(
            small.select("a", F.col("least").alias("b"))
            .union(small.select("b", "least"))
            .distinct(),
            "edges",
        )
