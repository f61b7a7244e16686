"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is one node of its component.

    Each step points every node to its smallest neighbour and replaces the edges by
    those between the nodes pointed to. Edges inside a group vanish, so the table
    shrinks until none is left; the pointers are then followed level by level. Only
    the count of remaining edges reaches the driver. Null ends are ignored.
    """
    levels = []
    rest = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    while rest.take(1):
        both = rest.union(rest.select("b", "a"))
        point = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "pointers")
        levels.append(point)
        moved = (
            rest.join(point.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(point.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
        )
        rest = stored(moved.where("a <> b").distinct(), "edges")
    if not levels:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    found = levels[0]
    for point in levels[1:]:
        up = point.select(F.col("node").alias("root"), F.col("root").alias("up"))
        found = found.join(up, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
    return found
