"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every vertex to its least neighbour."""
    if large:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = edges.join(least, "a")
    moved = joined.filter("b > a") if large else joined
    out = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        out = out.union(least.select("a", "m"))
    return out.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map every vertex that isn't the least of its component to the least: ``id``, ``least``.

    ``edges`` has two id columns. Both steps keep the components and at most the number of
    edges, and pre-aggregate at each vertex, so a hub is never gathered. Each round is written
    to the shared folder; the loop ends when a round changes nothing.
    """
    edges = edges.toDF("a", "b")
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b").distinct(), "component_edges")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                        ).first()
        if now == state or not now[0]:
            return edges.toDF("id", "least")
        state = now
        edges = written(_star(_star(edges, True), False), "component_edges")
