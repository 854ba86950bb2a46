"""Connected components of a graph too large for one machine.

The edges are rewritten until every component is a star around its smallest
node: each step connects a node's larger neighbours, then its smaller ones,
to the smallest node it knows (Kiveris et al., Connected Components in
MapReduce and Beyond, 2014).  The minimum per node is a partial aggregation,
so a node with very many edges is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import save_intermediate


def _towards_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges (a, b) with a > b."""
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        moved = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = (edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node;
    ``component`` is the smallest node of its component.

    ``edges`` has two bigint columns, in any direction; loops, repeated
    edges and missing ends are ignored."""
    a, b = (F.col(c) for c in edges.columns[:2])
    stars = save_intermediate(
        edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    state = None
    while True:
        found = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        state = found
        stars = save_intermediate(_towards_minimum(_towards_minimum(stars, True), False), "stars")
