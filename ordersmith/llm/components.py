"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.staging import staged


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component_id) of every node in ``links``; the id is the smallest node reached.

    Alternates two steps until nothing changes.  The first ties each node's larger
    neighbours to the smallest node around it, the second its smaller neighbours.  Trees
    flatten into stars in few steps, whatever their depth, and no step gathers a node's
    neighbours: the smallest is an aggregate that each task computes in part.  Nulls and
    links of a node to itself are ignored; an empty table gives an empty table.
    """
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = staged(links.filter(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(
        roots.select("node", F.col("node").alias("component_id"))
    )


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of a set of links: equal when the set is."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
