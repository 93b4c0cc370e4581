"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.sources.steps import settle


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest node.

    Alternates two star steps: every node's larger neighbours are hung on its
    smallest neighbour, then its smaller ones are. Long chains halve each time,
    so the number of steps grows with the logarithm of the longest path. Minima
    are aggregated before they are joined, so a node with very many edges is
    never gathered in one task. Edges with a null end and edges from a node to
    itself are ignored.
    """
    edges = edges.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a"), (F.col("a").isNotNull() & F.col("b").isNotNull()).alias("whole"))
    edges = settle(edges.where("whole and a > b").select("a", "b").distinct())
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        hung = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = settle(hung.union(lowest).where("a > b").distinct())
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
