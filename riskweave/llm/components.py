"""Connected components of an undirected graph, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.tables import stored


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the smallest node names it.

    Each round hangs every node's larger neighbours on its smallest neighbour, then does the same
    for its smaller neighbours, until the graph consists of stars. The number of edges never
    grows and the number of rounds grows with the logarithm of the component's size. Each round
    is written to shared storage, so that a lost executor costs one round.
    """
    edges = stored(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    before = _checksum(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = _smallest_neighbour(both).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        downward = larger.distinct()
        smallest = _smallest_neighbour(downward)
        hung = downward.join(smallest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(hung.unionAll(smallest.select("a", F.col("m").alias("b"))).distinct(), "edges")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
