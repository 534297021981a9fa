"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.session import cut_lineage

# Parts into which the neighbours of each node are split, so that none fills one task.
PARTS = 8


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for edges ``a``, ``b`` of longs.

    Every round first links each node's larger neighbours to its smallest one, then does
    the same with its smaller neighbours, until every node points at its component.  Nodes
    without an edge to another node do not appear.  ``keep`` stores the edges of each round
    and returns them without their lineage.
    """
    edges, before = keep(_ordered(edges)), None
    while True:
        edges = keep(_star(_star(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = now


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from the smaller node ``a`` to the larger node ``b``."""
    return edges.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    links = edges.unionAll(back) if larger else back
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    part = F.pmod(F.xxhash64("b"), F.lit(PARTS))
    least = least.withColumn("part", F.explode(F.array(*(F.lit(i).cast("long") for i in range(PARTS)))))
    joined = links.withColumn("part", part).join(least, ["a", "part"])
    if larger:
        return _ordered(joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")))
    return _ordered(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
        least.where("part = 0").select("a", F.col("least").alias("b"))))
