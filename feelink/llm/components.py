"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelink.session import materialize


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them, equal only for equal edge sets."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed % 1_000_003)).first())


def smallest_in_component(edges: DataFrame) -> DataFrame:
    """Map every node of an undirected graph to the smallest node it is connected to.

    ``edges`` has long columns ``a`` and ``b``; the result has ``node`` and ``root``, without the roots themselves.
    Each round links the larger neighbours of a node, then the smaller ones, to the smallest neighbour, until only stars
    are left.  Neighbours are reduced to a minimum before the shuffle and never gathered in one place, and the number
    of rounds grows with the logarithm of the graph's size.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs = materialize(pairs)
    state = _state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = (
            both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        linked = larger.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = materialize(linked.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, _state(pairs)
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
