"""Connected components of a distributed edge list.

Alternating large-star and small-star rounds (Kiveris et al., 2014) rewire the
edges until every node points at the smallest node of its component. Each
round is a few grouped aggregates, so a hub with very many neighbours is
combined map-side, and the edges are checkpointed between rounds. The loop
ends when a round changes nothing; there is no limit on the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.runtime import checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and an order-free hash of them; equal for equal edge sets."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                    F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; component = smallest node id.

    ``edges`` has long columns ``a`` and ``b``; direction, repeated edges and
    self-loops are ignored. An empty edge list gives an empty result.
    """
    checkpoint_dir(edges.sparkSession)
    current = _undirected(edges).checkpoint()
    seen = _digest(current)
    while seen[0]:
        # Large star: link every larger neighbour of u to the smallest node around u.
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _undirected(both.join(low, "a").where(F.col("b") > F.col("a"))
                            .select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Small star: link u and its smaller neighbours to the smallest of them.
        low2 = large.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
        small = large.join(low2, large.b == low2.u).select("a", F.col("m").alias("b")) \
            .unionByName(low2.select(F.col("u").alias("a"), F.col("m").alias("b")))
        current = _undirected(small).checkpoint()
        now = _digest(current)
        if now == seen:
            break
        seen = now
    # Now every edge joins a component's smallest node, ``a``, to another of its nodes.
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
