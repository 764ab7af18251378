"""Connected components of an undirected graph given as an edge list.

The alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), on DataFrames.
Every round is a few min-aggregates and joins keyed by node and a salt, so no
component is ever gathered in one task, and the number of rounds grows with the
logarithm of the graph size rather than its diameter.  Each round's edges
are checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor recompute only the current round.

Edges are kept as ``(hi, lo)`` pairs with ``hi > lo``.  On convergence every
component is a star whose centre is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.operators.skew import join_spread


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour
    (or itself)."""
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("mv")).select(
        "u", F.least("u", "mv").alias("m")
    )
    return (
        join_spread(both.where(F.col("v") > F.col("u")), smallest, "u", "v")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = e.groupBy("hi").agg(F.min("lo").alias("m"))
    neighbours = (
        join_spread(e, smallest, "hi", "lo")
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    centres = smallest.select("hi", F.col("m").alias("lo"))
    return neighbours.unionByName(centres).distinct()


def _content(e: DataFrame) -> tuple:
    """Count and hash sum of the (distinct) edges: equal for equal edge sets."""
    return tuple(
        e.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    )


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, component)`` for every node named by an edge, where
    ``component`` is the smallest node reachable from it.  Self-loops count
    as nodes with no link; repeated edges change nothing.  Rounds go on until
    one changes nothing."""
    e = _canonical(edges, src, dst).checkpoint()
    before = _content(e)
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        after = _content(e)
        if after == before:
            break
        before = after
    nodes = (
        edges.select(F.col(src).alias("node"))
        .unionByName(edges.select(F.col(dst).alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    centre = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.join(centre, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
