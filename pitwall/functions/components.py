"""Connected components of an undirected graph given as an edge table.

Alternates two steps until the edges stop changing: every node hands its larger
neighbours to the smallest node it knows, then hands itself and its smaller
neighbours to that node. Each step at least halves the distance of a node to
the smallest one of its component, so the number of rounds grows with the
logarithm of the longest chain, and no round cap is needed: the loop ends when
every component has become a star around its smallest node.

A round is one map-side combined minimum per node and one join back onto the
edges, so a node with very many neighbours is never gathered into one task; the
join's skewed side can be split by adaptive execution. Every round's edges are
checkpointed, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir


def _pairs(large: Column, small: Column) -> Column:
    return F.struct(large.alias("u"), small.alias("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node and its neighbours."""
    both = edges.select(F.explode(F.array(_pairs(F.col("u"), F.col("v")),
                                          _pairs(F.col("v"), F.col("u")))).alias("e")).select("e.*")
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(smallest, "u").filter(F.col("v") != F.col("m"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node with an edge.

    ``edges`` may hold repeated edges, both directions and self-loops; nulls are
    ignored. Nodes that only have a self-loop are not returned.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    state = (edges.filter(a != b)
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                state.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        seen = mark
        state = _small_star(_large_star(state)).checkpoint()
