"""Connected components of a graph given as an edge table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.session import work_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component``: the smallest node that each node of an edge can reach.

    Nodes are 64-bit integers. Each round links the larger neighbours of a
    node to its smallest one, then the smaller neighbours likewise, until
    every node points at the smallest of its component; the number of rounds
    grows with the logarithm of the component size. Minima are aggregates
    joined back, so a node with very many neighbours is never gathered in one
    place. Rows with a null end are no edges, loops give a component of one,
    and an empty table gives an empty result. Each round is written to the
    checkpoint folder, so a lost executor costs at most one round.
    """
    work_root(edges.sparkSession)
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    loops = edges.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    star = edges.where("u > v").distinct().checkpoint()
    state = _state(star)
    while True:
        star = _contract(star).checkpoint()
        before, state = state, _state(star)
        if state == before:
            break
    linked = star.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = star.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return linked.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))


def _state(star: DataFrame) -> tuple:
    """Number and sum of hashes of the edges: equal when a round changed nothing."""
    row = star.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _contract(star: DataFrame) -> DataFrame:
    both = star.union(star.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(least.select("u", "m")).distinct()
