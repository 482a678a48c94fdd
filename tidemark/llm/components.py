"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``edges(a, b)``: the smallest node it reaches.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself to the smallest. This keeps the
    components, needs a number of rounds that grows with the logarithm of their size, and
    never holds a node's neighbours in one row. Nulls and loops are ignored; nodes are bigint.
    """
    shared_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.filter("a > b").distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(smallest, "a").filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.union(smallest).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    # Every node now has one edge, to the smallest of its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum over them that tells two sets of edges apart."""
    return tuple(edges.agg(
        F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
