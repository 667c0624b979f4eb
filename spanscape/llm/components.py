"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscape.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): for each linked node, the smallest node reachable from it.

    ``links`` has two columns of node ids.  Rounds of large-star and small-star steps
    re-hang every node on the smallest neighbour it knows until nothing changes, in about
    log(nodes) rounds.  Only minima are aggregated, never lists of neighbours, so a node
    with very many links costs no task more than its share.  Each round is written under
    the checkpoint folder.  Links with a null end and links to itself are ignored; nodes
    without links are absent from the result.
    """
    a, b = links.columns
    edges = links.dropna().select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    edges = materialize(edges.filter("hi > lo").distinct(), "components")
    before = _digest(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        after = _digest(edges)
        if after == before:
            break
        before = after
    own = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(own)


def _digest(edges: DataFrame) -> tuple:
    """Row count and order-free hash of the links, to see whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of its neighbours and itself."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.filter("hi > lo").union(least.select("hi", F.col("m").alias("lo"))).distinct()
