"""Connected components of a link table, computed as rounds of distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Two kinds of rounds alternate until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The links stay about as
    many as the nodes and become stars around the smallest nodes after a number of rounds
    that grows with the logarithm of the longest chain. Each round is checkpointed.
    Links with a null end and links of a node to itself are ignored. Nodes may be of any
    type that can be ordered.
    """
    checkpoint_root(links.sparkSession)
    links = _ordered(links.select("a", "b")).checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _ordered(_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = _ordered(_with_centre(links)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the smaller node ``a`` to the larger ``b``."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links with ``low``, the smallest of ``a`` and all its partners."""
    smallest = links.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return links.join(smallest, "a")


def _with_centre(links: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of them."""
    down = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    centred = _to_smallest(down)
    return centred.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        centred.select("a", F.col("low").alias("b"))
    )
