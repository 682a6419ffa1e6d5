"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach.

    Returns ``node`` and ``component``, without the components' smallest nodes
    themselves. Alternates two steps until nothing changes: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones. Both use
    a minimum by node, combined before the shuffle, and a join that Spark can split
    for nodes with very many neighbours. Each round is written to the shared
    checkpoint folder.
    """
    shared_root(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        edges = (
            both.where("component > node")
            .join(least, "node")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .distinct()
        )
        least = edges.groupBy("node").agg(F.min("component").alias("least"))
        edges = (
            edges.join(least, "node")
            .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("component").alias("node"), "least"))).alias("e"))
            .select(F.col("e.node"), F.col("e.least").alias("component"))
            .where("node <> component")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges
        seen = now
