"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsecube.llm.staging import staged


def _to_smallest(neighbours: DataFrame, include_node: bool) -> DataFrame:
    """Every neighbour of a node linked to the smallest id among the node and its neighbours."""
    smallest = neighbours.groupBy("node").agg(F.min("neighbour").alias("least")).select(
        F.col("node").alias("hub"), F.least("node", "least").alias("root")
    )
    moved = neighbours.join(smallest, F.col("node") == F.col("hub")).select("node", "neighbour", "root")
    if include_node:
        ends = moved.select("neighbour", "root").union(smallest.select("hub", "root"))
    else:
        ends = moved.where("neighbour > node").select("neighbour", "root")
    return ends.toDF("node", "neighbour").where("node <> neighbour").distinct()


def components(links: DataFrame) -> DataFrame:
    """Node and root (smallest node reachable) of every node in ``links`` other than the roots.

    ``links`` has two columns of ids. Each round links larger neighbours, then
    smaller ones, to the smallest id around a node, which turns every
    component into a star within a few rounds. Components of one node have no
    links and so no rows.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("neighbour"))
    edges, before = edges.where("node <> neighbour").distinct(), None
    while True:
        both = edges.union(edges.select("neighbour", "node"))
        larger = staged(_to_smallest(both, include_node=False), "components")
        downwards = larger.select(F.greatest("node", "neighbour").alias("node"), F.least("node", "neighbour").alias("neighbour"))
        edges = staged(_to_smallest(downwards, include_node=True), "components")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "neighbour"))).first()
        if state == before or state[0] == 0:
            return edges.select("node", F.col("neighbour").alias("root"))
        before = state
