"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.workspace import ensure_checkpoint_dir


def _hang(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Every neighbour b of a, tied to the smallest node around a instead."""
    return edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: (node, component), the component being its smallest node.

    ``edges`` has columns (a, b) of long node ids; direction, repeated edges
    and loops do not matter.  Alternating star contraction: each node ties its
    larger neighbours, then its smaller ones, to the smallest node it knows,
    until nothing changes, which takes few rounds even for long chains.  A
    node's neighbours are only joined and reduced to their minimum, never
    gathered in one row.  Each round is kept in the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    mark = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, mark(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = _hang(both.where("b > a"), around).distinct()
        below = larger.groupBy("a").agg(F.min("b").alias("root"))
        edges = (_hang(larger, below).unionByName(below.select("a", F.col("root").alias("b")))
                 .where("a != b").distinct().checkpoint())
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
