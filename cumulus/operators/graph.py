"""Property-graph tables: vertices and edges with string-map properties."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.text import string_map
from cumulus.workspace import ensure_checkpoint_dir


def graph_vertices(df: DataFrame, id_col: str | Column, vertex_type: str,
                   properties: list[tuple[str, Column]]) -> DataFrame:
    """One ``(identifier, type, properties)`` row per input row (dedupe first)."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    return df.select(ident.alias("identifier"), F.lit(vertex_type).alias("type"),
                     string_map(properties).alias("properties"))


def graph_edges(df: DataFrame, subject: str, subject_type: str, obj: str, object_type: str,
                edge_type: str | Column, properties: list[tuple[str, Column]]) -> DataFrame:
    """One edge row per input row, with a string-map of properties."""
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(F.col(subject).alias("subject_identifier"), F.lit(subject_type).alias("subject_type"),
                     F.col(obj).alias("object_identifier"), F.lit(object_type).alias("object_type"),
                     et.alias("edge_type"), string_map(properties).alias("properties"))


def cooccurrence_edges(df: DataFrame, member: str, group: str, side: str, measure: str,
                       same_label: str = "shares_team", other_label: str = "plays_against") -> DataFrame:
    """Pairs of members that share a group, aggregated per pair and relation.

    Within each group every pair of rows with different members forms one
    pair, the larger member id as subject.  The edge type says whether the
    two rows have the same ``side``.  Per (subject, object, edge type):
    distinct groups and each side's summed ``measure`` (NULLs skipped, 0 if
    none).  This is an equi-join on the group with a residual ``>`` on the
    member: its output is the pairs themselves, so work is bounded by the
    pairs each group really has; a group holding a large share of the rows
    is split by adaptive skew-join handling rather than run in one task.
    """
    rows = df.select(group, member, side, measure)
    a = rows.select(*[F.col(c).alias(f"a_{c}") for c in rows.columns])
    b = rows.select(*[F.col(c).alias(f"b_{c}") for c in rows.columns])
    pairs = a.join(b, (F.col(f"a_{group}") == F.col(f"b_{group}")) & (F.col(f"a_{member}") > F.col(f"b_{member}")))
    edge = F.when(F.col(f"a_{side}").eqNullSafe(F.col(f"b_{side}")), same_label).otherwise(other_label)
    return (pairs.groupBy(F.col(f"a_{member}").alias(f"subject_{member}"),
                          F.col(f"b_{member}").alias(f"object_{member}"), edge.alias("edge_type"))
            .agg(F.count_distinct(f"a_{group}").alias(f"num_{group}s"),
                 F.coalesce(F.sum(F.col(f"a_{measure}").cast("double")), F.lit(0.0)).alias("subject_points"),
                 F.coalesce(F.sum(F.col(f"b_{measure}").cast("double")), F.lit(0.0)).alias("object_points")))


def separation(members: DataFrame, node: str, group: Sequence[str], start: int) -> DataFrame:
    """The smallest number of links from ``start`` to every node, two nodes being linked if they share a group.

    Walks outwards one link per round, from the last nodes found through their
    groups to the nodes not seen before, so links are never listed.  Nodes that
    no chain reaches have a NULL distance.
    """
    ensure_checkpoint_dir(members.sparkSession)
    members = members.select(node, *group).distinct().checkpoint()
    found = members.select(node).distinct().where(F.col(node) == start).withColumn("distance", F.lit(0)).checkpoint()
    for distance in count(1):
        groups = members.join(found.where(F.col("distance") == distance - 1), node).select(*group).distinct()
        new = members.join(groups, list(group)).select(node).distinct().join(found, node, "left_anti").checkpoint()
        if new.isEmpty():
            break
        found = found.unionByName(new.withColumn("distance", F.lit(distance))).checkpoint()
    return members.select(node).distinct().join(found, node, "left")


def partners(members: DataFrame, node: str, group: Sequence[str]) -> DataFrame:
    """How many other nodes each node shares a group with: (node, partners); groups are small, as a team's line-up is.

    Nodes that are in no group, or only in one without a name, are absent.
    """
    members = members.select(node, *group).distinct()
    pairs = members.join(members.withColumnRenamed(node, "_other"), list(group)).select(node, "_other").distinct()
    return pairs.groupBy(node).agg((F.count("*") - 1).alias("partners"))
