"""A tamper-evident manifest of a table: one hash tree per group of rows, and one over the groups' roots.

Every level of a tree is a table of nodes, numbered from the left.  A node's
siblings have the other slots of its run of eight, so their numbers follow
from its own, and an equijoin of the level with itself finds them.  The node in
the first slot then gives the run's parent.  From the top down, every leaf gets
its proof: the siblings on its way to the root, from which anyone who has the
row can compute the root again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.workspace import ensure_checkpoint_dir

ARITY = 8


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes, or ``-`` for null, so that no two rows look alike."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _text(digests: Column) -> Column:
    """Digests, which tables hold as bytes, as they are hashed and shown."""
    return F.lower(F.hex(digests))


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with tree, place and width: their group's rank, their rank in the group and its size.

    The rows are sorted once, over all tasks.  What is left to add up in order
    is one number for each task and group in it.
    """
    group = F.struct(F.col(group).alias("name"))  # in a struct, null equals null
    placed = rows.withColumn("group", group).orderBy("group", *order).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("task", F.shiftright("row", 33))
    parts = placed.groupBy("group", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    trees = parts.groupBy("group").agg(F.sum("n").alias("width")).withColumn(
        "tree", F.row_number().over(Window.orderBy("group")).cast("long") - 1)
    starts = parts.withColumn("before", F.sum("n").over(Window.partitionBy("group").orderBy("task")) - F.col("n")).join(trees, "group")
    return placed.join(starts, ["group", "task"]).select(
        *rows.columns, "tree", (F.col("row") - F.col("first") + F.col("before")).alias("place"), "width")


def _parent() -> list[Column]:
    """The place of a node's parent, and how many nodes the parent's level has."""
    return [F.expr(f"place div {ARITY}").alias("place"), F.expr(f"(width + {ARITY - 1}) div {ARITY}").alias("width")]


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with the digests of their siblings, joined: those to the left in ``left``, the others in ``right``."""
    start, slot = F.col("of") - F.col("of") % ARITY, (F.col("of") + F.col("shift")) % ARITY
    shifts = F.explode(F.array(*map(F.lit, range(1, ARITY)))).alias("shift")
    wanted = nodes.select("tree", "width", F.col("place").alias("of"), shifts).withColumn("place", start + slot).where("place < width")
    found = wanted.select("tree", "place", "of").join(nodes.select("tree", "place", "digest"), ["tree", "place"]).groupBy(
        "tree", F.col("of").alias("place")).agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("siblings"))
    side = lambda keep: F.aggregate(F.filter(F.coalesce("siblings", F.array()), keep), F.lit(b""), lambda all_, s: F.concat(all_, s["digest"]))
    return nodes.join(found, ["tree", "place"], "left").select(
        *nodes.columns, side(lambda s: s["place"] < F.col("place")).alias("left"), side(lambda s: s["place"] > F.col("place")).alias("right"))


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the leaves up, with siblings, and the trees' roots: (tree, place, width, digest).

    A node has its tree, its number in its level, how many nodes that level
    has, and its digest; the leaves keep their other columns.  A lone leaf is
    its tree's root and in no level.
    """
    width = leaves.agg(F.max("width")).first()[0] or 0
    levels, nodes, roots = [], leaves, []
    while width > 1:
        roots.append(nodes.where("width = 1").select("tree", "place", "width", "digest"))
        levels.append(_with_siblings(nodes.where("width > 1")).checkpoint())
        digests = F.concat(_text(F.col("left")), _text(F.col("digest")), _text(F.col("right")))
        nodes = levels[-1].where(F.col("place") % ARITY == 0).select("tree", *_parent(), F.unhex(F.sha2(digests, 256)).alias("digest"))
        width = -(-width // ARITY)
    return levels, reduce(DataFrame.unionByName, roots, nodes.select("tree", "place", "width", "digest"))


def _proofs(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their proofs and what else ``roots``, (tree, place, width, proof, ...), has about their trees.

    A proof is an array of (left, right), the siblings' digests on either
    side, from the leaf up.  The proof of a root is where those below it go on.
    """
    about = [c for c in roots.columns if c not in ("tree", "place", "width", "proof")]
    proof = F.concat(F.array(F.struct("own.left", "own.right")), "proof").alias("proof")
    above = roots
    for level in reversed(levels):
        own = level.select(F.struct(*(c for c in level.columns if c != "tree")).alias("own"), "tree", *_parent())
        kept = ["tree", *(f"own.{c}" for c in level.columns if c not in ("tree", "left", "right", "digest")), proof, *about]
        below = own.join(above, ["tree", "place", "width"]).select(kept)
        above = below if level is levels[0] else below.unionByName(roots)  # trees that end below start with their roots
    lone = leaves.where("width = 1").drop("digest").join(roots, ["tree", "place", "width"])
    return above.unionByName(lone) if levels else lone


def joined_proof(proof: Column) -> Column:
    """All digests of a proof in a row, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda at: F.concat(_text(at["left"]), _text(at["right"]))), "")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda own, at: F.sha2(F.concat(_text(at["left"]), own, _text(at["right"])), 256))


def manifest(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """``rows`` with their tree's root, the root of all and a proof: (..., subroot, root, proof).

    ``digest`` names the column with each row's digest.  The rows of a group
    are the leaves of its tree, by ``order`` and then by digest, so that
    repeated rows and ids have one order too; null comes first, also as a
    group.  While a level has several nodes, each run of eight, the last one
    maybe shorter, becomes the digest of its digests; a lone row is its tree's
    root.  The groups' roots, in the order of the groups, are the leaves of the
    last tree.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    stored = rows.select(F.struct(*rows.columns).alias("kept"), F.col(group).alias("name"), F.col(order).alias("order"),
                         F.unhex(digest).alias("digest")).checkpoint()
    leaves = _numbered(stored, "name", ["order", "digest"]).drop("name", "order").checkpoint()
    levels, roots = _levels(leaves)
    roots = roots.checkpoint()
    tops = roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(roots.count()).cast("long").alias("width"), "digest")
    upper, top = _levels(tops)
    none = F.array().cast("array<struct<left:binary,right:binary>>").alias("proof")
    ends = _proofs(tops, upper, top.select("tree", "place", "width", _text(F.col("digest")).alias("root"), none))
    ends = ends.select(F.col("place").alias("tree"), "root", "proof").checkpoint()
    proofs = _proofs(leaves, levels, roots.select("tree", "place", "width", _text(F.col("digest")).alias("subroot")).join(ends, "tree"))
    return proofs.select("kept.*", "subroot", "root", "proof")
