"""Near-duplicate documents by SimHash fingerprints that differ in two bits at most.

Covering locality-sensitive hashing finds the pairs: seven bit masks are
built so that, whichever two bits differ, at least one mask leaves both out.
Fingerprints that agree under a mask meet in one bucket of its table, so no
pair within the radius is missed.  Equal fingerprints are merged first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import connected_components
from cumulus.workspace import ensure_checkpoint_dir

RADIUS = 2
SEED = 42
#: Buckets with more fingerprints are linked through their neighbours one bit away instead of pair by pair.
PAIRWISE = 32


def covering_masks(radius: int = RADIUS, bits: int = 64) -> list[int]:
    """One mask for each nonzero vector v of radius + 1 bits: the positions whose own vector has an odd overlap with v.

    Any ``radius`` positions have vectors that span less than the whole space,
    so some v is orthogonal to all of them, and its mask skips them.
    """
    size = 2 ** (radius + 1)
    return [sum(1 << i for i in range(bits) if ((1 + i % (size - 1)) & v).bit_count() % 2) for v in range(1, size)]


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased (A-Z) words' shingles, repeats included: a bit is 1 if over half the hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 255):  # a byte holds the counts of up to 255 hashes
        bits = np.unpackbits(hashes[part:part + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(text: Column, shingle: int) -> Column:
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], dtype=np.uint64)
        return pa.array(prints.view(np.int64))

    return compute(text.cast("binary"))


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def near_pairs(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within the radius, directly or through others within it.

    Small buckets compare their members.  In a large bucket every member also
    stands at the fingerprints one bit away; two members differ in two bits
    at most exactly if they share such a place, and a place has few members.
    So rows grow in proportion to the fingerprints, however full a bucket is.
    """
    masks = covering_masks()
    tables = F.array(*(F.struct(F.lit(t).alias("table"), F.col("print").bitwiseAND(_signed(m)).alias("bucket"))
                       for t, m in enumerate(masks)))
    placed = prints.select("print", F.explode(tables).alias("at")).select("print", "at.*")
    sizes = placed.groupBy("table", "bucket").count().where("count > 1")
    crowded = placed.join(sizes, ["table", "bucket"])

    near = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= RADIUS
    small = crowded.where(F.col("count") <= PAIRWISE).groupBy("table", "bucket").agg(F.collect_list("print").alias("members"))
    pairs = F.flatten(F.transform("members", lambda a: F.transform(
        F.filter("members", lambda b: (b > a) & near(a, b)), lambda b: F.struct(a.alias("a"), b.alias("b")))))

    flips = F.array(*(F.array(F.lit(0).cast("long"), *(_signed(1 << i) for i in range(64) if not m >> i & 1)) for m in masks))
    beside = crowded.where(F.col("count") > PAIRWISE).select("table", "bucket", "print", F.explode(
        F.get(flips, F.col("table"))).alias("flip")).withColumn("place", F.col("print").bitwiseXOR(F.col("flip")))
    shared = beside.groupBy("table", "bucket", "place").agg(F.min("print").alias("a"), F.collect_list("print").alias("members"))
    return small.select(F.inline(pairs)).unionByName(
        shared.where(F.size("members") > 1).select("a", F.explode("members").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its group of near duplicates: (id_col, fingerprint, component_id).

    ``fingerprint`` is the SimHash as a long.  Documents are linked when their
    fingerprints differ in two bits at most; ``component_id`` is the smallest
    id that links lead to.  Texts without words have fingerprint 0, which is
    linked like any other.  Repeated rows each come back; null ids do not
    count as smallest unless a group has no other; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    each = docs.select(F.col(id_col).alias("id"), _fingerprints(F.col(text_col), shingle).alias("print")).checkpoint()
    distinct = each.groupBy("print").agg(F.min("id").alias("first"))
    components = connected_components(near_pairs(distinct.select("print")))
    grouped = distinct.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = grouped.join(smallest, "component").select("print", "smallest")
    return each.join(groups, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"),
                                             F.col("smallest").alias("component_id"))
