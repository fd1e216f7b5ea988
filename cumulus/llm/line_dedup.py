"""Lines that many documents share, removed from all but one; documents can be added and withdrawn later.

An exact table holds which document has which line, by the line's digest.
From it come the reference counts, and from these a table of cuckoo filters,
one per shard of digests, with the lines that are in too many documents.  Each
line is sent to the filter of its shard, and only those that it knows are
compared with the exact counts.  An update counts anew only the lines of the
documents that come or go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.cuckoo import SLOTS, CuckooFilter
from cumulus.workspace import ensure_checkpoint_dir

#: Repeated lines per filter, and lines that are looked up in one together.
SHARD_LINES = 100_000
LINES_TOGETHER = 500_000
FILTERS = "shard int, buckets binary"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space, A-Z in lower case; None if it has fewer code points than asked."""
    line = line.strip()
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def line_references(docs: DataFrame, min_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document holds which line, once per row of ``docs``: (doc_id, line)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [{line_key(line, min_chars) for line in (t.as_py() or b"").split(b"\n")} - {None} for t in batch.column("text")]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)),
                                              pa.array([k for own in keys for k in own], pa.binary())], ["doc_id", "line"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, line binary")


def _by_shard(lines: DataFrame, shards: int) -> DataFrame:
    return lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int"))


@dataclass(frozen=True)
class LineIndex:
    """Which lines are in ``min_docs`` documents or more, and where each stays: in the document with the largest id."""

    references: DataFrame  # (doc_id, line): the exact table
    repeated: DataFrame  # (line, n_docs, last_doc)
    filters: DataFrame  # (shard, buckets)
    shards: int
    min_docs: int
    min_chars: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 5, min_chars: int = 40, **columns: str) -> LineIndex:
        ensure_checkpoint_dir(docs.sparkSession)
        references = line_references(docs, min_chars, **columns).checkpoint()
        repeated = _counts(references, min_docs).checkpoint()
        shards = 1 + repeated.count() // SHARD_LINES
        return cls(references, repeated, _new_filters(_by_shard(repeated, shards)).checkpoint(), shards, min_docs, min_chars)

    def updated(self, added: DataFrame | None = None, removed: DataFrame | None = None, **columns: str) -> LineIndex:
        """The index with the documents of ``added``, and without those whose ids are in ``removed.doc_id``.

        Only lines of these documents are counted anew; those that cross the
        limit either way are inserted into or deleted from the filters.  The
        table of references is not written again: use ``compacted`` after many updates.
        """
        references, touched = self.references, []
        if removed is not None:
            gone = removed.select("doc_id").distinct()
            touched.append(references.join(gone, "doc_id", "left_semi").select("line"))
            references = references.join(gone, "doc_id", "left_anti")
        if added is not None:
            new = line_references(added, self.min_chars, **columns).checkpoint()
            touched.append(new.select("line"))
            references = references.unionByName(new)
        if not touched:
            return self
        lines = reduce(DataFrame.union, touched).distinct().checkpoint()
        now = _counts(references.join(lines, "line", "left_semi"), self.min_docs).checkpoint()
        before = self.repeated.join(lines, "line", "left_semi")
        repeated = self.repeated.join(lines, "line", "left_anti").unionByName(now).checkpoint()
        shards = 1 + repeated.count() // SHARD_LINES
        if shards > 4 * self.shards:
            filters = _new_filters(_by_shard(repeated, shards)).checkpoint()
        else:
            shards = self.shards
            came = now.join(before, "line", "left_anti").select("line", F.lit(True).alias("added"))
            went = before.join(now, "line", "left_anti").select("line", F.lit(False).alias("added"))
            filters = _changed_filters(self.filters, _by_shard(came.unionByName(went), shards), _by_shard(repeated, shards))
        return replace(self, references=references, repeated=repeated, filters=filters, shards=shards)

    def compacted(self) -> LineIndex:
        """The same index with its references in one table again."""
        return replace(self, references=self.references.checkpoint())

    def dropped(self) -> DataFrame:
        """The lines that each document loses: (doc_id, lines), an array of digests; documents that lose none are absent."""
        lines = _by_shard(self.references, self.shards)
        # A filter goes to as many tasks as its lines need, however often one of them occurs.
        parts = lines.groupBy("shard").agg((1 + F.floor(F.count("*") / LINES_TOGETHER)).alias("parts"))
        dealt = lines.join(parts, "shard").withColumn("part", F.pmod(F.monotonically_increasing_id(), F.col("parts")))
        filters = self.filters.join(parts, "shard").select("shard", "buckets", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
        suspects = dealt.select("doc_id", "line", "shard", "part").groupBy("shard", "part").cogroup(
            filters.groupBy("shard", "part")).applyInArrow(_known, self.references.schema)
        kept_here = F.col("doc_id").eqNullSafe(F.col("last_doc"))
        return suspects.join(self.repeated, "line").where(~kept_here).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def _counts(references: DataFrame, min_docs: int) -> DataFrame:
    return references.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")).where(
        F.col("n_docs") >= min_docs)


def _filter_of(lines: list[bytes]) -> CuckooFilter:
    """A new filter with the lines, as large as they need."""
    size = max(2 * len(lines), 1000)
    while True:
        made = CuckooFilter.for_keys(size)
        try:
            made.insert(lines)
            return made
        except OverflowError:
            size *= 2


def _stored_filter(buckets: bytes) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(buckets, dtype=np.uint16).reshape(-1, SLOTS).copy())


def _filter_row(shard: int, buckets: bytes | None) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int32()), "buckets": pa.array([buckets], pa.binary())})


def _new_filters(lines: DataFrame) -> DataFrame:
    """A filter for each shard of (line, shard)."""
    return lines.select("line", "shard").groupBy("shard").applyInArrow(
        lambda key, own: _filter_row(key[0].as_py(), _filter_of(own["line"].to_pylist()).table.tobytes()), FILTERS)


def _changed_filters(filters: DataFrame, changes: DataFrame, repeated: DataFrame) -> DataFrame:
    """Each shard's filter with its changes (line, added, shard); one that gets full is made anew from ``repeated``."""
    def change(key: tuple[pa.Scalar], old: pa.Table, lines: pa.Table) -> pa.Table:
        if not len(old):
            return _filter_row(key[0].as_py(), None)
        own, added = _stored_filter(old["buckets"][0].as_py()), lines["added"]
        try:
            own.delete(lines["line"].filter(pc.invert(added)).to_pylist())
            own.insert(lines["line"].filter(added).to_pylist())
        except OverflowError:
            return _filter_row(key[0].as_py(), None)
        return _filter_row(key[0].as_py(), own.table.tobytes())

    changed = filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(change, FILTERS).checkpoint()
    full = changed.where("buckets is null").select("shard")
    return changed.where("buckets is not null").unionByName(_new_filters(repeated.join(full, "shard", "left_semi"))).checkpoint()


def _known(key: tuple[pa.Scalar, ...], lines: pa.Table, filters: pa.Table) -> pa.Table:
    """The rows whose lines the filter of their shard knows."""
    rows = lines.select(["doc_id", "line"])
    if not len(rows) or not len(filters):
        return rows.slice(0, 0)
    return rows.filter(pa.array(_stored_filter(filters["buckets"][0].as_py()).contains(rows["line"].to_pylist())))


def _cut(text: Column, lines: Column, min_chars: int) -> Column:
    """(text, n): the text without the lines whose digests are given, and how many they were."""
    @F.arrow_udf("text string, n long")
    def cut(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, counts = [], []
        for t, d in zip(texts, dropped):
            gone, own = set(d.as_py() or ()), (t.as_py() or b"").split(b"\n")
            left = [x for x in own if line_key(x, min_chars) not in gone] if gone else own
            kept.append(b"\n".join(left).decode("utf-8", "replace"))
            counts.append(len(own) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64())], ["text", "n"])

    # Texts that lose nothing are not sent to Python.
    return F.when(lines.isNotNull(), cut(F.when(lines.isNotNull(), text).cast("binary"), lines)).otherwise(
        F.struct(text.alias("text"), F.lit(0).cast("long").alias("n")))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id",
                        text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with its texts cut: lines of ``min_chars`` or more in ``min_docs`` documents stay only in the largest id.

    Lines are compared without outer white space and with A-Z in lower case;
    a document loses every copy of such a line.  All columns are kept, and
    ``count_col``, if given, is added with the number of lines dropped.  A null
    text stays null and has no such lines.  Each row counts as a document of
    its own; rows that share the largest id all keep the line.
    """
    dropped = LineIndex.build(docs, min_docs, min_chars, id_col=id_col, text_col=text_col).dropped()
    lines = dropped.select(F.col("doc_id").alias("__line_dedup_id"), F.col("lines").alias("__line_dedup_lines"))
    joined = docs.join(lines, F.col(id_col).eqNullSafe(F.col("__line_dedup_id")), "left").withColumn(
        "__line_dedup_cut", _cut(F.col(text_col), F.col("__line_dedup_lines"), min_chars))
    cut = {text_col: F.col("__line_dedup_cut.text")}
    return joined.select(*(cut.get(c, F.col(c)).alias(c) for c in docs.columns),
                         *([F.col("__line_dedup_cut.n").alias(count_col)] if count_col else []))
