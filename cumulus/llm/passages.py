"""Passages that repeat across or within documents, found by content-defined chunks.

A rolling gear hash over the last sixteen bytes decides at which spaces a
text is cut.  The cuts depend on nearby text only, so a passage is cut alike
wherever it stands, and text inserted before it shifts nothing.  What is
compared, by digest, are windows: neighbouring chunks that together have as many
words as a passage needs, so short phrases that many texts share don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cumulus.llm.steps import free_shuffles, stored
from cumulus.workspace import new_work_dir

#: Words in a chunk on average.
CHUNK_WORDS = 4
#: A random number for each byte.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) & 0xFFFF for b in range(256)], dtype=np.uint16)
#: Any odd number; the digest of a window is a polynomial in it, of its chunks' digests.
BASE = 0x9E3779B97F4A7C15
#: Rows without an id get numbers from here on, and ids are above all of these.
NO_ID, FIRST_ID = -(1 << 63), -(1 << 62)
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def gear_hash(text: np.ndarray) -> np.ndarray:
    """At each byte the sum of the last sixteen bytes' numbers, each shifted by its distance.

    That is what h = 2 * h + GEAR[byte] leaves in 16 bits, here by doubling
    the number of bytes that are summed.
    """
    sums = GEAR[text]
    for distance in (1, 2, 4, 8):
        sums[distance:] += sums[:-distance] << np.uint16(distance)
    return sums


def chunks(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, words, digest) of each chunk: whole words, positions in code points, outer white space left out."""
    data = np.frombuffer(text, dtype=np.uint8)
    space = np.concatenate((SPACE[data], [True]))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    starts, ends = edges[::2], edges[1::2]  # of the words
    if not len(starts):
        return
    last = np.flatnonzero(gear_hash(data)[ends - 1] < 65536 // CHUNK_WORDS)
    last = np.union1d(last, [len(ends) - 1])
    first = np.concatenate(([0], last[:-1] + 1))
    characters = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
    begin, end = starts[first], ends[last]
    for a, b, chars_a, chars_b, words in zip(begin.tolist(), end.tolist(), characters[begin].tolist(), characters[end].tolist(),
                                             (last - first + 1).tolist()):
        yield chars_a, chars_b, words, xxhash.xxh3_64_intdigest(text[a:b])


def windows(text: bytes, min_words: int) -> np.ndarray:
    """The shortest run of chunks with ``min_words`` from each chunk on, while there is one.

    A column each: start and length in code points, number of the first word,
    words, digest, and whether the text has had it before.
    """
    start, end, words, digest = np.array([*chunks(text)], dtype=np.uint64).reshape(-1, 4).T
    after = np.cumsum(words)
    word = after - words
    last = np.searchsorted(after, word + np.uint64(min_words))
    last = last[last < len(after)]
    n = len(last)
    power = np.cumprod(np.full(len(after), BASE, dtype=np.uint64))
    inverse = np.cumprod(np.full(len(after), pow(BASE, -1, 1 << 64), dtype=np.uint64))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(digest * inverse)))
    whole = (sums[last + 1] - sums[:n]) * power[:n]
    again = np.ones(n, dtype=np.uint64)
    again[np.unique(whole, return_index=True)[1]] = 0
    return np.stack((start[:n], end[last] - start[:n], word[:n], after[last] - word[:n], whole, again))


def _window_rows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 500):
            rows = batch.slice(part, 500)
            found = [windows(t.as_py() or b"", min_words) for t in rows.column("text")]
            sizes = [f.shape[1] for f in found]
            *positions, digest, again = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key").take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                 *(pa.array(x.astype(np.int32)) for x in positions), pa.array(digest.view(np.int64)), pa.array(again.astype(bool))],
                ["key", "start", "length", "word", "words", "digest", "again"])


def repeated_passages(docs: DataFrame, min_words: int = 15, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that stand earlier too, in a document before or in the same one: (id_col, start, end, n_words, first_id).

    A passage has ``min_words`` or more, all in the same order and with the
    same white space as in the document ``first_id``, the first that has it.
    Where parts of a longer repeat come from different documents, each part is
    a passage of its own; these can overlap.  Removing all passages leaves
    every text once.  The ends of a repeated text, about seven words each, are
    not counted, as no window of chunks reaches them.  Positions are code
    points, ends exclusive.

    Ids are integers and documents are compared in their order.  Rows without
    an id come first, each a document of its own; rows with equal ids count as
    one document.  Null and empty texts have no passages.
    """
    if not isinstance(docs.schema[id_col].dataType, IntegralType):
        raise TypeError(f"{id_col} must hold integers")
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "passages")
    key = F.coalesce(F.col(id_col).cast("long"), F.monotonically_increasing_id() + F.lit(NO_ID))
    found = stored(docs.select(key.alias("key"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        lambda batches: _window_rows(batches, min_words),
        "key long, start int, length int, word int, words int, digest long, again boolean"), f"{path}/windows")
    first = stored(found.where("not again").groupBy("digest").agg(F.min("key").alias("source"), F.max("key").alias("last")).where(
        "source < last").select("digest", "source"), f"{path}/first")
    free_shuffles(spark)
    window = F.struct("source", "start", "length", "words").alias("window")
    elsewhere = found.drop("again").join(first, "digest").where("key > source").select("key", "word", window)
    within = found.where("again").withColumn("source", F.col("key")).select("key", "word", window)
    repeated = elsewhere.unionByName(within).groupBy("key", "word").agg(F.min("window").alias("window")).select("key", "word", "window.*")
    # Windows of one source that overlap make up a passage.
    in_order = Window.partitionBy("key", "source").orderBy("word")
    reached = F.max(F.col("word") + F.col("words")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    passages = repeated.withColumn("apart", F.when(F.col("word") < reached, 0).otherwise(1)).withColumn(
        "run", F.sum("apart").over(in_order)).groupBy("key", "source", "run").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"),
        (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("n_words"))
    kind = docs.schema[id_col].dataType
    known = lambda c: F.when(F.col(c) >= FIRST_ID, F.col(c)).cast(kind)
    return passages.select(known("key").alias(id_col), "start", "end", "n_words", known("source").alias("first_id"))
