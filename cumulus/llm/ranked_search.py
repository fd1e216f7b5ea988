"""The documents that match each of a set of queries best, by how often and how rare their common words are.

Queries are taken in blocks of bounded size, and each block reads the
documents once: a task indexes its documents some thousands at a time, for the
words that queries have, and keeps each query's best.  Scores rest on counts
over all documents, so the best of all tasks together are the best of all.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cumulus.llm.block_index import Best, BlockIndex
from cumulus.workspace import new_work_dir

#: Characters of queries that are searched for together, and documents and words of them that are indexed together.
QUERY_CHARS = 2_000_000
INDEX_DOCS = 8192
INDEX_WORDS = 2_000_000
#: A document's count of a word weighs less the longer the document is; this share of it goes by length, in percent.
LENGTH_SHARE = 75
#: Stands for a document without an id, which comes after the others.
NO_ID = (1 << 63) - 1

_OTHERS = bytes(b for b in range(128) if chr(b) not in string.ascii_letters + string.digits)
_WORDS = bytes.maketrans(_OTHERS + string.ascii_uppercase.encode(), b" " * len(_OTHERS) + string.ascii_lowercase.encode())


def words(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits, with A-Z in lower case; all characters beyond ASCII count as letters."""
    return (text or b"").translate(_WORDS).split()


def _in_blocks(queries: Iterator[Row]) -> Iterator[list[tuple[object, Counter]]]:
    block, size = [], 0
    for query in queries:
        block.append((query[0], Counter(words(query[1]))))
        size += len(query[1])
        if size >= QUERY_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of words, and how often it has those of the vocabulary: (id, n, terms, times)."""
    numbers = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in batches:
            lengths, terms, times, ends = [], [], [], [0]
            for text in batch.column("text"):
                own = words(text.as_py())
                lengths.append(len(own))
                counted = Counter(own)
                shared = [w for w in counted if w in known]
                terms += [known[w] for w in shared]
                times += [counted[w] for w in shared]
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches in pieces that fit into one index."""
    held, n_docs, n_words = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.slice(start, 512)
            held.append(part)
            n_docs += len(part)
            n_words += len(part.column("terms").flatten())
            if n_docs >= INDEX_DOCS or n_words >= INDEX_WORDS:
                yield pa.Table.from_batches(held)
                held, n_docs, n_words = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _best_of_task(batches: Iterator[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray,
                  n_docs: int, n_words: int, k: int) -> Iterator[pa.RecordBatch]:
    best = [Best(k) for _ in queries]
    for docs in _together(batches):
        terms, times = (docs.column(c).combine_chunks() for c in ("terms", "times"))
        sizes = np.diff(terms.offsets.to_numpy())
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * docs.column("n").to_numpy() * n_docs // n_words
        terms, times = terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes)))
        index = BlockIndex(np.repeat(np.arange(len(docs)), sizes), terms, impacts, len(docs), len(weights))
        names = docs.column("id").fill_null(NO_ID).to_numpy()
        for query, own in zip(queries, best):
            index.search(*query, own, names)
    for i, own in enumerate(best):
        if len(own.names):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own.names), i)), pa.array(own.names), pa.array(own.scores)],
                                             ["query", "id", "score"])


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: (query_id_col, rank, id_col, score).

    A word weighs more the fewer documents have it.  A document gets part of
    that weight for each of the query's words, repeats included: the more
    often it has the word and the shorter it is, the more.  Scores are whole
    numbers; of documents with equal ones, the smaller ids, which must be
    integers, come first, and those without an id last.  Null and empty texts
    match nothing.  Repeated documents each count and come back; of repeated
    queries one is ranked.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "ranked-search")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).cast("binary").alias("text")).dropna(subset=["text"]).distinct()
    found = spark.createDataFrame([], f"query_id {asked.schema['query_id'].dataType.simpleString()}, rank int, id long, score long")
    for i, block in enumerate(_in_blocks(asked.toLocalIterator())):
        vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for _, own in block for w in own))}
        counts_path, found_path = f"{folder}/counts-{i}", f"{folder}/found-{i}"
        _counts(docs, vocabulary).write.parquet(counts_path)
        counts = spark.read.parquet(counts_path)
        n_docs, n_words = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        having = np.zeros(len(vocabulary))
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # as many as the vocabulary at most
            having[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having], dtype=np.int64)
        coded = [(np.array([vocabulary[w] for w in own], dtype=np.int64), np.array([*own.values()], dtype=np.int64)) for _, own in block]
        shared = spark.sparkContext.broadcast((coded, weights))
        best = counts.where(F.size("terms") > 0).mapInArrow(
            lambda batches: _best_of_task(batches, *shared.value, n_docs, n_words, k), "query long, id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")).alias("rank")
        names = spark.createDataFrame([(n, name) for n, (name, _) in enumerate(block)], f"query long, {found.schema[0].name} {found.schema[0].dataType.simpleString()}")
        best.select("*", rank).where(F.col("rank") <= k).join(names, "query").select(
            "query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score").write.parquet(found_path)
        found = found.unionByName(spark.read.parquet(found_path))
    return found.withColumnsRenamed({"query_id": query_id_col, "id": id_col})
