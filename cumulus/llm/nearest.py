"""The nearest vectors by angle, found in a tree of clusters that is fitted on a sample and holds every vector.

How many clusters a search opens is measured first: for some queries the true
neighbours are looked up among all vectors, and searches are widened until
they would have found nearly all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.vector_tree import VectorTree, unit
from cumulus.workspace import new_work_dir

#: Vectors that the tree is fitted on at most.  Clusters with more than one in ``SPLIT`` of them are split, so the number
#: of leaves, and with it what a query costs before it is compared, does not grow with the table.
SAMPLE = 50_000
SPLIT = 64
#: Queries whose true neighbours are looked up, and the share of these that searches must reach.
MEASURED = 500
RECALL = 0.95
#: Vectors, and queries, of a leaf that are compared in one task.
PIECE = 20_000


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix, in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy().astype(np.float64).reshape(len(flat), -1)


def closest(queries: np.ndarray, vectors: np.ndarray, first_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` vectors with the largest cosines, of equal ones those with smaller ids: (query, vector, cosine)."""
    lengths, found = np.sqrt((vectors ** 2).sum(axis=1)), []
    step = max(1, 4_000_000 // max(len(vectors), 1))
    for start in range(0, len(queries), step):
        near = queries[start:start + step] @ (vectors / lengths[:, None]).T
        least = np.partition(near, -k, axis=1)[:, -k] if k < len(vectors) else near.min(axis=1)
        # Matrix products round in ways that depend on the place, so those just below the limit are computed again too.
        query, vector = np.nonzero(near >= (least - 1e-9 * np.abs(near).max(axis=1))[:, None])
        own = queries[start + query]
        cosine = (own * vectors[vector]).sum(axis=1) / (np.sqrt((own ** 2).sum(axis=1)) * lengths[vector])
        order = np.lexsort((first_ids[vector], -cosine, query))
        query, vector, cosine = query[order], vector[order], cosine[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        found.append((start + query[rank < k], vector[rank < k], cosine[rank < k]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN counts as larger
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _visits_needed(tree: VectorTree, queries: np.ndarray, leaves: list[list[int]]) -> int:
    """How many leaves each query has to open for ``RECALL`` of the true neighbours, whose leaves are given."""
    needed = []
    for order, own in zip(tree.leaves_near(unit(queries)), leaves):
        place = {leaf: i for i, leaf in enumerate(order, 1)}
        needed += [place[leaf] for leaf in own]
    return int(np.quantile(needed, RECALL, method="higher")) if needed else 1


def _in_pieces(own: DataFrame, sizes: DataFrame, key: str, piece: str, other: str) -> DataFrame:
    """Each row in one of its leaf's pieces, for each piece of the other side."""
    return own.join(sizes, "leaf").select(
        *own.columns, F.pmod(F.xxhash64(key), F.col(piece)).alias(piece), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each row that is a query: (query_id, rank, id_col, score), nearest first.

    ``score`` is the cosine in double precision; of equal ones, smaller ids
    come first.  A row is not its own neighbour, nor are others with its id.
    Rows without an id take no part, nor do vectors that are null, zero or
    have a null or infinite component; all others must have one length.
    Repeated rows count once.  With fewer than ``k`` candidates, all come back.

    Equal vectors are searched, and found, as one with their smallest ids, so
    a vector that very many rows have costs no more than another.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "nearest")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                         F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    kind = usable.schema["vector"].dataType.simpleString()
    total = usable.count()
    if not total:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    some = usable.select("vector").sample(min(1.0, SAMPLE / total), seed=0).limit(SAMPLE).toArrow()
    points = np.unique(unit(_matrix((some if len(some) else usable.select("vector").limit(1).toArrow()).column("vector"))), axis=0)
    shared = spark.sparkContext.broadcast(VectorTree(points, 1 + len(points) // SPLIT))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(shared.value.leaves_of(unit(_matrix(batch.column("vector"))))))

    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    index = stored(usable.select("id", "vector", smallest.alias("nth")).where(F.col("nth") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_set("id")).alias("ids")).mapInArrow(place, f"vector {kind}, ids array<long>, leaf long"), "index")
    index = index.withColumn("first_id", F.get("ids", F.lit(0)))
    asking = usable.where("asks").select("id", "vector")
    queries = stored(asking.select("vector").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")

    # True neighbours of some queries, from every part of the table, show how far searches have to go.
    measured = queries.orderBy(F.xxhash64("query")).limit(MEASURED).toArrow()
    if not len(measured):
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    looked_up = spark.sparkContext.broadcast(_matrix(measured.column("vector")))

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, vector, score = closest(looked_up.value, _matrix(batch.column("vector")), batch.column("first_id").to_numpy(), k + 1)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), batch.column("leaf").take(pa.array(vector))], ["query", "score", "leaf"])

    true = index.mapInArrow(compare_all, "query long, score double, leaf long").withColumn(
        "nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("nth").between(2, k + 1))
    leaves = {r["query"]: r["leaves"] for r in true.groupBy("query").agg(F.collect_list("leaf").alias("leaves")).collect()}
    visits = _visits_needed(shared.value, looked_up.value, [leaves.get(i, []) for i in range(len(measured))])
    held = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}  # no more than the tree has leaves

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = []
            for order in shared.value.leaves_near(unit(_matrix(batch.column("vector")))):
                order = [leaf for leaf in order if leaf in held]
                enough = next((i for i, n in enumerate(accumulate(held[leaf] for leaf in order), 1) if n > k), len(order))
                opened.append(order[:max(visits, enough)])
            which = np.repeat(np.arange(len(batch)), [len(own) for own in opened])
            columns = batch.take(pa.array(which))
            yield columns.append_column("leaf", pa.array(np.concatenate(opened).astype(np.int64)))

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not (len(asked) and len(there)):
            return pa.table({"query": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        query, vector, score = closest(_matrix(asked.column("vector")), _matrix(there.column("vector")), there.column("first_id").to_numpy(), k + 1)
        return pa.table({"query": asked.column("query").take(pa.array(query)), "ids": there.column("ids").take(pa.array(vector)), "score": score})

    opened = stored(queries.mapInArrow(open_leaves, f"vector {kind}, query long, leaf long"), "opened")
    pieces = lambda name: (F.floor(F.count("*") / PIECE) + 1).alias(name)
    sizes = index.groupBy("leaf").agg(pieces("vectors")).join(opened.groupBy("leaf").agg(pieces("askers")), "leaf")
    keys = ["leaf", "vectors", "askers"]
    found = _in_pieces(opened, sizes, "query", "askers", "vectors").groupBy(keys).cogroup(
        _in_pieces(index, sizes, "first_id", "vectors", "askers").groupBy(keys)).applyInArrow(compare, "query long, ids array<long>, score double")
    near = found.select("query", "score", F.explode("ids").alias("id")).withColumn(
        "nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("nth") <= k + 1)
    lists = near.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("nth", "id", "score"))).alias("near")).join(queries, "query")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    return asking.select(F.col("id").alias("query_id"), "vector").distinct().join(lists, "vector").select(
        "query_id", F.posexplode(others).alias("place", "found")).select(
            "query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias(id_col), "found.score")
