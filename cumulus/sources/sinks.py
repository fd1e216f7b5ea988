"""Table sinks and layouts: load, partitioned and sorted writes, bucketing, upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def clustered(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of one partition brought together before a partitioned write, so files follow the data's size.

    Spark splits a large partition over several tasks and packs small ones
    into one; without this every task writes a file into every partition.
    """
    return df.hint("rebalance", *by)


def table_load(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and scan it back.

    ``mode`` is a Spark save mode: by default an existing table is an error;
    ``append`` adds rows and ``overwrite`` replaces the table.  Reading back
    gives a short lineage for whatever consumes the table next.
    """
    if partition_by:
        clustered(df, partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def partitioned_write(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write partitioned by ``by``; a rerun replaces only the partitions present in ``df``.

    Partitions of ``path`` that ``df`` does not touch are left as they are.
    """
    (clustered(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def sorted_write(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str],
                 n: int | None = None, scope: str = "local", mode: str = "errorifexists") -> None:
    """Cluster rows so each file holds sorted runs of ``sort_by``, for better compression.

    ``scope="local"`` range-partitions on the sort key (plus the remaining
    columns as tie-breakers, so a hot key still splits over tasks) and sorts
    within each task, as many as the data's size calls for unless ``n`` is
    given; ``scope="global"`` sorts the whole table, likewise.  Either way
    every written file is sorted by ``sort_by``.  ``scope="none"`` writes as is.
    """
    keys = list(sort_by)
    spread = keys + [c for c in df.columns if c not in keys][:2]
    if scope == "global":
        out = df.orderBy(*spread)
    elif scope == "local":
        ranged = df.repartitionByRange(n, *spread) if n else df.repartitionByRange(*spread)
        out = ranged.sortWithinPartitions(*keys)
    elif scope == "none":
        out = df
    else:
        raise ValueError(f"unknown scope {scope!r}")
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def bucketed_write(df: DataFrame, table: str, path: str, key: str, n: int = 16,
                   partition_by: Sequence[str] = (), mode: str = "errorifexists") -> DataFrame:
    """Hash-bucket ``df`` on ``key`` into ``n`` sorted buckets as an external table.

    Joins between tables bucketed alike on the join key read matching buckets
    directly, without shuffling either side.  Rows are first hash-partitioned
    on the key into ``n`` tasks -- the same hash the bucketing uses -- so each
    task writes exactly one bucket (one file per output partition) instead of
    a file for every bucket it happens to hold.
    """
    w = df.repartition(n, key).write.mode(mode).bucketBy(n, key).sortBy(key).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)
    return df.sparkSession.table(table)


def keyed_upsert(target: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``target`` with the same key; others stay.

    A full outer join with a presence flag; the caller writes the result to a
    new version instead of overwriting the table it reads.
    """
    if target is None:
        return updates
    cols = updates.columns
    u = updates.select(*keys, F.struct(*[c for c in cols if c not in keys]).alias("_u"), F.lit(True).alias("_in_u"))
    t = target.select(*keys, F.struct(*[c for c in cols if c not in keys]).alias("_t"))
    joined = t.join(u, list(keys), "full")
    merged = F.when(F.col("_in_u"), F.col("_u")).otherwise(F.col("_t"))
    return joined.select(*keys, merged.alias("_m")).select(*keys, "_m.*").select(*cols)


def layout_report(spark: SparkSession, layouts: dict[str, str]) -> DataFrame:
    """Total bytes, file count and rows of each written layout, to compare them.

    ``layouts`` maps a label to the folder of a Parquet table.
    """
    frames = []
    for label, path in layouts.items():
        df = spark.read.parquet(path)
        files = (df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
                 .groupBy("f").agg(F.first("s").alias("s"), F.count(F.lit(1)).alias("n")))
        frames.append(files.agg(F.lit(label).alias("layout"),
                                F.count(F.lit(1)).alias("files"),
                                F.sum("s").cast("bigint").alias("total_bytes"),
                                F.sum("n").cast("bigint").alias("rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
