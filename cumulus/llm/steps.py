"""Storing a step's table in the shared folder, so that the next step doesn't depend on executors or old shuffles."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession


def free_shuffles(spark: SparkSession) -> None:
    """Has Spark delete the shuffle files of finished jobs, which it does when their plans are collected as garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stored(table: DataFrame, path: str) -> DataFrame:
    """The table, written to ``path`` and read from there."""
    spark = table.sparkSession
    free_shuffles(spark)
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
