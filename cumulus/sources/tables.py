"""Reading the raw tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Scans stay lazy: Catalyst prunes columns and pushes filters into the
    Parquet reader for whatever the caller selects.
    """
    return spark.read.parquet(table_path(base_dir, name))
