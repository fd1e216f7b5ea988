"""Ingestion under a declared schema, with a quarantine for rows that break it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cumulus.functions.dates import utc_date
from cumulus.sources.sinks import partitioned_write

WEB_EVENTS_SCHEMA = StructType([
    StructField("url", StringType()), StructField("referrer", StringType()),
    StructField("user_id", LongType()), StructField("device_id", LongType()),
    StructField("host", StringType()), StructField("event_time", TimestampType()),
])


def csv_ingest(spark: SparkSession, path: str, schema: StructType | None = None, infer: bool = False) -> DataFrame:
    """Read CSV with a header; empty fields become NULL.  Schema inference is opt-in."""
    reader = spark.read.option("header", True).option("nullValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def missing_reasons(required: Sequence[str]) -> Column:
    """Ascending list of ``missing_<column>`` reasons for NULL required columns."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in required])))


def ingest_partitioned(df: DataFrame, target: str, quarantine: str, required: Sequence[str],
                       ts_col: str = "event_time", date_col: str = "event_date") -> DataFrame:
    """Split ``df`` into valid rows and a quarantine, and write valid rows partitioned by date.

    Rows missing a required column go to ``quarantine`` with their reasons, in
    place of those of an earlier load into it.  Valid rows get the UTC ``date_col`` of ``ts_col`` and are written with
    dynamic partition overwrite, so a rerun replaces only the dates it loads.
    Returns the written table scanned back.
    """
    flagged = df.withColumn("_reasons", missing_reasons(required))
    bad = flagged.filter(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    bad.write.mode("overwrite").parquet(quarantine)
    good = flagged.filter(F.size("_reasons") == 0).drop("_reasons").withColumn(date_col, utc_date(ts_col))
    partitioned_write(good, target, [date_col])
    return df.sparkSession.read.parquet(target).select(*df.columns, date_col)


def read_declared(spark: SparkSession, path: str, schema: StructType = WEB_EVENTS_SCHEMA) -> DataFrame:
    """Scan Parquet under a declared schema -- no inference, columns by name."""
    return spark.read.schema(schema).parquet(path)
