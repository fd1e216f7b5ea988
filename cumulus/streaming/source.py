"""Streaming sources for the hit topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

RAW_SCHEMA = StructType([
    StructField("topic_partition", IntegerType()), StructField("msg_offset", LongType()),
    StructField("kafka_ts", TimestampType()), StructField("msg_key", StringType()),
    StructField("payload", StringType()),
])


def read_hits_files(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None, fmt: str = "parquet",
                    recursive: bool = True) -> DataFrame:
    """Messages landing as files in ``folder``, or one such file (optionally only names matching ``file_glob``).

    Files are taken in arrival (modification) order, also from sub-folders
    when ``recursive``.  ``max_files_per_trigger`` bounds each micro-batch; use
    it only where later files hold later messages, as lateness goes by the
    order of arrival.  Without it, files that are there together are read
    together.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).format(fmt).option("recursiveFileLookup", str(recursive).lower())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_hits_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
                    **options: str) -> DataFrame:
    """Messages of a Kafka topic in the same shape as the file source (needs the Kafka connector).

    Extra ``options`` (for example SASL settings) pass straight to the reader.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"))
