"""Streaming jobs over the hit topic, run to completion over the ``raw_hits`` messages.

Each job consumes the messages as a stream (a file source standing in for
the topic), runs the pipeline stages it needs with checkpoints under a fresh
folder, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.sources.tables import read_table, table_path
from cumulus.streaming.pipeline import HitStreamPipeline
from cumulus.streaming.source import read_hits_files
from cumulus.workspace import new_work_dir

HOST_KEYS = ["host"]
HOST_REFERRER_KEYS = ["host", "referrer"]


def ingested_pipeline(spark: SparkSession, data_dir: str, label: str, with_places: bool = False) -> HitStreamPipeline:
    """A fresh pipeline that has consumed every ``raw_hits`` message, with their locations if asked for."""
    ranges = read_table(spark, data_dir, "ip_ranges") if with_places else None
    pipe = HitStreamPipeline(spark, new_work_dir(spark, label), ranges)
    pipe.ingest_backlog(table_path(data_dir, "raw_hits"))
    return pipe


def hits_stream_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages parsed, geolocated and appended to the processed-events table."""
    pipe = ingested_pipeline(spark, data_dir, "hits_stream_processing", with_places=True)
    return pipe.processed_events().select(
        "topic_partition", "msg_offset", "ip", F.col("event_time").alias("event_timestamp"), "referrer", "host",
        "url", "geodata")


def host_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per host in five-minute windows; messages later than the watermark are dropped."""
    pipe = ingested_pipeline(spark, data_dir, "host_window_counts_stream")
    pipe.run_window_counts("host_window_counts", HOST_KEYS)
    return pipe.close_windows("host_window_counts", HOST_KEYS).select("window_start", "host", "num_hits")


def host_referrer_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per (host, referrer) in five-minute windows.

    The counts per host are kept beside them, from the same aggregation.
    """
    pipe = ingested_pipeline(spark, data_dir, "host_referrer_window_counts_stream")
    pipe.run_window_fanout("host_referrer_window_counts", HOST_REFERRER_KEYS, {"host_window_counts": HOST_KEYS})
    return pipe.close_windows("host_referrer_window_counts", HOST_REFERRER_KEYS).select(
        "window_start", "host", "referrer", "num_hits")


def late_hits_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the windowed stream dropped as late, with the watermark they missed."""
    return ingested_pipeline(spark, data_dir, "late_hits_audit").late_messages()


def ip_host_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per (ip, host) with a five-minute gap; late messages correct the stored ones."""
    pipe = ingested_pipeline(spark, data_dir, "ip_host_sessions_stream")
    pipe.run_sessions()
    return pipe.sessions()


def host_session_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, events and events per session of each host, kept current by the stream."""
    pipe = ingested_pipeline(spark, data_dir, "host_session_stats_stream")
    pipe.run_sessions()
    return pipe.host_session_stats()


def processed_hits_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed events as JSON messages keyed by IP, with their source offsets."""
    pipe = ingested_pipeline(spark, data_dir, "processed_hits_publish", with_places=True)
    pipe.run_publish()
    return pipe.published().select("topic_partition", "msg_offset", "msg_key", "value")


def window_counts_cycle(spark: SparkSession, landing: str, root: str, *,
                        name: str = "host_window_counts", keys=tuple(HOST_KEYS),
                        end_of_input: bool = False) -> DataFrame | None:
    """One start-process-stop cycle of the windowed host counts over the messages landed so far.

    Checkpoints under ``root`` keep offsets, the carried watermark and the
    window state between cycles, so a restart resumes after the last
    committed batch without losing or recounting a message.  With
    ``end_of_input`` the still-open windows are closed and every window is
    returned.
    """
    pipe = HitStreamPipeline(spark, root)
    pipe.run_ingest(read_hits_files(spark, landing))
    pipe.run_window_counts(name, list(keys))
    if end_of_input:
        return pipe.close_windows(name, list(keys)).select("window_start", *keys, "num_hits")
    return None
