"""The hit topic's streaming pipeline.

Stage one (``run_ingest``) consumes raw messages.  Each micro-batch is parsed
and validated once, into a table of its own, which keeps the payloads and
reasons of invalid messages as dead letters.  Valid ones get their arrival
watermark, tumbling window and late flag, plus geolocation if the pipeline has
a table of IP ranges, and go to the processed-events table.  Every write is
keyed by the micro-batch id and overwrites that batch's partition, so a batch
replayed after a failure rewrites the same rows: the sinks are idempotent and
the checkpoint makes the stream exactly-once end to end.  A tiny progress table
carries the largest event time seen across batches, so watermarks continue
across micro-batches and restarts.  ``ingest_backlog`` takes in messages that
have piled up, in batches of limited size and in the order of their arrival.

Later stages read the processed-events table as a stream:

* ``run_window_counts`` -- hits per window and key set, append mode: each
  window is written once, when the watermark passes its end; late messages
  were already removed by stage one.
* ``run_window_fanout`` -- the same for several key sets from one aggregation.
* ``run_sessions`` -- sessions per (ip, host); a micro-batch stores those that it
  changed, and messages that come late, however late, correct them.
* ``run_publish`` -- processed events as JSON messages keyed by IP.

``close_windows`` marks the end of input: the windows still open are counted
once from the processed table and written beside the stream's own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from cumulus.functions.dates import utc_date
from cumulus.operators import geo
from cumulus.operators.sessions import closed_sessions, merge_sessions, session_parts, session_stats
from cumulus.sources.files import complete_versions, folder_names
from cumulus.sources.raw_hits import parse_hits
from cumulus.streaming.lateness import arrival_watermarks, flag_late
from cumulus.streaming.source import read_hits_files

PROCESSED_SCHEMA = StructType([
    StructField("topic_partition", IntegerType()), StructField("msg_offset", LongType()),
    StructField("kafka_ts", TimestampType()), StructField("msg_key", StringType()),
    StructField("event_time", TimestampType()), StructField("url", StringType()),
    StructField("host", StringType()), StructField("ip", StringType()), StructField("referrer", StringType()),
    StructField("watermark", TimestampType()), StructField("window_start", TimestampType()),
    StructField("late", BooleanType()), StructField("geodata", StringType()),
])
#: Messages of a backlog that are taken in together.
BACKLOG_BATCH = 20_000_000
#: Every so many micro-batches, the days that one touches are stored whole, so that readers need no older changes.
PACK_SESSIONS = 20
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC", "ignoreNullFields": "false"}


class HitStreamPipeline:
    """Checkpoints and tables of one deployment of the pipeline, all under ``root``."""

    def __init__(self, spark: SparkSession, root: str, ip_ranges: DataFrame | None = None, *, delay_seconds: int = 15,
                 window_seconds: int = 300, session_gap_seconds: int = 300):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ip_ranges = ip_ranges
        self.delay_seconds = delay_seconds
        self.window_seconds = window_seconds
        self.session_gap_seconds = session_gap_seconds
        self.processed = f"{self.root}/tables/processed_events"
        self.parsed = f"{self.root}/tables/parsed_messages"
        self.progress = f"{self.root}/tables/progress"

    # -- helpers ---------------------------------------------------------------------------------
    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def _sink(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _read(self, path: str, schema: StructType | None = None) -> DataFrame | None:
        """The table at ``path``, or None if nothing was written there yet."""
        if not folder_names(self.spark, path):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def _before(self, table: str, batch_id: int | None = None) -> DataFrame | None:
        """What the last batch before ``batch_id`` (by default the last of all) wrote to a table, or None."""
        batches = [int(name.removeprefix("batch=")) for name in folder_names(self.spark, table) if name.startswith("batch=")]
        last = max((b for b in batches if batch_id is None or b < batch_id), default=None)
        return None if last is None else self.spark.read.parquet(f"{table}/batch={last}")

    def _carried_max(self, batch_id: int) -> int | None:
        progress = self._before(self.progress, batch_id)
        return None if progress is None else progress.first()["max_event_micros"]

    def _await(self, query) -> None:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # -- stage one: ingest -------------------------------------------------------------------------
    def _ingest_batch(self, batch: DataFrame, batch_id: int) -> None:
        valid, latest, path = F.col("is_valid"), Observation(), f"{self.parsed}/batch={batch_id}"
        (parse_hits(batch, keep_payload=True).withColumn("payload", F.when(~valid, F.col("payload")))
         .observe(latest, F.max(F.when(valid, F.unix_micros("event_time"))).alias("micros"))
         .write.mode("overwrite").parquet(path))
        carried = self._carried_max(batch_id)
        messages = self.spark.read.parquet(path).filter(valid).drop("payload", "reasons", "is_valid")
        annotated = flag_late(arrival_watermarks(messages, delay_seconds=self.delay_seconds, carried_max_micros=carried),
                              size_seconds=self.window_seconds)
        enriched = (annotated.withColumn("geodata", F.lit(None).cast("string")) if self.ip_ranges is None
                    else geo.geo_enrich(annotated, "ip", self.ip_ranges))
        (enriched.select(*[f.name for f in PROCESSED_SCHEMA.fields])
         .write.mode("overwrite").parquet(f"{self.processed}/batch={batch_id}"))
        known = [m for m in (latest.get["micros"], carried) if m is not None]
        self.spark.createDataFrame([(max(known, default=None),)], "max_event_micros bigint") \
            .write.mode("overwrite").parquet(f"{self.progress}/batch={batch_id}")

    def run_ingest(self, source: DataFrame, name: str = "ingest"):
        """Consume everything available from ``source`` (a raw-message stream), then stop."""
        q = (source.writeStream.foreachBatch(self._ingest_batch)
             .option("checkpointLocation", self._checkpoint(name)).trigger(availableNow=True).start())
        self._await(q)
        return q

    def ingest_backlog(self, path: str, max_messages: int = BACKLOG_BATCH) -> None:
        """Consume the table of messages at ``path`` in the order of their arrival, so many at a time.

        Whole seconds of arrival stay together, so a batch can be larger by
        one second's messages.  A backlog that is one batch is read in place;
        otherwise each batch is copied to the pipeline's landing folder when
        its turn comes.  Run again after a failure, it goes on where it was.
        """
        messages = self.spark.read.parquet(path)
        second = F.date_trunc("second", "kafka_ts")
        upto = F.sum("n").over(Window.orderBy("second"))
        starts = [r["start"] for r in (
            messages.groupBy(second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
            .select("second", F.floor((upto - F.col("n")) / max_messages).alias("part"))
            .groupBy("part").agg(F.unix_micros(F.min("second")).alias("start")).orderBy("part").collect())]
        if len(starts) < 2:
            self.run_ingest(read_hits_files(self.spark, path))
            return
        landing, arrival = f"{self.root}/landing", F.unix_micros("kafka_ts")
        landed = complete_versions(self.spark, landing, "part=")
        for part, (start, end) in enumerate(zip(starts, [*starts[1:], None])):
            if part not in landed:
                own = arrival >= start if end is None else (arrival >= start) & (arrival < end)
                own = own if part else own | arrival.isNull()
                messages.filter(own).write.mode("overwrite").parquet(f"{landing}/part={part}")
            self.run_ingest(read_hits_files(self.spark, landing))

    def processed_events(self) -> DataFrame:
        """The processed-events table (valid messages with watermark, window, late flag, geodata)."""
        df = self._read(self.processed, StructType([*PROCESSED_SCHEMA.fields, StructField("batch", LongType())]))
        if df is None:
            return self.spark.createDataFrame([], PROCESSED_SCHEMA)
        return df.drop("batch")

    def dead_letters(self) -> DataFrame | None:
        """Invalid messages with their payloads and reasons; None before the first batch."""
        parsed = self._read(self.parsed)
        return None if parsed is None else parsed.filter("NOT is_valid").select(
            "topic_partition", "msg_offset", "kafka_ts", "msg_key", "payload", "reasons")

    def _processed_stream(self) -> DataFrame:
        return self.spark.readStream.schema(PROCESSED_SCHEMA).parquet(self.processed)

    # -- stage two: windows --------------------------------------------------------------------------
    def _window_counts(self, keys: Sequence[str]) -> DataFrame:
        s = self._processed_stream().filter(~F.col("late"))
        return (s.withWatermark("event_time", f"{self.delay_seconds} seconds")
                .groupBy(F.window("event_time", f"{self.window_seconds} seconds"), *keys)
                .agg(F.count(F.lit(1)).alias("num_hits"))
                .select(F.col("window.start").alias("window_start"), *keys, "num_hits"))

    def run_window_counts(self, name: str, keys: Sequence[str]):
        """Append each (window, keys) count once the watermark has passed the window."""
        q = (self._window_counts(keys).writeStream.outputMode("append").format("parquet").option("path", self._sink(name))
             .option("checkpointLocation", self._checkpoint(name)).trigger(availableNow=True).start())
        self._await(q)
        return q

    def run_window_fanout(self, name: str, keys: Sequence[str], coarser: dict[str, Sequence[str]]):
        """As ``run_window_counts``, and the counts for fewer of the keys under their own names, all from one read.

        A window's counts are all written in the same micro-batch, so the
        coarser ones are sums over that batch.
        """
        def write(batch: DataFrame, batch_id: int) -> None:
            finest = f"{self._sink(name)}/batch={batch_id}"
            batch.write.mode("overwrite").parquet(finest)
            counts = self.spark.read.parquet(finest)
            for other, fewer in coarser.items():
                counts.groupBy("window_start", *fewer).agg(F.sum("num_hits").alias("num_hits")).write.mode("overwrite").parquet(
                    f"{self._sink(other)}/batch={batch_id}")

        q = (self._window_counts(keys).writeStream.outputMode("append").foreachBatch(write)
             .option("checkpointLocation", self._checkpoint(name)).trigger(availableNow=True).start())
        self._await(q)
        return q

    def close_windows(self, name: str, keys: Sequence[str]) -> DataFrame:
        """End of input: write the windows still open once, and return every window.

        The stream writes windows in the order in which they end, so those
        after the last one that it wrote are open.
        """
        emitted = self._read(self._sink(name))
        kept = self.processed_events().filter(~F.col("late"))
        last = None if emitted is None else emitted.agg(F.max(F.unix_micros("window_start"))).first()[0]
        if last is not None:
            kept = kept.filter(F.col("window_start") > F.timestamp_micros(F.lit(last)))
        closing = self._sink(name + "_closing")
        kept.groupBy("window_start", *keys).agg(F.count(F.lit(1)).alias("num_hits")).write.mode("overwrite").parquet(closing)
        closed = self.spark.read.parquet(closing)
        return closed if emitted is None else emitted.drop("batch").unionByName(closed)

    def late_messages(self) -> DataFrame:
        """Messages the windowed aggregates dropped, with the watermark they missed."""
        return self.processed_events().filter(F.col("late")).select(
            "topic_partition", "msg_offset", "event_time", "window_start", "watermark")

    # -- sessions ----------------------------------------------------------------------------------
    def _stored_sessions(self, days: list[str] | None = None, before: int | None = None) -> DataFrame | None:
        """The last stored sessions of every (day, ip, host), of some days or all: (day, ip, host, session_start, ...)."""
        root, folders = self._sink("sessions"), []
        for day in days if days is not None else [name.removeprefix("day=") for name in folder_names(self.spark, root) if name.startswith("day=")]:
            batches = [int(name.removeprefix("batch=")) for name in folder_names(self.spark, f"{root}/day={day}")]
            batches = [b for b in batches if before is None or b < before]
            whole = max((b for b in batches if b % PACK_SESSIONS == 0), default=0)
            folders += [f"{root}/day={day}/batch={b}" for b in batches if b >= whole]
        if not folders:
            return None
        rows = self.spark.read.option("basePath", root).parquet(*folders)
        latest = rows.groupBy(F.col("day").cast("string").alias("day"), "ip", "host").agg(F.max_by("sessions", "batch").alias("sessions"))
        return latest.select("day", "ip", "host", F.inline("sessions"))

    def _session_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merges the batch's messages into the stored sessions of the same day, ip and host, and stores those again.

        A day's sessions end with the day; readers join what continues.  So a
        batch reads only the days of its messages, and a key has only as many
        sessions in a row as fit into a day.
        """
        day, keys = utc_date("session_start").cast("string"), ["day", "ip", "host"]
        came = session_parts(batch, ["ip", "host"], "event_time", self.session_gap_seconds).withColumn("day", day)
        stored = self._stored_sessions([r["day"] for r in came.select("day").distinct().collect()], batch_id)
        if stored is not None:
            if batch_id % PACK_SESSIONS:
                changed = came.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
                stored = stored.join(changed, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")
            came = came.unionByName(stored)
        (merge_sessions(came, keys, self.session_gap_seconds)
         .groupBy(*keys).agg(F.collect_list(F.struct("session_start", "last_event", "num_events")).alias("sessions"))
         .withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(self._sink("sessions")))

    def run_sessions(self, name: str = "sessions"):
        """Bring the stored sessions up to date with all processed events.

        A micro-batch starts from what those before it stored, so one that is
        run again after a failure counts nothing twice.
        """
        q = (self._processed_stream().writeStream.foreachBatch(self._session_batch)
             .option("checkpointLocation", self._checkpoint(name)).trigger(availableNow=True).start())
        self._await(q)
        return q

    def sessions(self) -> DataFrame | None:
        """Every session so far, those still open included; None before the first message."""
        stored = self._stored_sessions()
        return None if stored is None else closed_sessions(
            merge_sessions(stored.drop("day"), ["ip", "host"], self.session_gap_seconds), self.session_gap_seconds)

    def host_session_stats(self) -> DataFrame | None:
        """One row per host: sessions, events and events per session so far; None before the first message."""
        sessions = self.sessions()
        return None if sessions is None else session_stats(sessions, ["host"])

    # -- publishing ----------------------------------------------------------------------------------
    def run_publish(self, name: str = "published", fmt: str = "parquet", **options: str):
        """Publish processed events as JSON messages keyed by IP, with the source offsets.

        ``fmt="kafka"`` (with ``kafka.bootstrap.servers`` and ``topic``
        options) writes to a topic; the default writes a folder.
        """
        s = self._processed_stream()
        value = F.to_json(F.struct("ip", F.col("event_time").alias("event_timestamp"), "referrer", "host", "url",
                                   "geodata"), JSON_OPTIONS)
        msgs = s.select("topic_partition", "msg_offset", F.col("ip").alias("msg_key"), value.alias("value"))
        if fmt == "kafka":
            msgs = msgs.select(F.col("msg_key").alias("key"), "value",
                               F.array(F.struct(F.lit("source").alias("key"), F.concat_ws(
                                   ":", "topic_partition", "msg_offset").cast("binary").alias("value")))
                               .alias("headers"))
        w = msgs.writeStream.outputMode("append").format(fmt).option("checkpointLocation", self._checkpoint(name))
        if fmt != "kafka":
            w = w.option("path", self._sink(name))
        for k, v in options.items():
            w = w.option(k, v)
        q = w.trigger(availableNow=True).start()
        self._await(q)
        return q

    def published(self, name: str = "published") -> DataFrame:
        return self.spark.read.parquet(self._sink(name))

    # -- database sink -------------------------------------------------------------------------------
    def run_jdbc_sink(self, url: str, table: str, name: str = "jdbc", **properties: str):
        """Append processed events to a database table through JDBC.

        At least once: a batch replayed after a failure is appended again, so
        every row carries its ``batch_id`` and source offsets for removing
        replays downstream.
        """
        def write(batch: DataFrame, batch_id: int) -> None:
            (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("append").jdbc(url, table, properties=properties))

        rows = self._processed_stream().select(
            "topic_partition", "msg_offset", "ip", F.col("event_time").alias("event_timestamp"), "referrer", "host",
            "url", "geodata")
        q = (rows.writeStream.foreachBatch(write).option("checkpointLocation", self._checkpoint(name))
             .trigger(availableNow=True).start())
        self._await(q)
        return q
