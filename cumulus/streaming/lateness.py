"""Per-message watermarks: which messages a windowed aggregate must drop as late.

The watermark at a message's arrival is the largest event time among valid
messages that arrived before it, minus the allowed delay.  A message is late
when its window ends at or before that watermark.

Computed as a distributed prefix maximum over arrival order: messages are
grouped into arrival-time buckets (one second by default) and buckets into
groups of sixty; maxima are taken map-side per bucket and per group, a
running maximum runs over the group maxima (one row per non-empty minute, so
bounded by the time span, not the data volume), another over the buckets
inside each group, and a running maximum within each bucket completes the
prefix.  Only the per-minute maxima are ordered in one pass; no task holds
more than one bucket of messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("kafka_ts", "topic_partition", "msg_offset")
GROUP_BUCKETS = 60  # buckets per group in the two-level prefix maximum


def window_start(ts: Column | str, size_seconds: int) -> Column:
    """Start of the tumbling window (aligned to the UTC epoch) holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    w = size_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(w)).cast("bigint") * F.lit(w))


def arrival_watermarks(valid: DataFrame, ts: str = "event_time", order: Sequence[str] = ARRIVAL_ORDER,
                       delay_seconds: int = 15, carried_max_micros: int | None = None,
                       bucket_seconds: int = 1) -> DataFrame:
    """Add ``watermark``: the largest earlier ``ts`` in arrival order (or the carried maximum) minus the delay.

    ``carried_max_micros`` is the largest event time (microseconds since the
    epoch) of everything that arrived in earlier micro-batches.  The first
    message of a stream has no watermark.
    """
    order = list(order)
    x = valid.withColumn("_b", F.floor(F.unix_micros(order[0]) / F.lit(bucket_seconds * 1_000_000)))
    x = x.withColumn("_g", F.floor(F.col("_b") / F.lit(GROUP_BUCKETS)))
    # Maxima per bucket, then a running maximum over groups of buckets (one row per group in a single
    # ordered pass) and over the buckets inside each group.
    per_bucket = x.groupBy("_g", "_b").agg(F.max(ts).alias("_bmax"))
    per_group = (per_bucket.groupBy("_g").agg(F.max("_bmax").alias("_gmax"))
                 .withColumn("_before_g", F.max("_gmax").over(
                     Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1))))
    prefix = (per_bucket
              .withColumn("_before_b", F.max("_bmax").over(
                  Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
              .join(per_group.select("_g", "_before_g"), "_g")
              .select("_b", F.greatest("_before_g", "_before_b").alias("_before")))
    within = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_within", F.max(ts).over(within)).join(prefix, "_b", "left")
    carried = (F.timestamp_micros(F.lit(carried_max_micros).cast("bigint")) if carried_max_micros is not None
               else F.lit(None).cast("timestamp"))
    latest = F.greatest(F.col("_before"), F.col("_within"), carried)
    return (x.withColumn("watermark", latest - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
            .drop("_b", "_g", "_before", "_within"))


def flag_late(df: DataFrame, ts: str = "event_time", size_seconds: int = 300) -> DataFrame:
    """Add ``window_start`` and ``late`` (window end at or before the arrival watermark)."""
    start = window_start(ts, size_seconds)
    end = start + F.expr(f"INTERVAL {size_seconds} SECONDS")
    return (df.withColumn("window_start", start)
            .withColumn("late", F.coalesce(end <= F.col("watermark"), F.lit(False))))
