"""Sessionization: runs of events per key separated by more than an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int = 300) -> DataFrame:
    """One row per session: keys, session_start, session_end (last event + gap), num_events.

    A new session starts when the time since the previous event of the key
    exceeds the gap; events exactly one gap apart share a session.

    Skew-proof in two steps.  Events are first folded into time bins one gap
    wide -- no gap larger than the threshold fits inside a bin, so a bin is
    always within one session -- with a map-side combined aggregation.  Only
    these bins (at most one per key and gap-length of time, however hot the
    key) are then ordered per key to find the session breaks.
    """
    return closed_sessions(merge_sessions(session_parts(events, keys, ts, gap_seconds), keys, gap_seconds), gap_seconds)


def session_parts(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int = 300) -> DataFrame:
    """Events folded into time bins one gap wide: (keys, session_start, last_event, num_events)."""
    return (events.groupBy(*keys, F.floor(F.unix_micros(ts) / F.lit(gap_seconds * 1_000_000)).alias("_bin"))
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("last_event"), F.count(F.lit(1)).alias("num_events"))
            .drop("_bin"))


def merge_sessions(parts: DataFrame, keys: Sequence[str], gap_seconds: int = 300) -> DataFrame:
    """Joins parts of sessions (keys, session_start, last_event, num_events) that lie within the gap of each other.

    Parts may overlap, so stored sessions can be merged with those of messages
    that came later: such a message lengthens a session, starts one or joins two.
    """
    w = Window.partitionBy(*keys).orderBy("session_start", "last_event")
    before = F.max("last_event").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(before) > gap_seconds * 1_000_000
    numbered = parts.withColumn("_first", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_sid", F.sum("_first").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(*keys, "_sid")
            .agg(F.min("session_start").alias("session_start"), F.max("last_event").alias("last_event"),
                 F.sum("num_events").cast("bigint").alias("num_events")).drop("_sid"))


def closed_sessions(sessions: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessions with their end, one gap after the last event, instead of that event."""
    keys = [c for c in sessions.columns if c not in ("session_start", "last_event", "num_events")]
    return sessions.select(*keys, "session_start", (F.col("last_event") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias(
        "session_end"), "num_events")


def session_stats(sessions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sessions, events and mean events per session for each group."""
    return (sessions.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("num_events").cast("bigint").alias("events"))
            .withColumn("avg_events_per_session", F.col("events") / F.col("sessions")))


def session_quantiles(sessions: DataFrame, by: Sequence[str], quantiles=(0.5, 0.9),
                      accuracy: int = 10_000) -> DataFrame:
    """Exact session count and approximate quantiles of events per session per group.

    ``percentile_approx`` keeps a mergeable sketch per group, so a group's
    sessions never have to meet in one task; its rank error is 1/accuracy.
    """
    aggs = [F.count(F.lit(1)).alias("sessions")]
    for q in quantiles:
        aggs.append(F.percentile_approx("num_events", q, accuracy).cast("bigint").alias(f"approx_p{int(q * 100)}"))
    return sessions.groupBy(*by).agg(*aggs)
