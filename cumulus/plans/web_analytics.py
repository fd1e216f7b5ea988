"""Web analytics over ``web_events`` and ``devices``: ingestion, enrichment, dashboards, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.channels import classify_by_pattern
from cumulus.functions.dates import utc_date
from cumulus.operators import joins, patterns
from cumulus.sources.ingest import WEB_EVENTS_SCHEMA, ingest_partitioned, read_declared
from cumulus.sources.sinks import layout_report, sorted_write, table_load
from cumulus.sources.tables import read_table, table_path
from cumulus.workspace import new_work_dir

CONVERSION_URL = "/api/v1/user"
DASHBOARD_SETS = {
    "os_type__device_type__browser": ["os_type", "device_type", "browser_type"],
    "browser_type": ["browser_type"],
    "device_type": ["device_type"],
    "os_type": ["os_type"],
}
EVENT_COLUMNS = ["url", "referrer", "user_id", "device_id", "host", "event_time"]


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "devices").distinct()


def web_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hits under the declared schema, quarantine rows missing url, host or event_time,
    and write the rest partitioned by UTC event date."""
    work = new_work_dir(spark, "web_events_ingest")
    raw = read_declared(spark, table_path(data_dir, "web_events"), WEB_EVENTS_SCHEMA)
    return ingest_partitioned(raw, f"{work}/events", f"{work}/quarantine", ["url", "host", "event_time"])


def web_events_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct hit once (all six columns, NULL equal to NULL)."""
    return web_events(spark, data_dir).distinct()


def events_device_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit with its device's browser and OS family and device type; unknown devices keep NULLs."""
    dev = distinct_devices(spark, data_dir).select("device_id", "browser_type", "os_type", "device_type")
    ev = web_events(spark, data_dir).withColumn("event_date", utc_date("event_time"))
    out = joins.enrich_left(ev, dev, "device_id", {"browser_type": "browser_family", "os_type": "os_family"})
    return out.select(*EVENT_COLUMNS, "event_date", "browser_family", "os_family", "device_type")


def events_device_enrich_strict(spark: SparkSession, data_dir: str, default_referrer: str = "unknown") -> DataFrame:
    """Hits with a user and a known device; referrer defaulted, browser upper-cased."""
    dev = distinct_devices(spark, data_dir).select("device_id", "browser_type", "os_type", "device_type")
    out = joins.enrich_inner(web_events(spark, data_dir), dev, "device_id", ["user_id", "device_id"],
                             defaults={"referrer": default_referrer},
                             transforms={"browser_type": F.upper("browser_type")})
    return out.select("user_id", "device_id", "browser_type", "os_type", "device_type", "referrer", "host",
                      "url", "event_time")


def user_and_device_summaries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Summaries per user and per device, both from one stored rollup of the hits per (user, device)."""
    rollup = table_load(joins.pair_rollup(web_events(spark, data_dir), ["user_id", "device_id"], "host"),
                        f"{new_work_dir(spark, 'user_device_rollup')}/pairs")
    users = joins.user_device_summary(rollup.filter(F.col("user_id").isNotNull()), "user_id", "device_id", "host").select(
        "user_id", "total_hits", "max_device_hits", "devices", "hosts", "n_devices")
    devices = distinct_devices(spark, data_dir).select("device_id", "device_type").distinct()
    return users, joins.device_user_summary(rollup, devices, "user_id", "device_id").select(
        "device_id", "device_type", "users", "n_users", "hits")


def user_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: total hits, busiest device's hits, sorted devices and hosts."""
    return user_and_device_summaries(spark, data_dir)[0]


def device_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (device, device type): the sorted users seen on it and its hits."""
    return user_and_device_summaries(spark, data_dir)[1]


def url_funnel_conversion(spark: SparkSession, data_dir: str, target: str = CONVERSION_URL,
                          min_hits: int = 100) -> DataFrame:
    """Per URL: candidate hits and the share followed the same day by a hit on ``target``."""
    return patterns.funnel_conversion(web_events(spark, data_dir), "user_id", "event_time", "url", target,
                                      min_hits=min_hits).select("url", "hits", "conversion_rate")


def page_exits_and_conversion(spark: SparkSession, data_dir: str, target: str = CONVERSION_URL) -> DataFrame:
    """Per URL: all hits, how many end a user's day and how many lead to ``target`` the same day."""
    return patterns.page_exits_and_conversion(web_events(spark, data_dir), "user_id", "event_time", "url", target)


def device_grouping_sets_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits by (OS, device, browser) and by each alone, labelled, written as the dashboard table."""
    work = new_work_dir(spark, "device_grouping_sets_dashboard")
    # Hits are counted per device first, so the device join sees one row per device, not per hit.
    per_device = web_events(spark, data_dir).groupBy("device_id").agg(F.count(F.lit(1)).alias("hits"))
    dev = distinct_devices(spark, data_dir).select("device_id", "os_type", "device_type", "browser_type")
    j = per_device.join(dev, "device_id", "inner").select(
        "hits", *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in ("os_type", "device_type", "browser_type")])
    out = patterns.grouping_sets(j, DASHBOARD_SETS, [F.sum("hits").cast("bigint").alias("number_of_hits")],
                                 rolled_up=F.lit("(overall)"))
    out = out.select("aggregation_level", "os_type", "device_type", "browser_type", "number_of_hits")
    return table_load(out, f"{work}/dashboard")


def referrer_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per distinct referrer with its marketing channel."""
    per = web_events(spark, data_dir).groupBy("referrer").agg(F.count(F.lit(1)).alias("hits"))
    return per.select("referrer", classify_by_pattern("referrer").alias("channel"), "hits")


def referrer_url_rolling_metrics(spark: SparkSession, data_dir: str, min_total: int = 500,
                                 frame: str = "rows") -> DataFrame:
    """Daily hits per (channel, URL) with month, running and overall totals and weekly counts.

    ``frame="rows"`` counts the weeks as the last 7 and the 8 rows before;
    ``frame="days"`` as calendar days -6..0 and -13..-7.
    """
    # Each hit counts once per distinct device row of its device; hits are pre-counted per
    # (channel, url, day, device) so the join sees those groups instead of single hits.
    dev_rows = distinct_devices(spark, data_dir).groupBy("device_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_device = (web_events(spark, data_dir)
                  .groupBy(classify_by_pattern("referrer").alias("referrer"), "url",
                           utc_date("event_time").alias("event_date"), "device_id")
                  .agg(F.count(F.lit(1)).alias("_hits")))
    daily = (per_device.join(dev_rows, "device_id", "inner")
             .groupBy("referrer", "url", "event_date")
             .agg(F.sum(F.col("_hits") * F.col("_rows")).cast("bigint").alias("count")))
    out = patterns.rolling_metrics(daily.filter(F.col("referrer").isNotNull()), ["referrer", "url"], "event_date",
                                   min_total=min_total, frame=frame)
    return out.select("referrer", "url", "event_date", "count", "monthly_cumulative_sum", "rolling_cumulative_sum",
                      "total_cumulative_sum", "weekly_rolling_count", "previous_weekly_rolling_count",
                      "pct_of_month", "pct_of_total")


def referrer_url_rolling_metrics_days(spark: SparkSession, data_dir: str, min_total: int = 500) -> DataFrame:
    """The rolling metrics with calendar-week frames: days -6..0 and -13..-7, however many days had hits."""
    return referrer_url_rolling_metrics(spark, data_dir, min_total, frame="days")


def host_daily_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Hits and HyperLogLog++ distinct visitors per host and day."""
    return (web_events(spark, data_dir)
            .groupBy("host", utc_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_visitors")))


def events_sorted_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite hits partitioned by event date, each file sorted by (event_date, host); read it back."""
    work = new_work_dir(spark, "events_sorted_layout")
    ev = web_events(spark, data_dir).withColumn("event_date", utc_date("event_time"))
    path = f"{work}/events"
    sorted_write(ev, path, ["event_date"], ["event_date", "host"], scope="local")
    return spark.read.parquet(path).select(*EVENT_COLUMNS, "event_date")


def layout_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, files and rows of the hits written unsorted, sorted within files and sorted globally."""
    work = new_work_dir(spark, "layout_size_report")
    ev = web_events(spark, data_dir).withColumn("event_date", utc_date("event_time"))
    layouts = {}
    for scope, label in (("none", "unsorted"), ("local", "sorted_within_files"), ("global", "globally_sorted")):
        path = f"{work}/{label}"
        sorted_write(ev, path, [], ["event_date", "host"], scope=scope)
        layouts[label] = path
    return layout_report(spark, layouts)
