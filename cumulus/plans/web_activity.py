"""Web activity over ``web_events``: date lists, bit masks, monthly arrays and growth.

Incremental jobs run once per day: each run reads its own day's hits, by a time
range that skips the others, and the previous state, and writes one partition.
Downstream reports use the set-based backfills, which give the same rows in
one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from cumulus.functions.dates import between_utc_dates, date_range, lit_date, utc_date
from cumulus.operators import activity as act
from cumulus.operators import growth as gr
from cumulus.operators.validate import array_length_audit
from cumulus.sources.ingest import read_declared
from cumulus.sources.sinks import table_load
from cumulus.sources.snapshots import SnapshotTable, UpsertedTable
from cumulus.sources.tables import read_table, table_path
from cumulus.workspace import new_work_dir

BITMASK_AS_OF = dt.date(2023, 3, 31)
BITSTRING_START, BITSTRING_DAYS = dt.date(2023, 3, 1), 31
SLOT_SUMS_PARTITION = dt.date(2023, 3, 3)


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "web_events"))


def event_date_bounds(events: DataFrame) -> tuple[dt.date, dt.date]:
    """Earliest and latest UTC event dates (one aggregation)."""
    row = events.agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi")).select(
        utc_date("lo"), utc_date("hi")).first()
    return row[0], row[1]


def hits_of_day(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """The hits of one UTC date as they are stored now."""
    return web_events(spark, data_dir).filter(between_utc_dates("event_time", day, day))


def event_days(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """Every date from the earliest to the latest hit, ascending."""
    first, last = event_date_bounds(web_events(spark, data_dir))
    return date_range(first, last) if first else []


# --- date lists ---------------------------------------------------------------------------

def load_user_activity_day(spark: SparkSession, data_dir: str, table_path: str, day: dt.date) -> None:
    """One daily run of the user date-list table.

    The snapshot of ``day`` comes from the stored snapshot of the day before
    and the day's hits; rerunning a day replaces its partition.
    """
    table = SnapshotTable.at(spark, table_path, "date", DateType())
    prev = table.read_previous(day, day - dt.timedelta(days=1))
    table.write(act.datelist_step(prev, hits_of_day(spark, data_dir, day), ["user_id"], day), day)


def user_activity_datelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cumulative snapshots of each user's active dates, one partition per day."""
    path = f"{new_work_dir(spark, 'user_activity_datelist')}/users_cumulated"
    for d in event_days(spark, data_dir):
        load_user_activity_day(spark, data_dir, path, d)
    return SnapshotTable.at(spark, path, "date", DateType()).read_all()


def user_activity_bitmask(spark: SparkSession, data_dir: str, as_of: dt.date = BITMASK_AS_OF) -> DataFrame:
    """Last 32 days of activity as one integer (bit 31 = as_of) and the derived flags."""
    ev = web_events(spark, data_dir)
    masks = act.activity_bitmask(ev, ["user_id"], utc_date("event_time"), as_of)
    out = act.bitmask_flags(masks, "datelist_int", as_of)
    return out.select("user_id", "datelist_int", "l32", "l7", "monthly_active", "weekly_active",
                      "weekly_active_previous_week", "date")


def _browser_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = web_events(spark, data_dir).filter(F.col("user_id").isNotNull())
    devices = read_table(spark, data_dir, "devices").select("device_id", "browser_type").distinct()
    hits = ev.select("user_id", "device_id", utc_date("event_time").alias("d")).distinct()
    j = hits.join(devices, "device_id", "left")
    return j.select("user_id", F.coalesce("browser_type", F.lit("Other")).alias("browser_type"), "d")


def user_browser_datelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, browser -> ascending active dates; unknown devices count as 'Other'."""
    m = act.datelist_map(_browser_labelled(spark, data_dir), "user_id", "browser_type", "d")
    return m.withColumn("n_browsers", F.size("device_activity_datelist").cast("int"))


def user_browser_bitstring(spark: SparkSession, data_dir: str, start: dt.date = BITSTRING_START,
                           days: int = BITSTRING_DAYS) -> DataFrame:
    """Per (user, browser), a 0/1 string over the month, oldest day first."""
    m = act.datelist_map(_browser_labelled(spark, data_dir), "user_id", "browser_type", "d")
    return act.datelist_map_bitstring(m, "user_id", "device_activity_datelist", start, days)


def host_activity_datelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the ascending distinct dates with any hit."""
    ev = web_events(spark, data_dir)
    out = act.datelist_backfill(ev, ["host"], utc_date("event_time"), dates_col="host_activity_datelist")
    return out.withColumn("n_days", F.size("host_activity_datelist").cast("int"))


def load_host_activity_day(spark: SparkSession, data_dir: str, table_path: str, day: dt.date) -> None:
    """One daily run of the host date lists: from the latest snapshot before ``day``, add ``day`` for hosts
    with hits and add new hosts; the snapshot is stored under ``day``.  Rerunning a day leaves it as it was."""
    table = SnapshotTable.at(spark, table_path, "current_date", DateType())
    latest = table.latest_before(day)
    prev = table.read(latest) if latest is not None else None
    snap = act.datelist_step(prev, hits_of_day(spark, data_dir, day), ["host"], day,
                             dates_col="host_activity_datelist")
    table.write(snap, day)


def host_activity_datelist_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the host date lists one day at a time; returns the last day's snapshot."""
    path = f"{new_work_dir(spark, 'host_activity_datelist_incremental')}/hosts_cumulated"
    days = event_days(spark, data_dir)
    for d in days:
        load_host_activity_day(spark, data_dir, path, d)
    table = SnapshotTable.at(spark, path, "current_date", DateType())
    return table.read(days[-1]).withColumn("current_date", lit_date(days[-1]))


USER_MONTHS = "user_id bigint, metric_array array<bigint>"
HOST_MONTHS = "host string, hit_array array<bigint>, unique_visitors_array array<bigint>"


# --- monthly arrays ---------------------------------------------------------------------------

def _month_so_far(table: SnapshotTable, day: dt.date) -> DataFrame | None:
    """The stored rows of ``day``'s month as of the day before (None on the month's first day)."""
    prev_day = day - dt.timedelta(days=1)
    return table.read_previous(day, prev_day) if prev_day.month == day.month else None


def _month_end_rows(table: SnapshotTable, days: list[dt.date]) -> DataFrame:
    """The rows stored under each month's last loaded day."""
    last_of_month: dict[dt.date, dt.date] = {}
    for d in days:
        last_of_month[d.replace(day=1)] = d
    return table.read_all().filter(F.col("ds").isin(sorted(last_of_month.values())))


def _monthly_arrays(table: UpsertedTable, arrays: list[str], last_day: dt.date) -> DataFrame:
    """All months' rows, every array with one slot per day up to ``last_day``."""
    slots = act.month_slots(F.col(table.partition_col), last_day)
    return table.read_all().withColumns({a: act.filled_slots(a, slots) for a in arrays})


def load_metric_arrays_day(spark: SparkSession, data_dir: str, table_path: str, day: dt.date) -> None:
    """One daily upsert of the monthly metric arrays; rerunning a day rewrites its slot and no other."""
    today = (hits_of_day(spark, data_dir, day).filter(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("metric_array")))
    UpsertedTable(spark, table_path, "month_start", USER_MONTHS).write_day(today, day)


def user_monthly_metric_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly per-user daily hit counts, upserted day by day (0 for idle days)."""
    path = f"{new_work_dir(spark, 'user_monthly_metric_arrays')}/array_metrics"
    days = event_days(spark, data_dir)
    for d in days:
        load_metric_arrays_day(spark, data_dir, path, d)
    return _monthly_arrays(UpsertedTable(spark, path, "month_start", USER_MONTHS), ["metric_array"], days[-1]).select(
        "user_id", "month_start", F.lit("site_hits").alias("metric_name"), "metric_array")


def monthly_metric_arrays_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the daily metric-array load ends with, in one aggregation."""
    ev = web_events(spark, data_dir)
    _, last = event_date_bounds(ev)
    daily = (ev.filter(F.col("user_id").isNotNull())
             .groupBy("user_id", utc_date("event_time").alias("d")).agg(F.count(F.lit(1)).alias("hits")))
    out = act.slot_arrays_backfill(daily, ["user_id"], "d", {"metric_array": "hits"}, last, fill=0)
    return out.select("user_id", "month_start", F.lit("site_hits").alias("metric_name"), "metric_array")


def load_hit_arrays_day(spark: SparkSession, data_dir: str, table_path: str, day: dt.date) -> None:
    """One daily snapshot of the monthly hit arrays (NULL for idle days), from the day before's."""
    table = SnapshotTable.at(spark, table_path, "ds", DateType())
    prev = _month_so_far(table, day)
    today = (hits_of_day(spark, data_dir, day).filter(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("_hits")))
    p = prev.select("user_id", "hit_array", "first_found_date") if prev is not None else None
    found = F.least(F.col("first_found_date") if prev is not None else F.lit(None).cast("date"),
                    F.when(F.col("_hits").isNotNull(), lit_date(day)))
    out = act.slot_arrays_step(p, today, ["user_id"], day, {"hit_array": "_hits"}, fill=None,
                               grow_all=False, extra={"first_found_date": found})
    table.write(out.select("user_id", "hit_array", F.lit(day.replace(day=1)).cast("date").alias("month_start"),
                           "first_found_date"), day)


def user_monthly_hit_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly per-user hit arrays with NULL for idle days, snapshotted daily."""
    path = f"{new_work_dir(spark, 'user_monthly_hit_arrays')}/monthly_user_site_hits"
    days = event_days(spark, data_dir)
    for d in days:
        load_hit_arrays_day(spark, data_dir, path, d)
    rows = _month_end_rows(SnapshotTable.at(spark, path, "ds", DateType()), days)
    return rows.withColumnRenamed("ds", "date_partition")


def load_host_activity_reduced_day(spark: SparkSession, data_dir: str, table_path: str, day: dt.date) -> None:
    """One daily upsert of the per-(month, host) hit and distinct-visitor arrays."""
    today = hits_of_day(spark, data_dir, day).groupBy("host").agg(
        F.count(F.lit(1)).alias("hit_array"), F.count_distinct("user_id").alias("unique_visitors_array"))
    UpsertedTable(spark, table_path, "month", HOST_MONTHS).write_day(today, day)


def host_activity_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (month, host) daily hit and exact distinct-visitor arrays, upserted day by day."""
    path = f"{new_work_dir(spark, 'host_activity_reduced')}/host_activity_reduced"
    days = event_days(spark, data_dir)
    for d in days:
        load_host_activity_reduced_day(spark, data_dir, path, d)
    return _monthly_arrays(UpsertedTable(spark, path, "month", HOST_MONTHS), ["hit_array", "unique_visitors_array"], days[-1]).select(
        "month", "host", "hit_array", "unique_visitors_array")


def metric_array_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot-by-slot totals of the monthly metric arrays: one row per metric and day."""
    arrays = monthly_metric_arrays_backfill(spark, data_dir)
    return act.array_rollup_daily(arrays, ["metric_name"], "month_start", "metric_array")


def metric_array_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of metric array lengths per month."""
    return array_length_audit(monthly_metric_arrays_backfill(spark, data_dir), ["month_start"], "metric_array")


def monthly_hits_slot_sums(spark: SparkSession, data_dir: str, ds: dt.date = SLOT_SUMS_PARTITION) -> DataFrame:
    """Totals of the first three daily slots, reading only partition ``ds`` of the hit arrays."""
    month = ds.replace(day=1)
    path = f"{new_work_dir(spark, 'monthly_hits_slot_sums')}/monthly_user_site_hits"
    so_far = web_events(spark, data_dir).filter(between_utc_dates("event_time", month, ds) & F.col("user_id").isNotNull())
    daily = so_far.groupBy("user_id", utc_date("event_time").alias("d")).agg(F.count(F.lit(1)).alias("hits"))
    table = SnapshotTable.at(spark, path, "date_partition", DateType())
    table.write(act.slot_arrays_backfill(daily, ["user_id"], "d", {"hit_array": "hits"}, ds, fill=None), ds)
    return act.array_slot_sums(table.read(ds), ["month_start"], "hit_array", [1, 2, 3],
                               ["num_hits_first_day", "num_hits_second_day", "num_hits_third_day"])


# --- growth accounting -------------------------------------------------------------------------

def _active_days(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dt.date, dt.date]:
    ev = web_events(spark, data_dir)
    first, last = event_date_bounds(ev)
    active = ev.filter(F.col("user_id").isNotNull()).select("user_id", utc_date("event_time").alias("d"))
    return active, first, last


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily lifecycle table for every user and day, written partitioned by date."""
    work = new_work_dir(spark, "growth_accounting")
    active, _, last = _active_days(spark, data_dir)
    table = gr.growth_accounting_backfill(active, "user_id", "d", last)
    return table_load(table, f"{work}/users_growth_accounting", partition_by=["date"])


def load_growth_day(spark: SparkSession, data_dir: str, table_path: str, day: dt.date) -> None:
    """One daily run of the lifecycle table from the day before's rows and the day's hits."""
    table = SnapshotTable.at(spark, table_path, "date", DateType())
    prev = table.read_previous(day, day - dt.timedelta(days=1))
    table.write(gr.growth_accounting_step(prev, hits_of_day(spark, data_dir, day), "user_id", day), day)


def growth_accounting_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifecycle table loaded day by day; returns the last day's rows."""
    path = f"{new_work_dir(spark, 'growth_accounting_step')}/users_growth_accounting"
    days = event_days(spark, data_dir)
    for d in days:
        load_growth_day(spark, data_dir, path, d)
    return SnapshotTable.at(spark, path, "date", DateType()).read(days[-1]).withColumn("date", lit_date(days[-1]))


def growth_state_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per date in each daily and weekly lifecycle state."""
    active, first, last = _active_days(spark, data_dir)
    return gr.growth_state_counts(active, "user_id", "d", first, last)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users in an active state by days since first activity."""
    active, _, last = _active_days(spark, data_dir)
    return gr.retention_curve(active, "user_id", "d", last)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention by cohort: of users who first came in the same week, the share active on each later day."""
    active, _, last = _active_days(spark, data_dir)
    return gr.cohort_retention(active, "user_id", "d", last)


def active_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU, WAU (7 days) and MAU (30 days) for every date of the event span."""
    active, first, last = _active_days(spark, data_dir)
    return gr.active_user_counts(active, "user_id", "d", first, last)
