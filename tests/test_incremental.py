"""Daily runs: skipped days, reruns in any order, hits that arrive later, and time zones."""

from __future__ import annotations

import datetime as dt

import pytest

from cumulus.plans import experiments
from cumulus.plans import web_activity as wa
from cumulus.sources.ingest import WEB_EVENTS_SCHEMA
from cumulus.sources.snapshots import MissingPeriod, SnapshotTable, UpsertedTable
from tests.conftest import data_dir
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

DAYS = [dt.date(2023, 1, 30) + dt.timedelta(days=i) for i in range(4)]


def hit(user, day, host="h"):
    return ("/", None, user, None, host, dt.datetime.combine(DAYS[day], dt.time(9)))


def add_hits(spark, folder, rows):
    spark.createDataFrame(rows, WEB_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/web_events.parquet")


def test_a_skipped_day_stops_the_next_run(spark, tmp_path):
    add_hits(spark, tmp_path, [hit(1, 0), hit(2, 1), hit(3, 3)])
    for load, name in ((wa.load_user_activity_day, "lists"), (wa.load_growth_day, "growth")):
        table = f"{tmp_path}/{name}"
        load(spark, str(tmp_path), table, DAYS[0])
        load(spark, str(tmp_path), table, DAYS[1])
        with pytest.raises(MissingPeriod):
            load(spark, str(tmp_path), table, DAYS[3])
        load(spark, str(tmp_path), table, DAYS[2])
        load(spark, str(tmp_path), table, DAYS[3])
        assert {r.user_id for r in SnapshotTable.at(spark, table, "date", DateType()).read(DAYS[3]).collect()} == {1, 2, 3}


def test_rerunning_earlier_days_leaves_host_snapshots_as_they_were(spark, tmp_path):
    add_hits(spark, tmp_path, [hit(1, 0, "a"), hit(1, 1, "b"), hit(1, 2, "a")])
    table = f"{tmp_path}/hosts"
    snapshots = lambda: [sorted(map(tuple, SnapshotTable.at(spark, table, "current_date", DateType()).read(d).collect())) for d in DAYS[:3]]
    for day in DAYS[:3]:
        wa.load_host_activity_day(spark, str(tmp_path), table, day)
    before = snapshots()
    for day in (DAYS[0], DAYS[2], DAYS[1]):
        wa.load_host_activity_day(spark, str(tmp_path), table, day)
    assert snapshots() == before == [[("a", [DAYS[0]])], [("a", [DAYS[0]]), ("b", [DAYS[1]])], [("a", [DAYS[0], DAYS[2]]), ("b", [DAYS[1]])]]


def test_rerunning_a_day_rewrites_its_slot(spark, tmp_path):
    add_hits(spark, tmp_path, [hit(1, 0), hit(1, 1), hit(1, 2), hit(2, 2), hit(1, 3)])
    users, hosts = f"{tmp_path}/users", f"{tmp_path}/hosts"
    for day in DAYS:
        wa.load_metric_arrays_day(spark, str(tmp_path), users, day)
        wa.load_host_activity_reduced_day(spark, str(tmp_path), hosts, day)
    add_hits(spark, tmp_path, [hit(1, 2), hit(3, 2)])  # these come late
    wa.load_metric_arrays_day(spark, str(tmp_path), users, DAYS[2])
    wa.load_host_activity_reduced_day(spark, str(tmp_path), hosts, DAYS[2])
    by_user = wa._monthly_arrays(UpsertedTable(spark, users, "month_start", wa.USER_MONTHS), ["metric_array"], DAYS[3])
    assert {(r.user_id, r.month_start.month): r.metric_array for r in by_user.collect()} == {
        (1, 1): [0] * 29 + [1, 1], (1, 2): [2, 1], (2, 2): [1, 0], (3, 2): [1, 0]}
    by_host = wa._monthly_arrays(UpsertedTable(spark, hosts, "month", wa.HOST_MONTHS), ["hit_array", "unique_visitors_array"], DAYS[3])
    assert {r.month.month: (r.hit_array[-2:], r.unique_visitors_array[-2:]) for r in by_host.collect()} == {1: ([1, 1], [1, 1]), 2: ([4, 1], [3, 1])}


def test_packed_months_and_days_that_are_written_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertedTable, "UNPACKED_DAYS", 2)
    table = UpsertedTable(spark, str(tmp_path), "month", "host string, hits array<bigint>")
    write = lambda day, **values: table.write_day(spark.createDataFrame(
        [(None if h == "none" else h, n) for h, n in values.items()], "host string, hits bigint"), dt.date(2023, 1, day))
    rows = lambda: {r.host: r.hits for r in table.read_all().collect()}
    write(1, a=1, b=2)
    write(3, a=3, none=5)
    assert rows() == {"a": [1, 0, 3], "b": [2, 0, 0], None: [0, 0, 5]}
    write(4, b=4)  # packs the month
    write(3, a=7)  # these hits are gone from the day: those without a host
    assert rows() == {"a": [1, 0, 7, 0], "b": [2, 0, 0, 4], None: [0, 0, 0, 0]}
    for day in (2, 5, 6):
        write(day, c=day)
    assert rows() == {"a": [1, 0, 7, 0, 0, 0], "b": [2, 0, 0, 4, 0, 0], "c": [0, 2, 0, 0, 5, 6], None: [0] * 6}


def test_a_run_that_dies_leaves_the_version_before(spark, tmp_path):
    stop = F.udf(lambda n: n if n < 900 else 1 // 0, "long")
    table = SnapshotTable(spark, f"{tmp_path}/snapshots", "date", DateType())
    table.write(spark.range(10), DAYS[0])
    upserted = UpsertedTable(spark, f"{tmp_path}/upserted", "month", "id bigint, n array<bigint>")
    upserted.write_day(spark.range(3).withColumn("n", F.lit(4).cast("long")), DAYS[0])
    dying = spark.range(1000).repartition(4).select(stop("id").alias("id"), F.lit(1).cast("long").alias("n"))
    for write in (lambda: table.write(dying.select("id"), DAYS[0]), lambda: upserted.write_day(dying, DAYS[0])):
        with pytest.raises(Exception, match="ZeroDivisionError"):
            write()
    later = SnapshotTable(spark, f"{tmp_path}/snapshots", "date", DateType())
    assert later.read(DAYS[0]).count() == 10 and later.read_all().count() == 10
    assert {r.id: sum(r.n) for r in upserted.read_all().collect()} == {0: 4, 1: 4, 2: 4}
    for size in (5, 6, 7):
        later.write(spark.range(size), DAYS[0])
        assert later.read_all().count() == size


def test_experiment_windows_do_not_depend_on_the_time_zone(spark):
    d = data_dir("sf0.01")
    results = lambda: [sorted(map(tuple, job(spark, d).collect())) for job in (
        experiments.experiment_conversion, experiments.experiment_kpis, experiments.experiment_profit)]
    utc = results()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert results() == [[pytest.approx(row) for row in rows] for rows in utc]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
